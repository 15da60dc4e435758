"""DataFrame operators: tokenizing, aggregation, running totals, sketches and checks."""
