"""Structured Streaming: running queries to completion, exactly-once outputs and keyed state."""
