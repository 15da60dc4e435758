"""Applying a user's own Python functions to every record.

User logic runs in vectorized form: a one-to-one function or predicate as a pandas UDF over
Arrow batches, and a one-to-many function through ``mapInPandas``, which hands each task its
rows in Arrow batches and takes any number of output rows per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_filter(
    df: DataFrame,
    keep: Sequence[str],
    predicate: Callable[[Column], Column],
    function: Callable[[Column], Column],
    source: str,
    out: str,
) -> DataFrame:
    """Rows where ``predicate(source)`` holds, with ``out = function(source)``.

    ``predicate`` and ``function`` are column functions, typically pandas UDFs.
    """
    return df.where(predicate(F.col(source))).select(*keep, function(F.col(source)).alias(out))


def flat_map(
    df: DataFrame,
    keep: Sequence[str],
    source: str,
    function: Callable[[object], Iterable[tuple]],
    out_schema: T.StructType,
) -> DataFrame:
    """Apply ``function`` to each value of ``source``; every tuple it yields becomes a row of
    ``keep`` columns followed by the tuple's fields (``out_schema``)."""
    keep = list(keep)
    in_fields = [df.schema[c] for c in keep]
    schema = T.StructType(in_fields + list(out_schema.fields))
    names = [f.name for f in schema.fields]

    def expand(batches):
        for batch in batches:
            rows = []
            for values in zip(*(batch[c] for c in keep), batch[source]):
                head, value = values[:-1], values[-1]
                for produced in function(value):
                    rows.append((*head, *produced))
            yield pd.DataFrame(rows, columns=names)

    return df.select(*keep, source).mapInPandas(expand, schema)
