"""Per-record running totals on a stream: one output row per input row.

Spark's streaming aggregations emit one row per key and micro-batch.  To emit a row for every
record with its key's total so far, the stream is grouped by a hash bucket of the key and a
pandas function, applied per bucket and micro-batch, sorts the bucket's rows by the order
columns, adds each key's running sum to its saved total and stores the new totals.

Grouping by bucket rather than by key matters: the per-group cost of stateful pandas functions
is large, so with one group per key a vocabulary of words would cost far more than the work
itself.  A bucket's state holds the totals of the keys hashed into it (``words, totals``
arrays).  The state lives in the checkpoint, so totals continue across restarts; the bucket
count is part of that state and must stay the same for the life of a checkpoint.  Micro-batches
must arrive in order (a live stream's arrival order).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

DEFAULT_BUCKETS = 1024
BUCKET_STATE = T.StructType(
    [
        T.StructField("keys", T.ArrayType(T.StringType())),
        T.StructField("totals", T.ArrayType(T.LongType())),
    ]
)


def running_totals(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    value: str | None,
    out: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add column ``out``: the sum of ``value`` (or the count, when ``value`` is None) over all
    rows of the same ``key`` (a string column) up to and including this one in ``order``."""
    fields = list(stream.schema.fields) + [T.StructField(out, T.LongType())]
    names = [f.name for f in fields]
    order = list(order)

    def advance(bucket, chunks, state):
        parts = list(chunks)
        if not parts:
            return
        saved = dict(zip(*state.get)) if state.exists else {}
        rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
        rows = rows.iloc[np.lexsort([rows[c].to_numpy() for c in reversed(order)])]
        groups = rows.groupby(key, sort=False)
        if value is None:
            running = groups.cumcount().to_numpy(dtype="int64") + 1
        else:
            running = groups[value].cumsum().to_numpy(dtype="int64")
        before = rows[key].map(saved).fillna(0).to_numpy(dtype="int64")
        rows = rows.assign(**{out: running + before})
        latest = rows.groupby(key, sort=False)[out].last()
        saved.update(zip(latest.index, latest.to_numpy().tolist()))
        state.update((list(saved.keys()), [int(v) for v in saved.values()]))
        yield rows[names + ["_bucket"]]

    bucketed = stream.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    totals = bucketed.groupBy("_bucket").applyInPandasWithState(
        advance,
        T.StructType(fields + [T.StructField("_bucket", T.LongType())]),
        BUCKET_STATE,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return totals.select(*names)
