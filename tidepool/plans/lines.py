"""Jobs over the live line stream: case mapping, tokens, user functions, sketches, running
totals, stream ingestion and key-value delivery."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.text import full_lower, full_upper, split_tokens
from tidepool.operators import sketches
from tidepool.operators.indexing import with_position
from tidepool.operators.running import running_total
from tidepool.operators.tokenize import tokenize, with_one, word_count
from tidepool.operators.udf import flat_map, map_filter
from tidepool.plans import sql_views
from tidepool.session import new_work_dir
from tidepool.sinks import kv_store
from tidepool.sinks.topics import message_columns, text_message_value
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.outputs import read_output
from tidepool.streaming.runner import exactly_once_files, run_to_end
from tidepool.streaming.ordered_totals import read_running_totals, running_totals_writer
from tidepool.streaming.state import running_totals
from tidepool.schemas import WORD_COUNTS
from tidepool.streaming.totals import current_totals, keep_totals

INLINE_LETTERS = ["a", "b", "c", "d", "e", "f"]
TARGET_TOPIC = "topic3"


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """The line_arrivals table of a landing folder."""
    return read_table(spark, tables, "line_arrivals")


def token_counts_per_line(line_frame: DataFrame) -> DataFrame:
    """``line_seq, conn_id, tokens``: the number of space-separated tokens of each line."""
    return line_frame.select("line_seq", "conn_id", F.size(split_tokens(F.col("line"), " ")).alias("tokens"))


# ------------------------------------------------------------------ stateless


def to_upper(spark: SparkSession, tables: str) -> DataFrame:
    """Each line upper-cased by the Unicode default full case mapping."""
    return _arrivals(spark, tables).select("line_seq", full_upper(F.col("line")).alias("value"))


def to_lower(spark: SparkSession, tables: str) -> DataFrame:
    """Each line lower-cased by the Unicode default full case mapping."""
    return _arrivals(spark, tables).select("line_seq", full_lower(F.col("line")).alias("value"))


def split_line_tokens(spark: SparkSession, tables: str, delimiter: str = " ") -> DataFrame:
    """``line_seq, tokens``: each line split at ``delimiter``, trailing empty tokens dropped."""
    return _arrivals(spark, tables).select("line_seq", split_tokens(F.col("line"), delimiter).alias("tokens"))


def tokenize_space(spark: SparkSession, tables: str) -> DataFrame:
    """``line_seq, pos, word, one`` for every space-separated token."""
    return with_one(tokenize(_arrivals(spark, tables), "line", " ", "line_seq"))


def topic_encode_records(spark: SparkSession, tables: str, topic: str = TARGET_TOPIC) -> DataFrame:
    """Each line as a keyless message for ``topic``: ``line_seq, topic, key, value``."""
    return _arrivals(spark, tables).select(
        "line_seq", *message_columns(topic, text_message_value(F.col("line")))
    )


def inline_table(spark: SparkSession, tables: str) -> DataFrame:
    """``idx, value``: a bounded table of the line values in arrival order, repeats included,
    with each value's 0-based position."""
    positioned = with_position(_arrivals(spark, tables).select("line_seq", "line"), "line_seq", "idx")
    return positioned.select(F.col("idx").cast("int").alias("idx"), F.col("line").alias("value"))


def values_table(spark: SparkSession, values: list[str]) -> DataFrame:
    """``idx, value`` for a list of strings given in the job itself."""
    return spark.createDataFrame(list(enumerate(values)), "idx int, value string")


# ------------------------------------------------------------------ user functions


@F.pandas_udf(T.BooleanType())
def has_visible_char(values: pd.Series) -> pd.Series:
    """True when the text holds a character other than U+0020."""
    return values.str.strip(" ").str.len() > 0


@F.pandas_udf(T.IntegerType())
def code_point_length(values: pd.Series) -> pd.Series:
    """Length in Unicode code points."""
    return values.str.len().astype("int32")


def udf_map_filter(spark: SparkSession, tables: str) -> DataFrame:
    """``line_seq, n_chars`` for lines holding a character other than a space, through a
    user's predicate and function."""
    return map_filter(_arrivals(spark, tables), ["line_seq"], has_visible_char, code_point_length, "line", "n_chars")


def java_split(text: str, delimiter: str = " ") -> list[str]:
    """Split like Java's ``String.split`` with limit 0: trailing empty pieces are dropped."""
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def non_empty_tokens(line: str):
    """A user's one-to-many function: ``(pos, word, len)`` of each non-empty token."""
    for pos, word in enumerate(java_split(line)):
        if word:
            yield (pos, word, len(word))


TOKEN_SCHEMA = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("len", T.IntegerType()),
    ]
)


def udtf_flat_map(spark: SparkSession, tables: str) -> DataFrame:
    """``line_seq, pos, word, len`` of the non-empty tokens of each line, through a user's
    one-to-many function."""
    return flat_map(_arrivals(spark, tables), ["line_seq"], "line", non_empty_tokens, TOKEN_SCHEMA)


# ------------------------------------------------------------------ sketches


def _words(spark: SparkSession, tables: str) -> DataFrame:
    return tokenize(_arrivals(spark, tables), "line", " ")


def approx_distinct_words(spark: SparkSession, tables: str) -> DataFrame:
    """An estimate of the number of distinct tokens (HyperLogLog++, about 0.5% error)."""
    return _words(spark, tables).agg(sketches.approx_distinct(F.col("word"), 0.005).alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, tables: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Tokens holding at least ``phi`` of all tokens, with counts at most ``eps * N`` too low."""
    return sketches.heavy_hitters(_words(spark, tables), "word", phi, eps)


def approx_word_frequencies(spark: SparkSession, tables: str, width: int = 8192, depth: int = 7) -> DataFrame:
    """An estimate of every token's count from a count-min sketch, never too low."""
    return sketches.count_min_estimates(_words(spark, tables), "word", width, depth)


# ------------------------------------------------------------------ keyed sums


def keyed_sum(token_counts: DataFrame) -> DataFrame:
    """``conn_id, total``: the sum of tokens per connection.  Accepts batch or stream input."""
    return token_counts.groupBy("conn_id").agg(F.sum("tokens").cast("bigint").alias("total"))


def keyed_sum_final(spark: SparkSession, tables: str) -> DataFrame:
    """Final token totals per connection over the bounded table; no intermediate totals."""
    return keyed_sum(token_counts_per_line(_arrivals(spark, tables)))


def rolling_sum_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded-input form of :func:`rolling_sum`, with hot connections split into ranges."""
    counts = token_counts_per_line(_arrivals(spark, tables))
    totals = running_total(counts, ["conn_id"], ["line_seq"], "tokens", "total")
    return totals.select("line_seq", "conn_id", "tokens", "total")


ROLLING_SUM = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("conn_id", T.StringType()),
        T.StructField("tokens", T.IntegerType()),
        T.StructField("total", T.LongType()),
    ]
)
RUNNING_WORD_COUNTS = T.StructType(
    [
        T.StructField("line_seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("cnt", T.LongType()),
    ]
)


def rolling_sum(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """For every line, its connection's running token total, computed on the line stream.

    Each micro-batch is summed on the JVM with hot connections split into ranges and added to
    the connection totals of earlier batches, which are kept in a keyed log across restarts."""
    work = work or new_work_dir(spark, "rolling_sum")
    counts = token_counts_per_line(stream_table(spark, tables, "line_arrivals", max_files_per_trigger))
    run_to_end(running_totals_writer(counts, ["conn_id"], ["line_seq"], "tokens", "total", work))
    return read_running_totals(spark, work, ROLLING_SUM)


def rolling_sum_state(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """:func:`rolling_sum` with the totals in Spark's state store, through a pandas function per
    key bucket (see :mod:`tidepool.streaming.state`)."""
    work = work or new_work_dir(spark, "rolling_sum_state")
    counts = token_counts_per_line(stream_table(spark, tables, "line_arrivals", max_files_per_trigger))
    totals = running_totals(counts, "conn_id", ["line_seq"], "tokens", "total")
    out = totals.select("line_seq", "conn_id", "tokens", "total")
    run_to_end(exactly_once_files(out, f"{work}/output", f"{work}/checkpoint"))
    return read_output(spark, f"{work}/output", out.schema)


def word_count_stream(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of each token on the line stream: one row per token occurrence with the
    word's count so far in ``(line_seq, pos)`` order.

    Each micro-batch is counted on the JVM with hot words split into ranges and added to the
    word totals of earlier batches, which are kept in a keyed log across restarts."""
    work = work or new_work_dir(spark, "word_count_stream")
    tokens = tokenize(stream_table(spark, tables, "line_arrivals", max_files_per_trigger), "line", " ", "line_seq")
    run_to_end(running_totals_writer(tokens, ["word"], ["line_seq", "pos"], None, "cnt", work))
    return read_running_totals(spark, work, RUNNING_WORD_COUNTS)


def word_count_stream_state(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """:func:`word_count_stream` with the totals in Spark's state store, through a pandas
    function per key bucket (see :mod:`tidepool.streaming.state`)."""
    work = work or new_work_dir(spark, "word_count_stream_state")
    tokens = tokenize(stream_table(spark, tables, "line_arrivals", max_files_per_trigger), "line", " ", "line_seq")
    counted = running_totals(tokens, "word", ["line_seq", "pos"], None, "cnt")
    out = counted.select("line_seq", "pos", "word", "cnt")
    run_to_end(exactly_once_files(out, f"{work}/output", f"{work}/checkpoint"))
    return read_output(spark, f"{work}/output", out.schema)


def word_count_stream_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Bounded-input form of :func:`word_count_stream`, with hot words split into ranges."""
    tokens = tokenize(_arrivals(spark, tables), "line", " ", "line_seq")
    counted = running_total(tokens, ["word"], ["line_seq", "pos"], None, "cnt")
    return counted.select("line_seq", "pos", "word", "cnt")


def word_totals_writer(line_stream: DataFrame, work: str):
    """Writer of a streaming word count over ``line_stream``: totals in the state store, changed
    totals appended to ``work/totals`` after each micro-batch, progress in ``work/checkpoint``.
    Starting it again with the same ``work`` resumes from the saved progress."""
    counts = word_count(tokenize(line_stream, "line", " "))
    return keep_totals(counts, ["word"], f"{work}/totals", f"{work}/checkpoint")


def streaming_word_totals(line_stream: DataFrame, work: str) -> None:
    """Run :func:`word_totals_writer` over the lines available now and wait for it."""
    run_to_end(word_totals_writer(line_stream, work))


def word_totals(spark: SparkSession, work: str) -> DataFrame:
    """The current totals of a streaming word count run in ``work``."""
    return current_totals(spark, f"{work}/totals", ["word"], WORD_COUNTS)


def word_count_stream_totals(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-word totals of the line stream, updated per micro-batch; returns the final state."""
    work = work or new_work_dir(spark, "word_count_stream_totals")
    streaming_word_totals(stream_table(spark, tables, "line_arrivals", max_files_per_trigger), work)
    return word_totals(spark, work)


# ------------------------------------------------------------------ ingestion and delivery


def line_stream(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest the line stream exactly once: ``line_seq, line`` for every line that arrived."""
    work = work or new_work_dir(spark, "line_stream")
    out = stream_table(spark, tables, "line_arrivals", max_files_per_trigger).select("line_seq", "line")
    run_to_end(exactly_once_files(out, f"{work}/output", f"{work}/checkpoint"))
    return read_output(spark, f"{work}/output", out.schema)


def case_change_job(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Two inline letter sources upper-cased and the line stream lower-cased, each under its
    own label: ``label, seq, value``."""
    work = work or new_work_dir(spark, "case_change_job")
    letters = values_table(spark, INLINE_LETTERS)
    inline = [
        letters.select(F.lit(label).alias("label"), F.col("idx").cast("bigint").alias("seq"), full_upper(F.col("value")).alias("value"))
        for label in ("numStream1Sink", "numStream2Sink")
    ]
    streamed = stream_table(spark, tables, "line_arrivals", max_files_per_trigger).select(
        F.lit("numStream3Sink").alias("label"), F.col("line_seq").alias("seq"), full_lower(F.col("line")).alias("value")
    )
    run_to_end(exactly_once_files(streamed, f"{work}/output", f"{work}/checkpoint"))
    lowered = read_output(spark, f"{work}/output", streamed.schema)
    return inline[0].unionByName(inline[1]).unionByName(lowered)


def kv_upsert_sink(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Merge the stream of key-value writes into a store that keeps the latest value per key."""
    work = work or new_work_dir(spark, "kv_upsert_sink")
    writes = stream_table(spark, tables, "kv_updates", max_files_per_trigger).select("key", "value", "seq")
    run_to_end(kv_store.upsert_stream(writes, f"{work}/store", f"{work}/checkpoint"))
    return kv_store.read_store(spark, f"{work}/store")


def line_kv_sink_job(
    spark: SparkSession, tables: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Send each line of the line stream to the key-value store: the key is the connection,
    the value the line and the order its arrival, so the store holds each connection's
    latest line."""
    work = work or new_work_dir(spark, "line_kv_sink_job")
    arrivals = stream_table(spark, tables, "line_arrivals", max_files_per_trigger)
    writes = kv_store.as_writes(arrivals, F.col("conn_id"), F.col("line"), F.col("line_seq"))
    run_to_end(kv_store.upsert_stream(writes, f"{work}/store", f"{work}/checkpoint"))
    return kv_store.read_store(spark, f"{work}/store")


# ------------------------------------------------------------------ DuckDB statements of the results

_TOKENS = sql_views.tokens_of("line_arrivals", "line_seq, conn_id", " ")

SPACE_TOKENS_SQL = f"""
SELECT line_seq, CAST(pos AS INTEGER) AS pos, word, 1 AS one FROM ({_TOKENS})"""

SPLIT_LINE_TOKENS_SQL = f"""
SELECT line_seq, {sql_views.java_split('line', ' ')} AS tokens FROM line_arrivals"""

CONNECTION_TOKEN_TOTALS_SQL = f"""
SELECT conn_id, CAST(sum(len({sql_views.java_split('line', ' ')})) AS BIGINT) AS total
FROM line_arrivals GROUP BY conn_id"""

RUNNING_CONNECTION_TOKEN_TOTALS_SQL = f"""
SELECT line_seq, conn_id, tokens,
       CAST(sum(tokens) OVER (PARTITION BY conn_id ORDER BY line_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM (SELECT line_seq, conn_id, CAST(len({sql_views.java_split('line', ' ')}) AS INTEGER) AS tokens
      FROM line_arrivals)"""

RUNNING_WORD_COUNTS_SQL = f"""
SELECT line_seq, CAST(pos AS INTEGER) AS pos, word,
       CAST(count(*) OVER (PARTITION BY word ORDER BY line_seq, pos
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cnt
FROM ({_TOKENS})"""

SPACE_WORD_COUNTS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM ({_TOKENS}) GROUP BY word"""

LINE_POSITIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line_seq) - 1 AS INTEGER) AS idx, line AS value
FROM line_arrivals"""

ARRIVED_LINES_SQL = "SELECT line_seq, line FROM line_arrivals"

LINE_MESSAGES_SQL = f"""
SELECT line_seq, '{TARGET_TOPIC}' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value
FROM line_arrivals"""

VISIBLE_LINE_LENGTHS_SQL = """
SELECT line_seq, CAST(length(line) AS INTEGER) AS n_chars FROM line_arrivals
WHERE rtrim(line, ' ') <> ''"""

NON_EMPTY_TOKENS_SQL = f"""
SELECT line_seq, CAST(pos AS INTEGER) AS pos, word, CAST(length(word) AS INTEGER) AS len
FROM ({_TOKENS}) WHERE word <> ''"""

LATEST_CONNECTION_LINES_SQL = """
SELECT conn_id AS key, line AS value, line_seq AS seq FROM (
    SELECT *, row_number() OVER (PARTITION BY conn_id ORDER BY line_seq DESC) AS rn FROM line_arrivals)
WHERE rn = 1"""

LATEST_KEY_VALUES_SQL = """
SELECT key, value, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn FROM kv_updates)
WHERE rn = 1"""


def kv_value_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every value each key held: ``key, value, from_seq, until_seq``, where the write at
    ``from_seq`` stayed current until the key's next write at ``until_seq`` (null while it is
    still current).  Replayed writes are copies of one write and count once.  Hot keys are
    split into ranges of ``seq``, so no task holds a whole key."""
    from tidepool.operators.running import next_in_order

    writes = read_table(spark, tables, "kv_updates").select("key", "value", "seq").dropDuplicates(["seq"])
    history = next_in_order(writes, ["key"], "seq", "until_seq")
    return history.select("key", "value", F.col("seq").alias("from_seq"), "until_seq")


VALUE_HISTORY_SQL = """
SELECT key, value, seq AS from_seq, lead(seq) OVER (PARTITION BY key ORDER BY seq) AS until_seq
FROM (SELECT DISTINCT key, value, seq FROM kv_updates)"""
