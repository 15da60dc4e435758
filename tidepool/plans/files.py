"""Jobs over landed text files: scanning folders as lines, watching for changed files,
streaming the files present at start, and printing labelled results.

Batch jobs take a binary-file listing (the ``landed_files`` table, or
:func:`tidepool.sources.files.read_folder` of a real folder).  Streaming jobs watch a real
folder with Spark's file source; its checkpoint keeps the set of files already processed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.tokenize import tokenize, word_count
from tidepool.plans import sql_views
from tidepool.plans.word_counts import LINES_FOLDER, WORDS_FOLDER, comma_word_counts
from tidepool.session import new_work_dir, whole_writes, write_once
from tidepool.sinks.text import labelled, pair_text, write_lines
from tidepool.sources import files
from tidepool.sources.tables import read_table, stream_table
from tidepool.streaming.outputs import read_output
from tidepool.streaming.runner import exactly_once_files, run_to_end
from tidepool.schemas import WORD_COUNTS
from tidepool.streaming.totals import current_totals, keep_totals

RESULT_LABEL = "resultStream"
STREAM_LABEL = "Stream1"
BATCH_LABEL = "Stream2"


def text_scan(spark: SparkSession, tables: str, folder: str = LINES_FOLDER) -> DataFrame:
    """``path, line_no, line`` for every line of the newest visible files under ``folder``."""
    return files.folder_lines(read_table(spark, tables, "landed_files"), folder)


def tokenize_comma(spark: SparkSession, tables: str) -> DataFrame:
    """``path, line_no, pos, word, one`` for every comma-separated token of the word files."""
    lines = files.folder_lines(read_table(spark, tables, "landed_files"), WORDS_FOLDER)
    return tokenize(lines, "line", ",", "path", "line_no").withColumn("one", F.lit(1))


def changed_versions(listing: DataFrame, seen: DataFrame | None) -> DataFrame:
    """File versions of ``listing`` not in ``seen`` (``path, modificationTime``): new files and
    files whose modification time changed since the last look."""
    if seen is None:
        return listing
    return listing.join(seen.select("path", "modificationTime"), ["path", "modificationTime"], "left_anti")


def watch_folder(spark: SparkSession, listing: DataFrame, folder: str, work: str) -> DataFrame:
    """One look of a continuous folder watch: the lines of every visible file version under
    ``folder`` that the watch has not seen yet, each version read whole from its start.

    The lines are written to a new table below ``work/lines`` first; only then are the versions
    added to ``work/seen``, so a look that fails part way is simply repeated by the next one.
    Returns ``path, modificationTime, line_no, line`` of this look.
    """
    seen_table = f"{work}/seen"
    looks = whole_writes(spark, seen_table)
    seen = spark.read.parquet(*looks) if looks else None
    new = changed_versions(files.under_folder(listing, folder), seen)
    out = f"{work}/lines/look={uuid.uuid4().hex}"
    files.lines_of(new, "modificationTime").write.parquet(out)
    looked = spark.read.parquet(out)
    looked.select("path", "modificationTime").distinct().write.parquet(f"{seen_table}/{uuid.uuid4().hex}")
    return looked


def text_reread_changed(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Lines of every version of the visible line files, as a folder watch that reads a changed
    file again from its start reports them; each version seen is remembered in ``work``."""
    work = work or new_work_dir(spark, "text_reread_changed")
    listing = read_table(spark, tables, "landed_files")
    return watch_folder(spark, listing, LINES_FOLDER, work)


def labelled_text_sink(spark: SparkSession, tables: str, label: str | None = RESULT_LABEL) -> DataFrame:
    """The comma word counts as labelled text lines, ``label> (word,cnt)``, written as text
    files; returns ``word, text``."""
    out = new_work_dir(spark, "labelled_text_sink")
    counts = comma_word_counts(spark, tables)
    printed = counts.select("word", labelled(pair_text(F.col("word"), F.col("cnt")), label).alias("text"))
    printed.write.parquet(f"{out}/records")
    result = spark.read.parquet(f"{out}/records")
    write_lines(result, "text", f"{out}/lines")
    return result


# ------------------------------------------------------------------ streams over a folder


def _relative(path_col, root: str | None):
    """``path`` with the landing root removed, so reports name files as the landing zone does."""
    if not root:
        return path_col
    prefix = root.rstrip("/")
    return F.when(path_col.startswith(prefix), path_col.substr(F.lit(len(prefix) + 1), F.length(path_col))).otherwise(path_col)


def folder_stream_lines(
    spark: SparkSession, folder: str, root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of every file of ``folder`` as a stream: ``path, line_no, line``."""
    listing = files.stream_folder(spark, folder, max_files_per_trigger).withColumn(
        "path", _relative(F.col("path"), root)
    )
    return files.lines_of(listing)


def listed_lines(spark: SparkSession, tables: str, folder: str, work: str) -> DataFrame:
    """A stream of the lines of the newest visible files under ``folder``, from the listing table.

    Which versions are newest is settled on the first run and kept in ``work``.
    """
    listing = files.under_folder(read_table(spark, tables, "landed_files"), folder)
    newest = listing.groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    newest = spark.read.schema(newest.schema).parquet(write_once(newest, f"{work}/newest"))
    stream = files.under_folder(stream_table(spark, tables, "landed_files"), folder)
    return files.lines_of(stream.join(newest, ["path", "modificationTime"], "left_semi"))


def text_stream_once(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Lines of the word files, streamed once: ``path, line_no, line``."""
    work = work or new_work_dir(spark, "text_stream_once")
    return committed_lines(spark, listed_lines(spark, tables, WORDS_FOLDER, work), work)


def file_read_job(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """The line files read as a stream and as a batch, each line under its reader's label."""
    work = work or new_work_dir(spark, "file_read_job")
    streamed = committed_lines(spark, listed_lines(spark, tables, LINES_FOLDER, work), work)
    return labelled_readers(streamed, text_scan(spark, tables), work)


def word_count_unified(spark: SparkSession, tables: str, work: str | None = None) -> DataFrame:
    """Word counts of the line files by the streaming run of :func:`space_word_count`."""
    work = work or new_work_dir(spark, "word_count_unified")
    return streamed_word_count(spark, listed_lines(spark, tables, LINES_FOLDER, work), work)


def committed_lines(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Run a stream of lines to its end with exactly-once output in ``work``, and read that."""
    run_to_end(exactly_once_files(lines, f"{work}/output", f"{work}/checkpoint"))
    return read_output(spark, f"{work}/output", lines.schema)


def stream_once(
    spark: SparkSession,
    folder: str,
    work: str,
    root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files present in ``folder`` when the job starts, each line once, then stop.

    The checkpoint in ``work`` records the files processed, so a restart before the end neither
    repeats nor skips a file.  Returns the committed ``path, line_no, line`` rows.
    """
    return committed_lines(spark, folder_stream_lines(spark, folder, root, max_files_per_trigger), work)


def read_twice(spark: SparkSession, folder: str, work: str, root: str | None = None) -> DataFrame:
    """Read ``folder`` once as a run-once stream (``Stream1``) and once as a batch (``Stream2``)
    and print each line under its reader's label: ``label, path, line_no, line``.

    Each run also writes the labelled lines as text files to a new folder in ``work/printed``.
    """
    batch = files.read_folder_lines(spark, folder).withColumn("path", _relative(F.col("path"), root))
    return labelled_readers(stream_once(spark, folder, f"{work}/stream", root), batch, work)


def labelled_readers(streamed: DataFrame, batch: DataFrame, work: str) -> DataFrame:
    """Lines of both readers under their labels, also written as text to a new folder in ``work/printed``."""
    columns = ["path", "line_no", "line"]
    both = streamed.select(F.lit(STREAM_LABEL).alias("label"), *columns).unionByName(
        batch.select(F.lit(BATCH_LABEL).alias("label"), *columns)
    )
    printed = both.select(F.concat(F.col("label"), F.lit("> "), F.col("line")).alias("text"))
    write_lines(printed, "text", f"{work}/printed/{uuid.uuid4().hex}")
    return both


def space_word_count(lines: DataFrame) -> DataFrame:
    """The one word-count definition for batch and streaming input: ``word, cnt`` over the
    space-separated tokens of column ``line``."""
    return word_count(tokenize(lines, "line", " "))


def word_count_both_ways(spark: SparkSession, folder: str, work: str) -> tuple[DataFrame, DataFrame]:
    """Run :func:`space_word_count` on a batch read of ``folder`` and on a stream of the same
    files that stops once they are consumed; returns ``(batch, streamed)`` counts."""
    batch = space_word_count(files.read_folder_lines(spark, folder))
    return batch, streamed_word_count(spark, folder_stream_lines(spark, folder), work)


def streamed_word_count(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """:func:`space_word_count` of a stream of lines that runs to its end, with its totals in ``work``."""
    counts = space_word_count(lines)
    run_to_end(keep_totals(counts, ["word"], f"{work}/totals", f"{work}/checkpoint"))
    return current_totals(spark, f"{work}/totals", ["word"], WORD_COUNTS)


# ------------------------------------------------------------------ DuckDB statements of the results

LINE_FILE_LINES_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(LINES_FOLDER))}
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM lines"""

WORD_FILE_LINES_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(WORDS_FOLDER))}
SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM lines"""

COMMA_TOKENS_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(WORDS_FOLDER))}
SELECT path, CAST(line_no AS BIGINT) AS line_no, CAST(pos AS INTEGER) AS pos, word, 1 AS one
FROM ({sql_views.tokens_of('lines', 'path, line_no', ',')})"""

EVERY_VERSION_LINES_SQL = f"""
WITH {sql_views.file_lines(sql_views.every_visible_version(LINES_FOLDER))}
SELECT path, modificationTime, CAST(line_no AS BIGINT) AS line_no, line FROM lines"""

LABELLED_WORD_COUNTS_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(WORDS_FOLDER))},
tokens AS ({sql_views.tokens_of('lines', 'path', ',')})
SELECT word, '{RESULT_LABEL}> (' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS text
FROM tokens GROUP BY word"""

READ_TWICE_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(LINES_FOLDER))}
SELECT label, path, CAST(line_no AS BIGINT) AS line_no, line
FROM lines, (VALUES ('{STREAM_LABEL}'), ('{BATCH_LABEL}')) AS labels(label)"""

SPACE_WORD_COUNTS_OF_FILES_SQL = f"""
WITH {sql_views.file_lines(sql_views.newest_visible_files(LINES_FOLDER))},
tokens AS ({sql_views.tokens_of('lines', 'path', ' ')})
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"""
