"""Landed text files as rows of lines.

A folder of files is represented by its binary-file listing: ``path, modificationTime, length,
content``, which is exactly what ``spark.read.format("binaryFile")`` returns.  The functions here
take such a listing, whether it was just read from a folder or kept as a table of every version
a folder watch has seen, and turn it into one row per line with its position in the file.

Reading whole files (not Spark's line reader) is deliberate: line numbers within a file need the
file in one piece, and the line rules differ from Spark's text reader, which also ends lines at a
lone carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import drop_one_trailing_cr, file_text_lines, utf8_text
from tidepool.schemas import FILE_LISTING
from tidepool.session import EVERY_AGE, broadcast_if_small


# Paths with several versions that may be broadcast.
MOST_CHANGED = 200_000


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The binary-file listing of every visible file under ``folder``, at any depth.

    Spark's file index already skips names that start with ``.`` or ``_``.
    """
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .where(visible(F.col("path")))
        .select([F.col(f.name) for f in FILE_LISTING.fields])
    )


def stream_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming binary-file listing of ``folder``: each file present or arriving, once.

    The consuming query's checkpoint keeps the set of files already read.  Run it with
    ``trigger(availableNow=True)`` to process the files present at start and then stop.
    """
    reader = spark.readStream.schema(FILE_LISTING).format("binaryFile").options(
        recursiveFileLookup="true", **EVERY_AGE
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).where(visible(F.col("path")))


def _folder_prefix(folder: str) -> str:
    return folder.rstrip("/") + "/"


def file_name(path: Column) -> Column:
    """The last segment of a path."""
    return F.substring_index(path, "/", -1)


def visible(path: Column) -> Column:
    """True unless the file name starts with ``.`` or ``_`` (in-flight copies, markers)."""
    name = file_name(path)
    return ~(name.startswith(".") | name.startswith("_"))


def under_folder(listing: DataFrame, folder: str) -> DataFrame:
    """Listing rows of visible files under ``folder`` at any depth."""
    return listing.where(F.col("path").startswith(_folder_prefix(folder)) & visible(F.col("path")))


def latest_versions(listing: DataFrame) -> DataFrame:
    """Keep only the newest version (greatest modificationTime) of each path.

    Only the narrow ``(path, modificationTime)`` columns are aggregated.  Most files have one
    version, so the list of paths with several is short; after a check of its size it is broadcast
    and the contents are not shuffled.
    """
    versions = listing.groupBy(F.col("path").alias("_path")).agg(
        F.max("modificationTime").alias("_newest"), F.min("modificationTime").alias("_oldest")
    )
    changed = broadcast_if_small(versions.where("_oldest < _newest").drop("_oldest"), MOST_CHANGED)
    older = (F.col("path") == F.col("_path")) & (F.col("modificationTime") < F.col("_newest"))
    return listing.join(changed, older, "left_anti")


def folder_files(listing: DataFrame, folder: str) -> DataFrame:
    """The visible files under ``folder`` as the folder holds them now: newest versions only."""
    return latest_versions(under_folder(listing, folder))


def lines_of(files: DataFrame, *keep: str) -> DataFrame:
    """One row per line of each file: ``*keep, path, line_no, line``.

    Content is decoded as UTF-8 and split at LF; one CR before an LF or at the end of the
    content is dropped, no line follows a final LF, empty content has no lines, other CRs stay.
    """
    cols = [F.col(c) for c in keep if c != "path"]
    exploded = files.select(
        "path",
        *cols,
        F.posexplode(file_text_lines(utf8_text(F.col("content")))).alias("line_no", "raw"),
    )
    return exploded.select(
        "path",
        *[c for c in keep if c != "path"],
        F.col("line_no").cast("bigint").alias("line_no"),
        drop_one_trailing_cr(F.col("raw")).alias("line"),
    )


def folder_lines(listing: DataFrame, folder: str) -> DataFrame:
    """``path, line_no, line`` for every line of the visible newest files under ``folder``."""
    return lines_of(folder_files(listing, folder))


def all_version_lines(listing: DataFrame, folder: str) -> DataFrame:
    """``path, modificationTime, line_no, line`` for every line of every version under ``folder``.

    A file that was appended to is read whole again, so its old lines repeat.
    """
    return lines_of(under_folder(listing, folder), "modificationTime")


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``path, line_no, line`` for every line of every visible file under ``folder``, with
    large files split across tasks.

    Spark's text reader splits files into blocks and reads lines at LF only (``lineSep``), so a
    CR before an LF stays at the line's end and is dropped here, as are the other line rules of
    :func:`lines_of`.  A line's number in its file is the number of lines in the earlier blocks
    of the file plus its index within its own block.  Blocks are read in order within a task,
    so that index comes from the row id; the per-block line counts are one small aggregate.
    """
    from pyspark.sql import Window

    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_id"),
            F.col("value").alias("raw"),
        )
    )
    blocks = raw.groupBy("path", "block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "path", "block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["path", "block"])
    # The path comes as a URI, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    return numbered.where(visible(path)).select(
        path.alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first")).cast("bigint").alias("line_no"),
        drop_one_trailing_cr(F.make_valid_utf8(F.col("raw"))).alias("line"),
    )
