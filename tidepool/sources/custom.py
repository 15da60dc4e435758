"""A user-defined source of landed ad events, readable as a table or as a stream.

The source serves a folder (or file) of Parquet ad-event data with one input partition per
event source: each partition opens the data, reads only its source's rows (row groups are
pruned by their statistics) and closes it.

The stream reader notes the files it has found in a numbered log in a shared folder.  Its offset is
a number of that log; Spark keeps it in the query's checkpoint, so a restarted stream continues with
the files noted after the last committed batch, whatever their names.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

SOURCE_NAME = "tidepool_ad_events"
SCHEMA = (
    "source_id string, eventTime bigint, eventId bigint, eventType string, "
    "eventInfo map<string,string>, has_event boolean"
)


def _file_system(path: str):
    """The file system of ``path`` (a local path or a URI) and the path within it."""
    import pyarrow.fs as pafs

    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))


def _data_files(path: str) -> list[str]:
    """Visible Parquet files at ``path`` (a file or a folder), in name order, as paths within its
    file system.  Only names are listed; no data is read here."""
    import pyarrow.fs as pafs

    fs, root = _file_system(path)
    if fs.get_file_info(root).type == pafs.FileType.File:
        return [root]
    found = []
    for entry in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        parts = entry.path[len(root) :].strip("/").split("/")
        if entry.type == pafs.FileType.File and not any(part.startswith((".", "_")) for part in parts):
            found.append(entry.path)
    return sorted(found)


class _FileLog:
    """Lists of found files in ``folder``, numbered from 1.  An entry appears whole and never changes."""

    def __init__(self, folder: str):
        self.folder = folder

    def entries(self) -> dict[int, str]:
        import pyarrow.fs as pafs

        fs, root = _file_system(self.folder)
        found = fs.get_file_info(pafs.FileSelector(root, allow_not_found=True))
        return {int(e.base_name): e.path for e in found if e.base_name.isdigit()}

    def files(self, after: int, upto: int) -> list[str]:
        fs, _ = _file_system(self.folder)
        found = []
        for number, path in sorted(self.entries().items()):
            if after < number <= upto:
                with fs.open_input_stream(path) as entry:
                    found += json.loads(entry.read())
        return found

    def note_new(self, files: list[str]) -> int:
        """Add an entry for those of ``files`` in no entry yet, if any; returns the last number."""
        last = max(self.entries(), default=0)
        known = set(self.files(0, last))
        new = [f for f in files if f not in known]
        if not new:
            return last
        fs, root = _file_system(self.folder)
        fs.create_dir(root, recursive=True)
        draft = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(draft) as entry:
            entry.write(json.dumps(new).encode())
        fs.move(draft, f"{root}/{last + 1}")
        return last + 1


class SourcePartition(InputPartition):
    """The rows of one event source in a slice of the data files, or of all but the ``others``."""

    def __init__(self, path: str, files: list[str], source_id: str | None, others: list[str] | None = None):
        super().__init__(source_id)
        self.path = path
        self.files = files
        self.source_id = source_id
        self.others = others


def _source_partitions(path: str, files: list[str], sources: list[str]) -> list[SourcePartition]:
    """One partition for each known source and one for all others, so that every row is in one."""
    return [*(SourcePartition(path, files, source) for source in sources), SourcePartition(path, files, None, sources)]


def _read_partition(partition: SourcePartition) -> Iterator:
    """Arrow record batches of one source's rows: the record's fields flattened, with
    ``has_event`` false for null records.  No row is converted to Python objects."""
    import pyarrow as pa
    import pyarrow.dataset as ds

    if not partition.files:
        return
    data = ds.dataset(partition.files, format="parquet", filesystem=_file_system(partition.path)[0])
    source = ds.field("source_id")
    wanted = source == partition.source_id
    if partition.others is not None:
        wanted = source.is_null() | ~source.isin(pa.array(partition.others, pa.string()))
    scanner = data.scanner(columns=["source_id", "event"], filter=wanted)
    batches = scanner.to_batches()
    try:
        yield from _flattened(batches)
    finally:
        # Close the scan of this partition's files before the task ends.
        del batches, scanner, data


def _flattened(batches) -> Iterator:
    import pyarrow as pa
    import pyarrow.compute as pc

    for batch in batches:
        if batch.num_rows == 0:
            continue
        event = batch.column("event")
        fields = event.flatten()
        names = [f.name for f in event.type]
        yield pa.RecordBatch.from_arrays(
            [batch.column("source_id")]
            + [fields[names.index(n)] for n in ("eventTime", "eventId", "eventType", "eventInfo")]
            + [pc.is_valid(event)],
            names=["source_id", "eventTime", "eventId", "eventType", "eventInfo", "has_event"],
        )


class _BatchReader(DataSourceReader):
    def __init__(self, path: str, sources: list[str]):
        self.path = path
        self.sources = sources

    def partitions(self):
        return _source_partitions(self.path, _data_files(self.path), self.sources)

    def read(self, partition):
        yield from _read_partition(partition)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, path: str, sources: list[str], log: str):
        self.path = path
        self.sources = sources
        self.log = _FileLog(log)

    def initialOffset(self) -> dict:
        return {"log": 0}

    def latestOffset(self) -> dict:
        return {"log": self.log.note_new(_data_files(self.path))}

    def partitions(self, start: dict, end: dict):
        return _source_partitions(self.path, self.log.files(start["log"], end["log"]), self.sources)

    def read(self, partition):
        yield from _read_partition(partition)

    def commit(self, end: dict) -> None:
        pass


class AdEventSource(DataSource):
    """Options: ``path`` (Parquet ad events), ``sources`` (a JSON array of source ids, one
    partition each) and, for a stream, ``log`` (a shared folder of its own for the files found).

    One more partition holds all other sources, which may appear while a stream runs."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def _args(self):
        return self.options["path"], json.loads(self.options.get("sources", "[]"))

    def reader(self, schema):
        return _BatchReader(*self._args())

    def streamReader(self, schema):
        return _StreamReader(*self._args(), self.options["log"])


def register(spark: SparkSession) -> None:
    spark.dataSource.register(AdEventSource)


def source_ids(spark: SparkSession, path: str) -> list[str]:
    """The distinct source ids of the data: one small aggregate, one id per event source."""
    rows = spark.read.parquet(path).select("source_id").where("source_id is not null").distinct().collect()
    return sorted(r["source_id"] for r in rows)


def read_ad_events(spark: SparkSession, path: str, sources: list[str], log: str | None = None) -> DataFrame:
    """Landed ad events through the user-defined source: non-null records with their source.

    With ``log``, a shared folder that a restarted stream is given again, they are read as a stream."""
    register(spark)
    reader = (spark.readStream.option("log", log) if log else spark.read).format(SOURCE_NAME)
    df = reader.option("path", path).option("sources", json.dumps(sources)).load()
    return df.where(F.col("has_event")).drop("has_event")
