"""Landing folders that grow during a test."""

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.parquet as pq


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(folder: str, table: str, rows: list[dict] | pa.Table, schema: pa.Schema | None = None) -> None:
    """Add a file with these rows to a table of the folder; it appears whole."""
    os.makedirs(f"{folder}/{table}.parquet", exist_ok=True)
    draft = f"{folder}/.{uuid.uuid4().hex}"
    pq.write_table(rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(rows, schema), draft)
    os.rename(draft, f"{folder}/{table}.parquet/{uuid.uuid4().hex}.parquet")


def land_in_parts(source: str, folder: str, table: str, parts: int, shuffled: bool = False) -> None:
    """Land a table of ``source`` as several files, in its order or with its rows dealt out."""
    whole = pq.read_table(f"{source}/{table}.parquet")
    size = -(-len(whole) // parts)
    for k in range(parts):
        land(folder, table, whole.take(list(range(k, len(whole), parts))) if shuffled else whole.slice(k * size, size))
