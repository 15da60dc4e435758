"""Plain-Python statements of the job results, computed row by row from the Parquet tables.

They are deliberately simple and independent of the Spark code: the tests compare the jobs
with them on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def java_split(text: str, delimiter: str) -> list[str]:
    if text == "":
        return [""]
    pieces = text.split(delimiter)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def file_lines(content: bytes) -> list[str]:
    text = content.decode("utf-8", "replace")
    if text == "":
        return []
    if text.endswith("\n"):
        text = text[:-1]
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def message_lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def newest_visible(folder: str, prefix: str) -> list[dict]:
    newest: dict[str, dict] = {}
    for row in table(folder, "landed_files"):
        path = row["path"]
        if not path.startswith(prefix) or path.rsplit("/", 1)[-1].startswith((".", "_")):
            continue
        if path not in newest or row["modificationTime"] > newest[path]["modificationTime"]:
            newest[path] = row
    return list(newest.values())


def record_json(event_id, info, event_time, event_type) -> str:
    obj = {}
    if event_id is not None:
        obj["eventId"] = event_id
    if info is not None:
        obj["eventInfo"] = {k: v for k, v in sorted(dict(info).items()) if v is not None}
    if event_time is not None:
        obj["eventTime"] = event_time
    if event_type is not None:
        obj["eventType"] = event_type
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))


def event_json(event: dict) -> str:
    return record_json(event["eventId"], event["eventInfo"], event["eventTime"], event["eventType"])


def epoch_millis(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return micros // 1000


def general_event_record(row: dict) -> tuple:
    info = None
    props = row["props"]
    if props is not None:
        try:
            doc = json.loads(props)
        except ValueError:
            doc = None
        if isinstance(doc, dict) and "k" in doc:
            k = doc["k"]
            text = k if isinstance(k, str) else (None if k is None else json.dumps(k, separators=(",", ":")))
            info = {"k": text}
    event_type = None if row["event_type"] is None else row["event_type"].upper()
    event_time = None if row["ts"] is None else epoch_millis(row["ts"])
    return row["event_id"], info, event_time, event_type


def csv_fields(line: str) -> list[str] | None:
    """Fields of a comma-separated line with double-quote quoting, or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, value = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        value.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                value.append(line[j])
                j += 1
            fields.append("".join(value))
            i = j
            if i == n:
                return fields
            if line[i] != ",":
                return None
            i += 1
        else:
            j = line.find(",", i)
            if j < 0:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def csv_record(line: str) -> tuple | None:
    fields = csv_fields(line)
    if fields is None or len(fields) != 5:
        return None
    values = [f if f != "" else None for f in fields]
    numbers = []
    for v in values[:2]:
        if v is None:
            numbers.append(None)
            continue
        body = v[1:] if v[:1] in "+-" else v
        if not body or not all("0" <= c <= "9" for c in body):
            return None
        number = int(v)
        if not -(2**63) <= number < 2**63:
            return None
        numbers.append(number)
    return (*numbers, *values[2:])


def ad_event(value: bytes | None) -> dict | None:
    """A message value as an ad event by Python's JSON reader, or None when it is none."""
    names = []
    try:
        doc = json.loads((value or b"").decode("utf-8", "replace"), object_pairs_hook=lambda pairs: names.append([name for name, _ in pairs]) or dict(pairs))
    except ValueError:
        return None
    whole = lambda v: v is None or type(v) is int and -(2**63) <= v < 2**63
    text = lambda v: v is None or isinstance(v, str)
    if not isinstance(doc, dict) or any(len(own) > len(set(own)) for own in names):
        return None
    info = doc.get("eventInfo")
    right = whole(doc.get("eventId")) and whole(doc.get("eventTime")) and text(doc.get("eventType"))
    return doc if right and (info is None or isinstance(info, dict) and all(map(text, info.values()))) else None
