"""DuckDB statements of the jobs' results, used by the tests to check the Spark plans.

These fragments define, in plain SQL over the landing-zone tables, the lines of landed files,
the Java-style split into tokens and the start offsets of consumer groups.  Each job module
builds its own statements from them, named for what they compute.
"""

from __future__ import annotations


def newest_visible_files(folder: str) -> str:
    """Newest version of every visible file under ``folder``: ``path, modificationTime, content``."""
    return f"""
    SELECT path, modificationTime, content FROM landed_files f
    WHERE starts_with(path, '{folder}')
      AND NOT regexp_matches(path, '/[._][^/]*$')
      AND modificationTime = (SELECT max(modificationTime) FROM landed_files g WHERE g.path = f.path)"""


def every_visible_version(folder: str) -> str:
    """Every version of every visible file under ``folder``."""
    return f"""
    SELECT path, modificationTime, content FROM landed_files
    WHERE starts_with(path, '{folder}') AND NOT regexp_matches(path, '/[._][^/]*$')"""


def file_lines(files_sql: str) -> str:
    """CTEs ending in ``lines(path, modificationTime, line_no, line)`` for the given files."""
    return f"""
    picked AS ({files_sql}),
    texts AS (SELECT path, modificationTime, decode(content) AS t FROM picked),
    bodies AS (
        SELECT path, modificationTime,
               CASE WHEN suffix(t, chr(10)) THEN left(t, length(t) - 1) ELSE t END AS body
        FROM texts WHERE t <> ''),
    split_bodies AS (SELECT path, modificationTime, string_split(body, chr(10)) AS a FROM bodies),
    raw_lines AS (
        SELECT path, modificationTime, unnest(range(len(a))) AS line_no, unnest(a) AS raw
        FROM split_bodies),
    lines AS (
        SELECT path, modificationTime, line_no,
               CASE WHEN suffix(raw, chr(13)) THEN left(raw, length(raw) - 1) ELSE raw END AS line
        FROM raw_lines)"""


def java_split(text: str, delimiter: str) -> str:
    """A list expression: ``text`` split at ``delimiter`` with trailing empty pieces dropped."""
    return (
        f"CASE WHEN {text} = '' THEN [''] "
        f"WHEN rtrim({text}, '{delimiter}') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, '{delimiter}'), '{delimiter}') END"
    )


def tokens_of(source: str, keep: str, delimiter: str) -> str:
    """``SELECT keep, pos, word`` for the tokens of column ``line`` of ``source``."""
    return f"""
    SELECT {keep}, unnest(range(len(a))) AS pos, unnest(a) AS word
    FROM (SELECT *, {java_split('line', delimiter)} AS a FROM {source})"""


def group_starts(group: str, topics: list[str], fallback: str | None) -> str:
    """``SELECT topic, partition, start_offset`` of a consumer group over ``topics``."""
    names = ", ".join(f"'{t}'" for t in topics)
    commits = f"SELECT * FROM committed_offsets WHERE group_id = '{group}' AND topic IN ({names})"
    if fallback is None:
        return f'SELECT topic, "partition", next_offset AS start_offset FROM ({commits})'
    return f"""
    SELECT coalesce(c.topic, p.topic) AS topic, coalesce(c."partition", p."partition") AS "partition",
           coalesce(c.next_offset, p.{fallback}_offset) AS start_offset
    FROM ({commits}) c
    FULL OUTER JOIN (SELECT * FROM partition_offsets WHERE topic IN ({names})) p
      ON c.topic = p.topic AND c."partition" = p."partition\""""


def resumed(topics: list[str], starts_sql: str) -> str:
    """Messages of ``topics`` at or after their partition's start offset."""
    names = ", ".join(f"'{t}'" for t in topics)
    return f"""
    SELECT l.* FROM topic_log l LEFT JOIN ({starts_sql}) s
      ON l.topic = s.topic AND l."partition" = s."partition"
    WHERE l.topic IN ({names}) AND (s.start_offset IS NULL OR l."offset" >= s.start_offset)"""
