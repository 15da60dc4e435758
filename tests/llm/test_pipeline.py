"""The corpus pipeline on rows with null, empty, repeated and toxic texts, made up for the test."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tidepool.session import bound_python_batches

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, words: int = 60) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(3, 9))) for _ in range(words))


def test_every_stage_keeps_clean_texts_once(spark, tmp_path):
    clean = [(k, prose(k), "en", "web", 1) for k in range(40)]
    toxic = [(k, f"{prose(k)} zorgon vilescum {prose(-k)}", "en", "web", 1) for k in range(100, 130)]
    odd = [(200, None, "en", "web", None), (201, "", None, None, 0), (202, prose(3), None, "mail", 1), (203, prose(3), "en", None, 1)]
    private = [(204, prose(204) + " password = correcthorsebattery", "en", "web", 1)]
    spark.createDataFrame(clean + toxic + odd + private, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, 1, 0) for k, *_ in clean] + [(k, 1, 1) for k, *_ in toxic]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {row.doc_id: row.text for row in kept.collect()}
    assert set(left["language"]) == set(range(40)) | set(range(100, 130)) | {202, 203, 204}
    assert set(left["toxicity"]) == set(range(40)) | {202, 203, 204}
    assert len(left["near_duplicates"]) == 41 and len({3, 202, 203} & set(left["near_duplicates"])) == 1
    assert left["personal_data"][204] == prose(204) + " password = <secret>"
    assert all(left["personal_data"][k] == prose(k) for k in range(40) if k in left["personal_data"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == set(left["near_duplicates"])


def test_an_empty_table_gives_no_pieces(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_python_workers_get_long_texts_in_small_batches(spark, tmp_path, stage):
    session = spark.newSession()
    session.createDataFrame([(1, prose(1), "en", "web", 1)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    session.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stage(session, session.read.parquet(f"{tmp_path}/documents.parquet"), str(tmp_path))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    long_texts = session.range(0, 4_000, 1, 1).selectExpr("repeat('word ', 1000) AS text")
    got = long_texts.mapInArrow(sizes, "rows bigint, bytes bigint").collect()
    assert sum(row.rows for row in got) == 4_000 and max(row.bytes for row in got) < 5_000_000


def test_a_bound_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "9000000")
    bound_python_batches(session)
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "9000000"
