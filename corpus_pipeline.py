"""Turns a table of documents into packed training sequences.

``run(spark, tables)`` applies the stages in order.  Each stage's result is written below the shared
checkpoint folder and read again as the next one's documents.  The stages bound the session's batches
for Python workers, so that long texts do not fill an executor's memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import language_id, near_duplicates, packing, personal_data, toxicity
from tidepool.llm.work import stored
from tidepool.session import bound_python_batches, new_work_dir

MOST_TOXIC = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language the evidence settles; null texts and those under four bytes have none and go."""
    bound_python_batches(spark)
    model = language_id.fit(docs, "text", "lang")
    found = language_id.with_language(docs, model, F.col("text"), F.col("lang"), F.col("source"))
    return found.where("found_language.kept").select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below one half for toxicity, empty ones included."""
    bound_python_batches(spark)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = toxicity.fit(docs, labels, "doc_id", "text", "toxic")
    return docs.where(toxicity.score_column(F.col("text"), model).score < MOST_TOXIC)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates; repeated texts are such a group."""
    bound_python_batches(spark)
    return near_duplicates.drop_near_duplicates(docs, "doc_id", "text")


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; a null text stays null."""
    bound_python_batches(spark)
    found = docs.withColumn("spans", personal_data.spans_column(F.col("text"), personal_data.Field()))
    text = personal_data.masked_column(F.col("text"), F.concat("spans.fixed", "spans.added"))
    return found.withColumns({"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of the documents in sequences of 2048 tokens; a null text packs as an empty one."""
    bound_python_batches(spark)
    tokenizer = packing.tokenizer_text(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, "doc_id", "text", tokenizer).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed pieces of what all stages keep of ``documents``."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), folder, name)
    return docs
