"""Corpus queries over a folder of tables: documents, pages, embeddings and labels.

Each takes ``(spark, tables)`` and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm import (
    hard_negatives,
    html_templates,
    language_id,
    near_duplicates,
    nearest_codes,
    packing,
    personal_data,
    phrase_counts,
    piece_codec,
    quality_rules,
    secret_scan,
    toxicity,
    url_trust,
)

ALLOWED_URLS = ["org/", "com/fr/"]
BLOCKED_URLS = ["example.org/es/", "example.org/en/1", "com/de/"]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    tokenizer = packing.tokenizer_text(_tokenizer("word_bpe_49k.json"))
    pieces = packing.pack(_table(spark, tables, "documents"), "doc_id", "text", tokenizer)
    length = (F.length("ids") / 4).cast("bigint")
    return pieces.select(F.col("id").alias("doc_id"), "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def text_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document and web page.

    A document's source stands for its host, and its recorded language for a declaration.
    """
    docs, pages = _table(spark, tables, "documents"), _table(spark, tables, "pages")
    model = language_id.fit(docs, "text", "lang")
    none = F.lit(None).cast("bigint")
    host, _ = url_trust.host_and_path(F.col("url"))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1)), F.lit(""))
    texts = docs.select("doc_id", none.alias("page_id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    texts = texts.union(pages.select(none, "page_id", F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " "), declared, host))
    found = language_id.with_language(texts, model, F.col("text"), F.col("declared"), F.col("host"))
    return found.select("doc_id", "page_id", "declared", "found_language.*")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    docs, held_out = _table(spark, tables, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit(docs, _table(spark, tables, "labels").where(~held_out), "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_column("text", model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.mean_gain")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's trust."""
    judged = url_trust.judge_urls(_table(spark, tables, "pages"), "page_id", "url", "html", ALLOWED_URLS, BLOCKED_URLS)
    return judged.withColumnRenamed("id", "page_id")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_templates.main_text(_table(spark, tables, "pages"), "page_id", "url", "html")
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    found = nearest_codes.nearest(_table(spark, tables, "embeddings"), "vec_id", "embedding", "id % 20 = 0", 20)
    return found.withColumnRenamed("id", "vec_id")


def hard_negative_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every fiftieth vector and its five best positives.

    One label in seven is moved on by one, so that the labels do not follow the vectors exactly.
    """
    vectors = _table(spark, tables, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", moved), "vec_id", "embedding", "label", "id % 50 = 0")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of every language."""
    found = phrase_counts.collocations(_table(spark, tables, "documents"), "text", "lang")
    return found.withColumnRenamed("language", "lang")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = _table(spark, tables, "documents").select("doc_id", personal_data.spans_column("text", personal_data.Field()).alias("s"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    order = lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["kind"], s["end"])
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("s.fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    every = F.concat("s.fixed", "s.added")
    return docs.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(F.col("s.fixed")), 256).alias("base_sha256"), listed(every).alias("spans"))


def _spans_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of every span by start, then by the order of ``kinds``, joined by commas."""
    order = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]), s["kind"], s["end"])
    return F.array_join(F.transform(F.array_sort(F.transform(spans, order)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of passwords, keys and other secrets in every document."""
    docs = _table(spark, tables, "documents").select("doc_id", secret_scan.secrets_column(F.col("text")).alias("s"))
    listed = lambda spans: _spans_text(spans, secret_scan.KINDS)
    count = lambda kind: F.size(F.filter("s.fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    digest = F.sha2(listed(F.col("s.fixed")).cast("binary"), 256).alias("base_sha256")
    return docs.select("doc_id", *map(count, secret_scan.FORMS), digest, listed(F.concat("s.fixed", "s.added")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text counts and the verdict of the adaptive quality rules for every document."""
    judged = quality_rules.adaptive_quality(_table(spark, tables, "documents"), "doc_id", "text", "lang", "source")
    return judged.withColumnRenamed("id", "doc_id")


def piece_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    model = piece_codec.model_bytes(_tokenizer("piece_bpe_32k.model"))
    return piece_codec.digests(_table(spark, tables, "documents"), "doc_id", "text", model, end_id=2).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document: 3-word shingles, similarity of 0.85 or more."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"), "doc_id", "text", 3, 85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.coalesce(F.expr("id = component"), F.lit(True)).alias("kept"))
