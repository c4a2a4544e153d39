"""The operators applied to the stored tables; each job takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroflux.llm.decision_lists import measures, text_counts, train_decision_list
from agroflux.llm.decontamination import contamination
from agroflux.llm.html_extraction import extract_main_text
from agroflux.llm.importance import importance_sample
from agroflux.llm.language_id import predict_language, train_language_model
from agroflux.llm.licenses import license_spans
from agroflux.llm.near_duplicates import near_duplicates
from agroflux.llm.pieces import decode_pieces, encode_pieces
from agroflux.llm.quality import quality_score, train_quality_model
from agroflux.llm.sharding import shard_by_bytes

# The model file within the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
# Documents that score lower are taken for junk.
QUALITY_THRESHOLD = 0.3


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of all documents, by id, that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, _table(spark, tables_dir, "labels").where(~_held_out()))
    return docs.select(
        "doc_id", _held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likeliest language of every document, ``und`` where it has no letter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~_held_out()))
    found = docs.select(
        "doc_id", _held_out().alias("held_out"), predict_language(model, F.col("text")).alias("found")
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence wording per document: how often licences are named, where first and last, and all labels."""
    found = license_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    named = F.filter("spans", lambda s: s["phrase"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(named, lambda s: s["first"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, each row with its place."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, 40).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, and how much of their text that is."""
    found = contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies of every document, and whether it is the one kept."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = _table(spark, tables_dir, "documents").select(
        "doc_id", encode_pieces(spark, model, F.col("text")).alias("piece_ids")
    )
    return encoded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_pieces"),
        "piece_ids",
        decode_pieces(spark, model, F.col("piece_ids")).alias("decoded"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread as in the benchmark; all others unranked."""
    return importance_sample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What quality rules make of every document: fixed ones for very short or repeating texts, then the learnt list."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = train_decision_list(docs, _table(spark, tables_dir, "labels").where(~_held_out()))
    counted = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    failed = (F.col("counts.n_words") < 10) | (100 * F.col("counts.n_repeat_words") > 20 * F.col("counts.n_words"))
    return counted.select(
        "doc_id",
        *[f"counts.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        (~failed & (rules.column(measures("counts")) == 1)).alias("kept"),
    )
