"""From a table of documents to a clean training corpus in piece ids.

``STAGES`` lists the steps in order. Each takes the session, the documents
that the step before kept, and the folder of stored tables, and returns the
documents it keeps; the last adds their piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroflux.llm.decontamination import contamination
from agroflux.llm.jobs import PIECE_MODEL, QUALITY_THRESHOLD
from agroflux.llm.language_id import has_letter, predict_language, train_language_model
from agroflux.llm.near_duplicates import near_duplicates
from agroflux.llm.pieces import encode_and_compare
from agroflux.llm.quality import quality_score, train_quality_model
from agroflux.llm.storage import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier takes for junk."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(model, F.col("text")) >= QUALITY_THRESHOLD)


def label_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sets every document's language to the predicted one, and drops those that have none."""
    # Filtered by the text: a filter on the prediction would have every text predicted twice.
    model = train_language_model(docs)
    return docs.where(has_letter(F.col("text"))).withColumn("lang", predict_language(model, F.col("text"))["lang"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of every group of near-copies."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that consist of benchmark passages for a twentieth or more."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, contamination(docs, benchmark).where("contaminated"))


def add_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds every document's piece ids, and whether they decode to its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = docs.withColumn("piece_ids", encode_and_compare(spark, model, F.col("text")))
    return encoded.withColumns({"piece_ids": F.col("piece_ids.ids"), "restored": F.col("piece_ids.restored")})


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", label_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", add_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents, each written before the next reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{number}")
    return docs
