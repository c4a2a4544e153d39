"""Licence phrases and notices in documents, by diagonal voting.

Every pair of neighbouring words of a text is hashed and joined to the
positions of the same pair in the templates. A hit votes for its diagonal,
the offset of the text from the template: an exact copy puts all its votes on
one diagonal, and a copy with words added or left out on a few neighbouring
ones, which are merged. A span counts when enough of the template's pairs
were found in place, unless it is only part of a longer template's. Only DataFrame expressions are used.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The one letter outside ASCII whose lower case is an ASCII letter.
KELVIN_SIGN = "K"


@dataclass(frozen=True)
class Template:
    """Words of a licence phrase or notice; ``phrase`` marks a plain naming of the licence."""

    label: str
    text: str
    phrase: bool = False

    @property
    def words(self) -> list[str]:
        return [w for w in re.split(WORD_GAP, self.text.lower()) if w]


# Phrases that name a licence, then wording that implies one.
TEMPLATES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("bsd", "bsd license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("cc-by", "licensed under cc by"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("cc-by", "creative commons attribution"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published"
        " by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
)


def text_words(text: Column) -> Column:
    """Lower-cased words of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit(KELVIN_SIGN), F.lit("ĸ")))
    return F.filter(F.split(lowered, WORD_GAP), lambda w: w != "")


def _positions(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Every word pair of the templates with its position, hashed."""
    rows = [
        (number, t.label, t.phrase, len(t.words) - 1, at, *pair)
        for number, t in enumerate(templates)
        for at, pair in enumerate(zip(t.words, t.words[1:], strict=False))
    ]
    schema = "template int, label string, phrase boolean, pairs int, at int, one string, two string"
    return spark.createDataFrame(rows, schema).withColumn("pair", F.xxhash64("one", "two")).drop("one", "two")


def license_spans(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    templates: tuple[Template, ...] = TEMPLATES,
    coverage: float = 0.6,
    slack: int = 8,
) -> DataFrame:
    """One row per id: ``n_words`` and ``spans``, the licence wording found.

    A span has the label, whether it is a plain naming phrase, its first word
    (from 0), the word after its last, and the share of the template found.
    Templates of up to ``slack`` pairs must be found whole; longer ones to
    ``coverage``, over diagonals up to a ``slack``-th of their length apart.
    Null and empty texts have no words and no spans. An id names one text:
    repeated rows give one row, and rows without an id count as one document.
    """
    positions = _positions(docs.sparkSession, templates)
    worded = docs.select(F.col(id_col).alias("_id"), text_words(F.col(text_col)).alias("words"))
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))
    # The pair before the first stands for the document itself, so that none is lost in the join.
    hits = (
        worded.select(
            "_id",
            F.size("words").cast("long").alias("n_words"),
            F.posexplode(F.concat(F.array(F.lit(0)), pairs)).alias("pos", "pair"),
        )
        .join(F.broadcast(positions), "pair", "left")
        .where(F.col("template").isNotNull() | (F.col("pos") == 0))
        .withColumn("pos", F.col("pos") - 1)
    )
    # Votes of one diagonal; a repeated row adds none.
    template = ["_id", "template", "label", "phrase", "pairs"]
    diagonals = hits.groupBy(*template, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"),
        F.min("pos").alias("first"),
        F.max("pos").alias("last"),
        F.collect_set("at").alias("found"),
    )
    # Each diagonal is merged with those just after it, a slack-th of the template's length at most. However many
    # neighbours follow one another, a span thus keeps the template's order and, about, its length.
    near = Window.partitionBy(*template).orderBy(F.col("diagonal") * slack / F.col("pairs"))
    ahead = near.rangeBetween(0, 1)
    merged = diagonals.select(
        *template,
        "n_words",
        "diagonal",
        F.min("first").over(ahead).alias("first"),
        (F.max("last").over(ahead) + 2).alias("end"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("found").over(ahead)))) / F.col("pairs")).alias("coverage"),
    )
    # Of neighbours that found much the same, the best one speaks for all.
    worth = F.struct("coverage", -F.col("diagonal"))
    merged = merged.withColumn("is_best", worth == F.max(worth).over(near.rangeBetween(-1, 1)))
    enough = F.when(F.col("pairs") < slack, F.lit(1.0)).otherwise(F.lit(coverage))
    held = F.col("is_best") & (F.col("coverage") >= enough)
    # Wording within a longer template's is part of that one; plain phrases always count.
    before = Window.partitionBy("_id").orderBy("first", F.desc("end"), "template").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.max(F.when(held, F.col("end"))).over(before) >= F.col("end"), F.lit(False))
    merged = merged.withColumn("counts", held & (F.col("phrase") | ~within))
    span = F.when(F.col("counts"), F.struct("first", "end", "label", "phrase", "coverage"))
    return (
        merged.groupBy("_id")
        .agg(F.max("n_words").alias("n_words"), F.array_sort(F.collect_list(span)).alias("spans"))
        .withColumnRenamed("_id", id_col)
    )
