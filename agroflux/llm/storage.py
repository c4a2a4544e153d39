"""Intermediate tables that several steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from agroflux.plans.workspace import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps read the files, so a lost executor costs no recomputation and
    the plan's history ends here.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
