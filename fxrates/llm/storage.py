"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fxrates.workspace import new_work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later steps then read the files instead of computing ``df`` again, and a
    lost executor costs only its running tasks.
    """
    path = f"{new_work_dir(df.sparkSession, 'llm')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
