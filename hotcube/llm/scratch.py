"""Intermediate tables that later steps of an operator read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hotcube.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Rows keep their values from here on, also when an executor is lost, and
    nothing before this point is computed again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
