"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.session import work_dir


def chosen_by_hash(key: Column, wanted: int, count: int) -> Column:
    """Whether a row is among about ``wanted`` of ``count``, by its 64-bit hash ``key``.

    Rows of equal keys are chosen together. The share is exact to 2**-64, so it never
    becomes 0, however many rows there are.
    """
    if count <= wanted:
        return F.lit(True)
    return key < F.lit(wanted * 2**64 // count - 2**63)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored with a distinct whole number of 0 or more per row in the column ``name``."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "keyed-rows")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    It cuts the lineage without tying rows to an executor: a lost executor costs its
    running tasks, never the rows. Every call takes a new folder.
    """
    spark = df.sparkSession
    path = os.path.join(work_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
