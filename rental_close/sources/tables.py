"""Read the close's input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close import schemas
from rental_close.sources.fs import read_marker, remove_own, write_marker


def table_path(root: str, name: str) -> str:
    """Location of input table ``name`` under ``root`` (one Parquet dataset each)."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``root`` with its declared schema.

    The declared schema drives column pruning: a job that selects two columns
    reads two columns from the Parquet files.
    """
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(root, name))


class Inputs:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_input(self.spark, self.root, name)
        raise AttributeError(name)

    def feed(self, kind: str) -> DataFrame:
        """The raw feed of ``kind`` ('bookings', 'financials' or 'feedbacks')."""
        return read_input(self.spark, self.root, schemas.FEED_TABLES[kind])


def write_table(df: DataFrame, path: str, partition_by=("month",), dynamic: bool = False) -> None:
    """Write ``df`` as a Parquet table at ``path``.

    Fact tables are partitioned by ``month``. With ``dynamic=True`` only the
    partitions present in ``df`` are replaced and every other month is left as
    it was; otherwise the whole table is replaced.

    Rows are rebalanced on the partition columns first: adaptive execution
    gathers each month into few tasks and splits a month too large for one
    task, so every month gets a few files of a useful size instead of one small
    file per month from every task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.option("partitionOverwriteMode", "dynamic" if dynamic else "static")
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table written by ``write_table`` with its declared schema, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Turn records into stored table ``table``: declared columns in order, each cast
    to its type; a column the records lack becomes a typed NULL."""
    schema = schemas.STORED[table]
    present = set(df.columns)
    return df.select(*[
        (df[f.name].cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def publish(spark: SparkSession, staging: str, path: str, schema, partition_by=("month",),
            dynamic: bool = False, write=None) -> None:
    """Overwrite the table at ``path`` with the complete copy at ``staging``, then drop the copy.

    A marker beside the table names the copy for as long as the table may be half written.
    After a stop, ``finish_publishing`` finds it there and writes the table again. ``write``
    takes the rows in place of ``write_table``.
    """
    write_marker(spark, _marker(path), f"{'dynamic' if dynamic else 'static'} {staging}")
    rows = read_table(spark, staging, schema)
    if write:
        write(rows)
    else:
        write_table(rows, path, partition_by=partition_by, dynamic=dynamic)
    write_marker(spark, _marker(path), "")
    remove_own(spark, staging)


def finish_publishing(spark: SparkSession, path: str, schema, partition_by=("month",), write=None) -> None:
    """Complete a ``publish`` to ``path`` that was stopped; its copy stays where it is."""
    mode, _, staging = (read_marker(spark, _marker(path)) or "").partition(" ")
    if staging:
        rows = read_table(spark, staging, schema)
        if write:
            write(rows)
        else:
            write_table(rows, path, partition_by=partition_by, dynamic=mode == "dynamic")
        write_marker(spark, _marker(path), "")


def _marker(path: str) -> str:
    return path.rstrip("/") + ".publishing"
