"""Streaming plumbing shared by the streaming jobs: sources, keyed table sinks, runs.

Feeds are read as file streams with their declared schemas. Results land in
Parquet tables through ``foreachBatch`` sinks that replace rows by key: each
micro-batch is first written to a staging folder (so the batch is computed
once), merged with the touched months of the table and published with dynamic
partition overwrite. Replaying a micro-batch after a failure writes the same
rows again, so together with the query checkpoint every record counts exactly
once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close import schemas
from rental_close.sources.fs import has_data_files, path_exists, read_marker, remove_own, write_marker
from rental_close.sources.tables import (finish_publishing, publish, read_table, table_path,
                                         write_table)


def feed_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream input table ``name`` under ``root`` with its declared schema.

    A table stored as a folder of files is streamed file by file as files
    arrive; a table stored as one file is picked out of ``root`` by name.
    """
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if path_exists(spark, path) and not _is_file(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isFile())


class KeyedTable:
    """A Parquet table whose rows are replaced by key, batch after batch.

    A batch rewrites only the partitions that it touches: the months of its rows, or with
    ``buckets`` the parts into which the keys are dealt by their hash. The number of buckets is
    settled when the table is first written and kept beside it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys,
                 partition_by=("month",), buckets: int | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.partition_by = ("bucket",) if buckets else tuple(partition_by)
        self.buckets = buckets and int(self._settled("buckets") or buckets)
        self.stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())]) if buckets else schema

    def _settled(self, name: str) -> str | None:
        return read_marker(self.spark, f"{self.path.rstrip('/')}.{name}")

    def _placed(self, rows: DataFrame) -> DataFrame:
        if self.buckets:
            rows = rows.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int"))
        return rows.select(*self.stored.fieldNames())

    def exists(self) -> bool:
        finish_publishing(self.spark, self.path, self.stored, self.partition_by)
        return has_data_files(self.spark, self.path)

    def _read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.stored)
        return read_table(self.spark, self.path, self.stored)

    def read(self) -> DataFrame:
        return self._read().select(*self.schema.fieldNames())

    def read_touched(self, rows: DataFrame) -> DataFrame:
        """The table's rows in the partitions that hold the keys of ``rows``."""
        return self._touched(self._placed(rows)).select(*self.schema.fieldNames())

    def _touched(self, placed: DataFrame) -> DataFrame:
        if not self.partition_by:
            return self._read()
        part = self.partition_by[0]
        # Months are bounded by the calendar, buckets by their number.
        values = [r[0] for r in placed.select(part).distinct().collect()]
        return self._read().where(F.col(part).isin(values))

    def stage(self, rows: DataFrame) -> tuple[DataFrame, str]:
        """Write ``rows`` once to a staging folder and return them read back."""
        staging = os.path.join(os.path.dirname(self.path.rstrip("/")), "_staging",
                               uuid.uuid4().hex)
        write_table(self._placed(rows), staging, partition_by=())
        return read_table(self.spark, staging, self.stored), staging

    def replace_rows(self, rows: DataFrame) -> None:
        """Replace the rows of the keys in ``rows`` (complete new values) and add new keys."""
        staged, staging = self.stage(rows)
        if not self.exists():
            if self.buckets:
                write_marker(self.spark, f"{self.path.rstrip('/')}.buckets", str(self.buckets))
            publish(self.spark, staging, self.path, self.stored, self.partition_by)
            return
        merged = self._touched(staged).join(staged.select(*self.keys), self.keys, "left_anti").unionByName(staged)
        _, complete = self.stage(merged)
        publish(self.spark, complete, self.path, self.stored, self.partition_by,
                dynamic=bool(self.partition_by))
        remove_own(self.spark, staging)


def run_to_end(query_builder, checkpoint: str):
    """Start a streaming query on everything available now and wait until it ends.

    ``query_builder`` is a ``DataStreamWriter`` without trigger or checkpoint.
    Restarting with the same checkpoint resumes after the last committed batch. State grows with
    the records, so it is kept on the executors' disks instead of in their memory.
    """
    SparkSession.active().conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
