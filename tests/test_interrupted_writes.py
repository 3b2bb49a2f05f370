import os

import pytest

from rental_close.sources import tables


def test_a_stopped_overwrite_is_finished_on_the_next_start(spark, tmp_path, monkeypatch):
    path, staging = str(tmp_path / "t"), str(tmp_path / "copy")
    schema = spark.range(1).schema
    tables.write_table(spark.range(5), path, partition_by=())
    tables.write_table(spark.range(9), staging, partition_by=())
    write = tables.write_table

    def stopped(df, target, **kwargs):
        write(df.limit(0), target, **kwargs)  # the old rows are gone, the new ones not there
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "write_table", stopped)
    with pytest.raises(RuntimeError):
        tables.publish(spark, staging, path, schema, partition_by=())
    monkeypatch.setattr(tables, "write_table", write)
    assert tables.read_table(spark, path, schema).count() == 0
    for _ in range(2):
        tables.finish_publishing(spark, path, schema, partition_by=())
        assert tables.read_table(spark, path, schema).count() == 9


def test_a_finished_overwrite_leaves_no_copy(spark, tmp_path):
    path, staging = str(tmp_path / "t"), str(tmp_path / "copy")
    tables.write_table(spark.range(9), staging, partition_by=())
    tables.publish(spark, staging, path, spark.range(1).schema, partition_by=())
    assert not os.path.exists(staging) and spark.read.parquet(path).count() == 9
