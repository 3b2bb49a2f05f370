"""Settings that the jobs give a session."""

from rental_close.session import configure

SPLIT = "spark.sql.files.maxPartitionBytes"
DEALT = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_a_task_reads_a_small_part_of_the_files_unless_the_session_says_otherwise(spark, tmp_path):
    spark.range(0, 6_000_000, 1, 1).selectExpr("id", "hash(id) as h").write.parquet(str(tmp_path / "rows"))
    session = spark.newSession()
    session.conf.unset(SPLIT)
    # One core's share is the whole file.
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    configure(session)
    assert session.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() > 2
    session.conf.set(SPLIT, "1g")
    configure(session)
    assert session.read.parquet(str(tmp_path / "rows")).rdd.getNumPartitions() == 1


def test_a_task_is_dealt_a_bounded_size_to_write(spark):
    session = spark.newSession()
    session.conf.unset(DEALT)
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "1")
    configure(session)
    rows = session.range(0, 6_000_000, 1, 4).selectExpr("id", "hash(id) as h")
    assert rows.hint("rebalance", "id").rdd.getNumPartitions() == 4
    session.conf.set(DEALT, "1g")
    configure(session)
    assert rows.hint("rebalance", "id").rdd.getNumPartitions() == 1
