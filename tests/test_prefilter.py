from pyspark.sql import functions as F

from rental_close.operators import prefilter
from rental_close.operators.checks import orphans


def test_every_member_passes_and_few_others(spark, monkeypatch):
    rows = spark.range(200_000).select(F.concat(F.lit("P"), "id").alias("property_id"), "id")
    members = rows.where("id % 10 = 0").select("property_id")
    count = members.count()
    for most in (1 << 13, 1):  # with too few blocks more rows pass, but no member is lost
        monkeypatch.setattr(prefilter, "MOST_BLOCKS", most)
        passed = prefilter.likely_members(rows, members, "property_id", count)
        by_member = {r["member"]: r["count"] for r in passed.groupBy((F.col("id") % 10 == 0).alias("member")).count().collect()}
        assert by_member[True] == count
        assert by_member.get(False, 0) < (3_000 if most > 1 else 180_001)


def test_orphans_are_filtered_before_the_shuffle(spark, tmp_path):
    """Made-up ids; without broadcasts of unchecked sides every join has to shuffle what is left."""
    facts = spark.createDataFrame([(k, f"P{k % 50}" if k % 9 else None) for k in range(1000)], "record_id long, property_id string")
    facts.write.parquet(str(tmp_path / "facts"))
    facts = spark.read.parquet(str(tmp_path / "facts"))
    master = spark.createDataFrame([(f"P{k}",) for k in range(47)], "property_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = orphans(facts, master)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = {r["record_id"] for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {k for k in range(1000) if k % 9 and k % 50 >= 47}
    # From the top down: the exact join, its shuffle, and below it the filter on the scanned facts.
    order = [plan.index(part) for part in ("SortMergeJoin", "Exchange hashpartitioning(property_id",
                                           "BroadcastHashJoin", "FileScan parquet")]
    assert order == sorted(order)
