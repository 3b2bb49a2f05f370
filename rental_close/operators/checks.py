"""Data-quality checks over the fact feeds and the property master.

Every check is a join or an aggregate that Spark distributes: foreign keys are
anti joins on ``property_id``; key checks group with NULL equal to NULL, which is
how ``groupBy`` treats NULL keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.operators.current import distinct_records
from rental_close.operators.prefilter import likely_members

FEEDS = ("bookings", "financials", "feedbacks")


def tagged_records(feeds: dict[str, DataFrame], columns=("record_id", "property_id", "month",
                                                         "received_at")) -> DataFrame:
    """The records of every feed as delivered, with the feed's name in ``feed``.

    Re-delivered copies are equal rows: filter first, then call ``without_copies`` on the rest.
    """
    parts = [df.select(F.lit(name).alias("feed"), *columns) for name, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_copies(records: DataFrame) -> DataFrame:
    """One row per feed and record."""
    return records.dropDuplicates(["feed", "record_id"])


def orphans(records: DataFrame, properties: DataFrame) -> DataFrame:
    """Records whose non-NULL ``property_id`` matches no master id exactly.

    Only the distinct ids meet the master. The few it lacks then pick their records out of the
    feeds, most of which a Bloom filter drops before anything is shuffled.
    """
    delivered = records.where(F.col("property_id").isNotNull()).select("property_id").distinct()
    unknown = delivered.join(properties.select("property_id"), "property_id", "left_anti").checkpoint()
    # An inner join with distinct ids: a semi join would be moved below the filter.
    return likely_members(records, unknown, "property_id", unknown.count()).join(unknown, "property_id")


def quarantine_reason(records: DataFrame, properties: DataFrame) -> DataFrame:
    """Records with the first failing load check in ``reason``; loadable ones dropped.

    The checks are ``null_property``, ``null_month`` and ``unknown_property``.
    """
    known = properties.select("property_id", F.lit(True).alias("_known"))
    joined = records.join(known, "property_id", "left")
    reason = (F.when(F.col("property_id").isNull(), "null_property")
               .when(F.col("month").isNull(), "null_month")
               .when(F.col("_known").isNull(), "unknown_property"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_known")


def key_problems(feed: DataFrame) -> DataFrame:
    """Keys with a NULL part, or with several records tied on the latest ``received_at``.

    Records are counted per ``(key, received_at)`` first, then per key; both steps
    combine map-side, so a key with very many versions stays cheap.
    """
    per_instant = (distinct_records(feed.select("record_id", "property_id", "month",
                                                "received_at"))
                   .groupBy("property_id", "month", "received_at")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_key = per_instant.groupBy("property_id", "month").agg(
        F.sum("n").alias("records"),
        F.max_by("n", "received_at").alias("at_latest"))
    problem = (F.when(F.col("property_id").isNull() | F.col("month").isNull(), "null_key")
                .when(F.col("at_latest") >= 2, "tied_latest"))
    return (per_key.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("property_id", "month", "problem", F.col("records").cast("bigint")))
