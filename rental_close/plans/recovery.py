"""Recovery of feed records whose property id was delivered in another case or padded."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_close.operators.current import KEY, keyed_rows
from rental_close.plans.feeds import latest_bookings_of, latest_feedbacks_of, latest_financials_of
from rental_close.plans.load import side_by_side
from rental_close.plans.quality import quarantine_of
from rental_close.schemas import FEED_TABLES
from rental_close.session import configure, output_root
from rental_close.sources.tables import Inputs, write_table

CURRENT = {"bookings": latest_bookings_of, "financials": latest_financials_of,
           "feedbacks": latest_feedbacks_of}


def plain_id(property_id: Column | str) -> Column:
    """An id without white space at its ends, A-Z in lower case."""
    return F.translate(F.btrim(property_id, F.lit(" \t\r\n")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def matched_ids(delivered: DataFrame, properties: DataFrame) -> DataFrame:
    """The master id meant by each unknown ``property_id``, where exactly one fits."""
    unknown = (delivered.where("property_id is not null").select("property_id").distinct()
               .join(properties.select("property_id"), "property_id", "left_anti"))
    single = (properties.groupBy(plain_id("property_id").alias("plain"))
              .agg(F.min("property_id").alias("matched_id"), F.count("*").alias("fitting"))
              .where("fitting = 1").drop("fitting"))
    return unknown.withColumn("plain", plain_id("property_id")).join(single, "plain").drop("plain")


def recovered_records(feed: DataFrame, matches: DataFrame) -> DataFrame:
    """The recovered records of a feed, and whether each is current under its matched id."""
    found = keyed_rows(feed).join(matches, "property_id").select(
        "record_id", "property_id", "matched_id", "month", "received_at").distinct()
    version = F.struct("received_at", "record_id")
    rivals = feed.join(found.select(F.col("matched_id").alias("property_id"), "month").distinct(),
                       KEY, "left_semi").select(*KEY, version.alias("v"))
    latest = (rivals.unionByName(found.select(F.col("matched_id").alias("property_id"), "month",
                                              version.alias("v")))
              .groupBy(F.col("property_id").alias("matched_id"), "month").agg(F.max("v").alias("latest")))
    return found.join(latest, ["matched_id", "month"]).select(
        "record_id", "property_id", "matched_id", "month",
        (F.col("latest.record_id") == F.col("record_id")).alias("becomes_current"))


def recover_lost_records(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bring records of misspelt ids into the current tables; return the recovered ones.

    The current tables, with recovered records under their matched id, go to
    ``<output>/bookings``, ``financials`` and ``feedbacks``. The records that stay unknown or
    lack a key part are only in ``<output>/quarantine``.
    """
    configure(spark)
    inputs = Inputs(spark, root)
    out = output or output_root(spark, "recover_lost_records", root)
    feeds = {name: inputs.feed(name) for name in FEED_TABLES}
    delivered = None
    for feed in feeds.values():
        ids = feed.select("property_id")
        delivered = ids if delivered is None else delivered.unionByName(ids)
    path = os.path.join(out, "matches")
    write_table(matched_ids(delivered, inputs.rental_properties), path, partition_by=())
    matches = spark.read.schema("property_id string, matched_id string").parquet(path)

    def write_current(name: str) -> None:
        mended = keyed_rows(feeds[name]).join(matches, "property_id", "left").withColumn(
            "property_id", F.coalesce("matched_id", "property_id")).drop("matched_id").join(
            inputs.rental_properties.select("property_id"), "property_id", "left_semi")
        write_table(CURRENT[name](mended), os.path.join(out, name))

    recovered = None
    for name, feed in feeds.items():
        rows = recovered_records(feed, matches).select(F.lit(name).alias("feed"), "*")
        recovered = rows if recovered is None else recovered.unionByName(rows)
    lost = quarantine_of(inputs).join(recovered.select("feed", "record_id"), ["feed", "record_id"], "left_anti")
    side_by_side({name: (lambda name=name: write_current(name)) for name in feeds}
                 | {"quarantine": lambda: write_table(lost, os.path.join(out, "quarantine"), partition_by=())})
    return recovered
