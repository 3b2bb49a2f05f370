"""Current records: a feed of delivered versions applied as successive upserts.

Each feed delivers versions of a property-month. Applying them in arrival order
as upserts leaves, per exact ``(property_id, month)``, the version with the latest
``received_at``, ties going to the highest ``record_id``; a re-delivered record
(same ``record_id``, same row) counts once. That end state does not depend on
the order of arrival, so it is computed as one aggregation instead of a replay:

* Each measure comes from the version with the greatest order key, one number made
  of ``received_at`` and ``record_id``. It is a plain aggregate, so each map task first
  collapses its own rows per key (map-side combine) and a key with very many versions,
  such as the open month's running totals, never reaches one reducer whole. With numbers
  alone Spark keeps the groups in a hash table; text, as in feedback, makes it sort them.
* The version count needs distinct ``record_id`` values. Records are first
  reduced per ``(key, record_id)``, which spreads a hot key over many tasks,
  and only the reduced rows are combined per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.schemas import FACT_KEY, FEED_MEASURES

KEY = list(FACT_KEY)


def keyed_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose key is complete; rows missing a key part can never load."""
    return feed.where(F.col("property_id").isNotNull() & F.col("month").isNotNull())


def version_order() -> Column:
    """One number that orders versions by ``received_at``, then by ``record_id``.

    The instant is counted in microseconds without a time zone, and shifted beyond any id.
    """
    since = F.expr("cast(received_at - timestamp_ntz'1970-01-01' as interval second)")
    micros = (since.cast("decimal(18,6)") * 1_000_000).cast("decimal(18,0)")
    return (micros * F.lit(str(2**64)).cast("decimal(20,0)") + F.col("record_id")).cast("decimal(38,0)")


def current_records(feed: DataFrame, measures, versions: bool = False) -> DataFrame:
    """One row per ``(property_id, month)``: the winning version's ``measures``.

    Adds ``created_at`` (the key's earliest ``received_at``), ``updated_at`` (the
    winner's ``received_at``) and, with ``versions=True``, ``versions``: the number
    of distinct ``record_id`` values of the key. NULLs in the winner stay NULL.
    """
    rows = keyed_rows(feed).select(*KEY, "record_id", "received_at", *measures, version_order().alias("_order"))
    values = [F.max_by(m, "_order").alias(m) for m in measures]
    times = [F.min("received_at").alias("created_at"), F.max("received_at").alias("updated_at")]
    if not versions:
        return rows.groupBy(*KEY).agg(*values, *times)
    # Copies of a record are equal, so any of them stands for all.
    per_record = rows.groupBy(*KEY, "record_id").agg(
        F.max("_order").alias("_order"), F.max("received_at").alias("received_at"), *values)
    return per_record.groupBy(*KEY).agg(*values, *times, F.count(F.lit(1)).alias("versions"))


def current_bookings(booking_feed: DataFrame, versions: bool = False) -> DataFrame:
    """Current bookings: one row per property-month of the booking feed."""
    return current_records(booking_feed, FEED_MEASURES["bookings"], versions)


def current_financials(financial_feed: DataFrame, versions: bool = False) -> DataFrame:
    """Current financial records; ``net_revenue`` is the recorded figure."""
    return current_records(financial_feed, FEED_MEASURES["financials"], versions)


def current_feedbacks(feedback_feed: DataFrame, versions: bool = False) -> DataFrame:
    """Current feedback records with their raw complaint and summary text."""
    return current_records(feedback_feed, FEED_MEASURES["feedbacks"], versions)


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``: re-deliveries repeat the whole row, so keep one."""
    return feed.dropDuplicates(["record_id"])
