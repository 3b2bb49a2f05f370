"""Keyed upserts: a batch overwrites matching rows, even with NULL, and adds new keys.

An upsert is one ``full_outer`` join of target and batch on the key with a
presence flag on each side; every listed column takes the batch value when the
key is in the batch, else keeps the target value (``coalesce`` would wrongly keep
a target value over a batch NULL). ``created_at`` is kept for existing keys and
stamped with the load time for new ones. Applying the same batch twice gives
the same table, and an empty batch changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_close.functions.months import local_instant
from rental_close.schemas import PROPERTY_ATTRS


def upsert(target: DataFrame, batch: DataFrame, keys, columns,
           loaded_at: dt.datetime) -> DataFrame:
    """Rows of ``target`` updated and extended by ``batch`` (one row per batch key)."""
    keys, columns = list(keys), list(columns)
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in columns],
                      F.col("created_at").alias("_t_created_at"), F.lit(True).alias("_in_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns],
                     F.lit(True).alias("_in_b"))
    joined = t.join(b, keys, "full_outer")
    in_batch = F.coalesce(F.col("_in_b"), F.lit(False))
    values = [F.when(in_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)
              for c in columns]
    created = stamp_created_at(F.col("_in_t"), F.col("_t_created_at"), loaded_at)
    return joined.select(*keys, *values, created.alias("created_at"))


def stamp_created_at(in_target, target_created_at, loaded_at: dt.datetime):
    """Creation time: kept for a key already stored, the load time for a new key."""
    return F.when(in_target, target_created_at).otherwise(local_instant(loaded_at))


def keys_by_side(target_keys: DataFrame, batch_keys: DataFrame, keys) -> DataFrame:
    """Each distinct key once, with ``_t`` and ``_b``: whether the target and the batch have it.

    Rows are dealt out by key before they are grouped. A task so holds a share of the keys, not
    all those of a stored table's bucket. As in ``upsert``, a key with a NULL part equals none of
    the other side.
    """
    keys = list(keys)
    rows = target_keys.select(*keys, F.lit(True).alias("_t"), F.lit(False).alias("_b")).unionByName(
        batch_keys.select(*keys, F.lit(False).alias("_t"), F.lit(True).alias("_b")))
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    return (rows.repartition(*keys).groupBy(*keys, F.when(~complete, F.col("_b")).alias("_side"))
            .agg(F.bool_or("_t").alias("_t"), F.bool_or("_b").alias("_b")).drop("_side"))


def upsert_counts(target_keys: DataFrame, batch_keys: DataFrame, keys) -> dict[str, int]:
    """Distinct batch keys, how many are new or already present, and target keys kept."""
    row = keys_by_side(target_keys, batch_keys, keys).agg(
        F.count_if("_b").alias("batch_keys"),
        F.count_if(F.col("_b") & ~F.col("_t")).alias("inserted"),
        F.count_if(F.col("_b") & F.col("_t")).alias("updated"),
        F.count_if(~F.col("_b")).alias("kept"),
    ).first()
    return {k: int(row[k]) for k in ("batch_keys", "inserted", "updated", "kept")}


def has_repeated_keys(batch: DataFrame, keys) -> bool:
    """Whether any key occurs on more than one row of ``batch``."""
    repeated = batch.groupBy(*keys).count().where(F.col("count") > 1)
    return len(repeated.limit(1).collect()) > 0


def first_property_records(rows: DataFrame, by_latest: str | None = None) -> DataFrame:
    """One record per ``property_id``: the latest ``by_latest`` instant when given,
    then the row first on (owner_name, city, state, region, status), each ascending
    in binary order with NULL first.

    Both steps are aggregates (``min`` over a struct orders field by field with
    NULL first), so they combine map-side and a property with very many rows
    never reaches one task whole.
    """
    attrs = F.struct(*[F.col(c) for c in PROPERTY_ATTRS])
    if by_latest is None:
        best = rows.groupBy("property_id").agg(F.min(attrs).alias("a"))
        return best.select("property_id", *[F.col(f"a.{c}").alias(c) for c in PROPERTY_ATTRS])
    per_instant = rows.groupBy("property_id", by_latest).agg(F.min(attrs).alias("a"))
    best = per_instant.groupBy("property_id").agg(
        F.max(F.struct(F.col(by_latest), F.col("a"))).alias("w"))
    return best.select("property_id", *[F.col(f"w.a.{c}").alias(c) for c in PROPERTY_ATTRS],
                       F.col(f"w.{by_latest}").alias(by_latest))
