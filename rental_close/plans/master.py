"""Jobs over the property master: its history and its city names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rental_close.functions.cities import city_forms, plain_name
from rental_close.functions.regions import CITY_REGIONS, derived_region, platform_fee
from rental_close.schemas import PROPERTY_ATTRS
from rental_close.session import configure
from rental_close.sources.tables import Inputs


def property_history_of(properties: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of a property's attributes, with the time in which it held.

    The stored row comes first (``valid_from`` NULL), then the updates as received. Of several
    updates at one instant the first on the attributes counts; one that changes nothing opens
    no version.
    """
    values = F.struct(*PROPERTY_ATTRS)
    changes = updates.groupBy("property_id", F.col("received_at").alias("valid_from")).agg(
        F.min(values).alias("v"))
    stored = properties.select("property_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                               values.alias("v"))
    by_time = Window.partitionBy("property_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = (stored.unionByName(changes)
                .withColumn("repeats", F.lag("v").over(by_time).eqNullSafe(F.col("v")))
                .where("not repeats"))
    return versions.select("property_id", "v.*", "valid_from",
                           F.lead("valid_from").over(by_time).alias("valid_to"))


def property_history(spark: SparkSession, root: str) -> DataFrame:
    """Owner, place and status of every property over time."""
    configure(spark)
    inputs = Inputs(spark, root)
    return property_history_of(inputs.rental_properties, inputs.property_updates)


def standardize_cities_of(properties: DataFrame) -> DataFrame:
    """Each property's city in one spelling, with the region and fee of that city.

    Spellings that differ only in case, accents or white space are one city. The cities of the
    region table keep that table's spelling; another takes its most frequent one, ties to
    the first in binary order.
    """
    typed = (properties.where("city is not null").groupBy("city").count()
             .withColumn("forms", city_forms("city"))
             .select("city", "count", "forms.*").where("spelling <> ''"))
    spellings = typed.groupBy("plain", "spelling").agg((-F.sum("count")).alias("rank"))
    common = spellings.groupBy("plain").agg(F.min(F.struct("rank", "spelling")).alias("best"))
    listed = F.create_map(*[F.lit(x) for city in CITY_REGIONS for x in (plain_name(city), city)])
    names = typed.join(common, "plain").select("city", F.coalesce(
        F.try_element_at(listed, F.col("plain")), "best.spelling").alias("standard_city"))
    return properties.select("property_id", "city").join(names, "city", "left").select(
        "property_id", "city", "standard_city", derived_region("standard_city").alias("region"),
        platform_fee("standard_city").alias("fee_pct"))


def standardize_cities(spark: SparkSession, root: str) -> DataFrame:
    """One spelling per city, so that every property gets its real city's region and fee."""
    configure(spark)
    return standardize_cities_of(Inputs(spark, root).rental_properties)
