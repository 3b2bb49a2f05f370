"""Declared schemas of every table the close reads or writes.

Nothing is ever read with an inferred schema: inference would read a ``YYYY-MM``
label as a timestamp and money as a double.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PCT = T.DecimalType(18, 2)
FEE = T.DecimalType(5, 2)
RATING = T.DecimalType(3, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PROPERTY_ATTRS = ("owner_name", "city", "state", "region", "status")

# Raw inputs as delivered.
RENTAL_PROPERTIES = _struct(
    ("property_id", T.StringType()), ("owner_name", T.StringType()), ("city", T.StringType()),
    ("state", T.StringType()), ("region", T.StringType()), ("status", T.StringType()),
    ("created_at", TS),
)
PROPERTY_UPDATES = _struct(
    ("property_id", T.StringType()), ("owner_name", T.StringType()), ("city", T.StringType()),
    ("state", T.StringType()), ("region", T.StringType()), ("status", T.StringType()),
    ("received_at", TS),
)
BOOKING_FEED = _struct(
    ("record_id", T.LongType()), ("property_id", T.StringType()), ("month", T.DateType()),
    ("num_reservations", T.IntegerType()), ("occupied_days", T.IntegerType()),
    ("gross_revenue", MONEY), ("received_at", TS),
)
FINANCIAL_FEED = _struct(
    ("record_id", T.LongType()), ("property_id", T.StringType()), ("month", T.DateType()),
    ("platform_fee_pct", FEE), ("extra_cost", MONEY), ("gross_revenue", MONEY),
    ("net_revenue", MONEY), ("received_at", TS),
)
FEEDBACK_FEED = _struct(
    ("record_id", T.LongType()), ("property_id", T.StringType()), ("month", T.DateType()),
    ("avg_rating", RATING), ("complaint_categories", T.StringType()),
    ("summary_ai", T.StringType()), ("received_at", TS),
)
EXPORT_LINES = _struct(
    ("line_id", T.LongType()), ("file_path", T.StringType()), ("line_no", T.IntegerType()),
    ("line", T.StringType()),
)
CHAT_QUESTIONS = _struct(
    ("question_id", T.LongType()), ("asked_at", TS), ("author", T.StringType()),
    ("question", T.StringType()),
)

INPUTS = {
    "rental_properties": RENTAL_PROPERTIES,
    "property_updates": PROPERTY_UPDATES,
    "booking_feed": BOOKING_FEED,
    "financial_feed": FINANCIAL_FEED,
    "feedback_feed": FEEDBACK_FEED,
    "export_lines": EXPORT_LINES,
    "chat_questions": CHAT_QUESTIONS,
}

# Measures carried by each fact feed, in table order.
FEED_MEASURES = {
    "bookings": ("num_reservations", "occupied_days", "gross_revenue"),
    "financials": ("platform_fee_pct", "extra_cost", "gross_revenue", "net_revenue"),
    "feedbacks": ("avg_rating", "complaint_categories", "summary_ai"),
}
FEED_TABLES = {"bookings": "booking_feed", "financials": "financial_feed",
               "feedbacks": "feedback_feed"}

# Stored tables behind the reporting view; facts are partitioned by month.
PROPERTIES = RENTAL_PROPERTIES
BOOKINGS = _struct(
    ("property_id", T.StringType()), ("month", T.DateType()),
    ("num_reservations", T.IntegerType()), ("occupied_days", T.IntegerType()),
    ("gross_revenue", MONEY), ("created_at", TS),
)
FINANCIALS = _struct(
    ("property_id", T.StringType()), ("month", T.DateType()), ("platform_fee_pct", FEE),
    ("extra_cost", MONEY), ("gross_revenue", MONEY), ("net_revenue", MONEY),
    ("margin_pct", PCT), ("created_at", TS),
)
FEEDBACKS = _struct(
    ("property_id", T.StringType()), ("month", T.DateType()), ("avg_rating", RATING),
    ("complaint_categories", T.StringType()), ("summary_ai", T.StringType()),
    ("created_at", TS),
)
STORED = {"properties": PROPERTIES, "bookings": BOOKINGS, "financials": FINANCIALS,
          "feedbacks": FEEDBACKS}
FACT_KEY = ("property_id", "month")

# The 17-column consolidated snapshot, in file order.
SNAPSHOT = _struct(
    ("property_id", T.StringType()), ("owner_name", T.StringType()), ("city", T.StringType()),
    ("state", T.StringType()), ("region", T.StringType()), ("status", T.StringType()),
    ("month", T.StringType()), ("num_reservations", T.IntegerType()),
    ("gross_booking_revenue", MONEY), ("occupied_days", T.IntegerType()),
    ("platform_fee_pct", FEE), ("extra_cost", MONEY), ("gross_financial_revenue", MONEY),
    ("net_revenue", MONEY), ("gross_revenue", MONEY), ("occupancy_pct", PCT),
    ("margin_pct", PCT),
)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT.fieldNames())

# The 4-column feedback export, in file order; complaints as JSON text.
FEEDBACK_EXPORT = _struct(
    ("property_id", T.StringType()), ("month", T.StringType()), ("avg_rating", RATING),
    ("complaint_categories", T.StringType()),
)
FEEDBACK_EXPORT_COLUMNS = tuple(FEEDBACK_EXPORT.fieldNames())

# The 16 columns of the reporting view, in order.
VIEW_COLUMNS = (
    "property_id", "owner_name", "city", "state", "region", "month", "num_reservations",
    "occupied_days", "gross_revenue", "platform_fee_pct", "extra_cost", "net_revenue",
    "margin_pct", "avg_rating", "complaint_categories", "summary_ai",
)
