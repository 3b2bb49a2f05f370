"""Feedback normalization for loading and reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rental_close.functions.complaints import complaints_json, complaints_or_empty


def summary_or_null(col: Column | str) -> Column:
    """Summary text, NULL when NULL or exactly empty; blank text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != "", c)


def normalize_feedbacks(df: DataFrame) -> DataFrame:
    """Complaints as JSON object text (``{}`` when unreadable), empty summaries as NULL.

    Works on raw feed rows and on current records alike; other columns pass through.
    """
    return (df.withColumn("complaint_categories",
                          complaints_json(complaints_or_empty("complaint_categories")))
              .withColumn("summary_ai", summary_or_null("summary_ai")))
