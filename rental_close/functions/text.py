"""Text rendering of values for reports and chat replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_text(col: Column | str) -> Column:
    """A decimal in plain notation with exactly two places; NULL stays NULL."""
    return _c(col).cast("decimal(38,2)").cast("string")


def short_number_text(col: Column | str) -> Column:
    """A two-place decimal written the way a float prints: 88.0, 77.51, -38.0."""
    text = _c(col).cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"(\.[0-9])0$", "$1")


def value_text(col: Column | str, dtype: T.DataType) -> Column:
    """A value as chat text: NULL as None, dates as YYYY-MM-DD, decimals in plain form."""
    c = _c(col)
    if isinstance(dtype, T.DecimalType):
        text = c.cast(f"decimal(38,{dtype.scale})").cast("string")
    elif isinstance(dtype, T.DateType):
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("None"))


def pairs_text(columns: list[tuple[str, T.DataType]]) -> Column:
    """``name: value`` pairs joined by ``'; '``, in the given column order."""
    parts = [F.concat(F.lit(f"{name}: "), value_text(name, dtype)) for name, dtype in columns]
    return F.concat_ws("; ", *parts)
