"""The close's fixed city tables: region by city and platform fee by city.

Cities match exactly, code point for code point: a city typed in another case,
padded, without its accent or in decomposed Unicode is not a listed city.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rental_close.schemas import FEE

#: Region of each listed city.
CITY_REGIONS = {
    "São Paulo": "Sudeste",
    "Rio de Janeiro": "Sudeste",
    "Salvador": "Nordeste",
    "Fortaleza": "Nordeste",
    "Recife": "Nordeste",
}

#: Platform fee percentage of each listed city, and of every other city.
CITY_FEES = {"São Paulo": 15, "Rio de Janeiro": 12}
DEFAULT_FEE = 18


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def derived_region(city: Column | str, regions: dict[str, str] | None = None) -> Column:
    """Region implied by the city; NULL for any city not in the table."""
    table = CITY_REGIONS if regions is None else regions
    pairs = [x for k, v in table.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _c(city))


def platform_fee(city: Column | str, rates: dict[str, float] | None = None,
                 default: float = DEFAULT_FEE) -> Column:
    """Platform fee percentage of the city, ``default`` for every other city."""
    table = CITY_FEES if rates is None else rates
    pairs = [x for k, v in table.items() for x in (F.lit(k), F.lit(v).cast(FEE))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(city)),
                      F.lit(default).cast(FEE)).cast(FEE)
