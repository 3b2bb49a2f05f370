"""City names as typed, brought to a comparable form.

Spark has no function for Unicode normal forms, so this is an Arrow-batched function;
call it on distinct names.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHITE_SPACE = " \t\r\n"
FORMS = T.StructType().add("spelling", T.StringType()).add("plain", T.StringType())


def tidy_name(name: str) -> str:
    """The name in composed form, with single spaces inside and none around it."""
    spaced = unicodedata.normalize("NFC", name).translate(dict.fromkeys(map(ord, WHITE_SPACE), " "))
    return " ".join(part for part in spaced.split(" ") if part)


def plain_name(name: str) -> str:
    """The tidy name without case, accents and cedillas."""
    parts = unicodedata.normalize("NFD", tidy_name(name).casefold())
    return "".join(c for c in parts if not unicodedata.category(c).startswith("M"))


@F.pandas_udf(FORMS)
def city_forms(names: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({"spelling": names.map(tidy_name), "plain": names.map(plain_name)})
