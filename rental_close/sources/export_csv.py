"""Monthly CSV exports: writing them, reading them back, and parsing raw export lines.

Files are UTF-8 with a header, comma separated, ``"`` quoting with doubled quotes,
NULL as an empty field and the month as ``YYYY-MM``. The snapshot export has the
17 snapshot columns and the feedback export 4 columns, one folder per month
(``period=YYYY-MM``).

Raw lines (one row per line of an exported file, as archived) are parsed with
column expressions only: a regular expression splits each line into fields
(quoted fields may hold commas and doubled quotes), checks run in a fixed order
and the first failing one becomes the line's quarantine reason. Every line is
handled on its own, so parsing never shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rental_close import schemas
from rental_close.functions.complaints import complaints_json, complaints_or_empty
from rental_close.functions.months import LABEL_PATTERN, month_from_label
from rental_close.sources.fs import folder_names, has_data_files

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# NULL is an empty field and empty text is "". The reader takes a null value that no text holds,
# else it would read both as NULL.
WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": ""}
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0", "multiLine": "true"}
#: Text may hold line breaks, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 1_000_000

DATASETS = {"consolidated": schemas.SNAPSHOT_COLUMNS,
            "feedbacks": schemas.FEEDBACK_EXPORT_COLUMNS}

#: Columns whose text must be empty or a plain, optionally negative, decimal number.
NUMERIC_FIELDS = {
    "consolidated": ("num_reservations", "gross_booking_revenue", "occupied_days",
                     "platform_fee_pct", "extra_cost", "gross_financial_revenue",
                     "net_revenue", "gross_revenue", "occupancy_pct", "margin_pct"),
    "feedbacks": ("avg_rating",),
}
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
PERIOD_PATTERN = r"period=([0-9]{4}-[0-9]{2})"
# One field after a leading comma: a quoted field with doubled quotes, or plain text.
# It never goes back over what it has read, so a field may be of any length.
FIELD_PATTERN = r'\G,("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


# --------------------------------------------------------------------------- writing

def _write(df: DataFrame, path: str, periods) -> None:
    """Replace the months of ``df``, and empty those of ``periods`` (None: all) it has no rows of."""
    (df.withColumn("period", F.col("month"))
       .hint("rebalance", "period")
       .write.partitionBy("period")
       .mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("maxRecordsPerFile", ROWS_PER_FILE)
       .options(**WRITE_OPTIONS)
       .csv(path))
    written = {name.removeprefix("period=") for name in folder_names(df.sparkSession, path)
               if name.startswith("period=")}
    if periods is not None:
        written &= set(periods)
    if written:
        # Months are bounded by the calendar.
        present = {row["month"] for row in df.select("month").distinct().collect()}
        for period in written - present:
            df.limit(0).write.mode("overwrite").options(**WRITE_OPTIONS).csv(
                os.path.join(path, f"period={period}"))


def write_snapshot_export(snapshot: DataFrame, path: str, periods=None) -> None:
    """Write snapshot rows as one CSV folder per month under ``path``.

    ``periods`` are the months that ``snapshot`` stands for (None: all). Their folders are
    replaced, those of other months stay. A month that had rows before and has none now keeps a
    file with only the header; one that never had any gets no folder. The 17 columns keep
    their order.
    """
    _write(snapshot.select(*schemas.SNAPSHOT_COLUMNS), path, periods)


def write_feedbacks_export(feedbacks: DataFrame, path: str, periods=None) -> None:
    """Write feedback export rows, one CSV folder per month, as ``write_snapshot_export`` does."""
    _write(feedbacks.select(*schemas.FEEDBACK_EXPORT_COLUMNS), path, periods)


def _read(spark: SparkSession, path: str, schema: T.StructType, periods) -> DataFrame:
    with_period = T.StructType(schema.fields + [T.StructField("period", T.StringType())])
    if not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(with_period).options(**READ_OPTIONS).csv(path)
    if periods is not None:
        df = df.where(F.col("period").isin(list(periods)))
    return df.drop("period")


def read_snapshot_export(spark: SparkSession, path: str, periods=None) -> DataFrame:
    """Read snapshot CSV folders written by ``write_snapshot_export``."""
    return _read(spark, path, schemas.SNAPSHOT, periods)


def read_feedbacks_export(spark: SparkSession, path: str, periods=None) -> DataFrame:
    """Read feedback CSV folders written by ``write_feedbacks_export``."""
    return _read(spark, path, schemas.FEEDBACK_EXPORT, periods)


# ------------------------------------------------------------------ raw line parsing

def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line as an array of text; an empty field becomes NULL."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
        return F.nullif(F.when(quoted, inner).otherwise(f), F.lit(""))

    return F.transform(raw, unquote)


def export_line_fields(export_lines: DataFrame) -> DataFrame:
    """Data lines of both exports with their fields and the first failing check.

    Header lines and lines that are blank once one trailing carriage return is
    removed are dropped. ``reason`` is NULL for a good line, else one of
    ``field_count``, ``missing_key``, ``bad_month`` or ``bad_number``.
    """
    dataset = (F.when(F.col("file_path").startswith("exports/consolidated/"), "consolidated")
                .when(F.col("file_path").startswith("exports/feedbacks/"), "feedbacks"))
    text = F.when(F.col("line").endswith("\r"),
                  F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    lines = (export_lines
             .withColumn("dataset", dataset)
             .where(F.col("dataset").isNotNull() & (F.col("line_no") != 1))
             .withColumn("text", text)
             .where(F.trim(F.col("text")) != "")
             .withColumn("period", F.nullif(F.regexp_extract("file_path", PERIOD_PATTERN, 1),
                                            F.lit("")))
             # As a table of one row, the fields are worked out once however many columns and
             # filters read them; as a plain column Spark would split the line again in each filter.
             .select("*", F.inline(F.array(F.struct(split_csv_line(F.col("text")).alias("fields"))))))
    reason = F.lit(None).cast("string")
    checks = []
    for name, columns in DATASETS.items():
        is_ds = F.col("dataset") == name
        pos = {c: i for i, c in enumerate(columns)}

        def field(c: str, pos=pos) -> Column:
            return F.get(F.col("fields"), pos[c])

        count_bad = F.size("fields") != len(columns)
        key_bad = field("property_id").isNull()
        month_bad = F.coalesce(~field("month").rlike(LABEL_PATTERN), F.lit(True))
        number_bad = F.lit(False)
        for c in NUMERIC_FIELDS[name]:
            number_bad = number_bad | F.coalesce(~field(c).rlike(NUMBER_PATTERN), F.lit(False))
        checks.append((is_ds, count_bad, key_bad, month_bad, number_bad))
    for is_ds, count_bad, key_bad, month_bad, number_bad in checks:
        per_ds = (F.when(count_bad, "field_count").when(key_bad, "missing_key")
                   .when(month_bad, "bad_month").when(number_bad, "bad_number"))
        reason = F.when(is_ds, per_ds).otherwise(reason)
    return lines.withColumn("reason", reason)


def bad_lines(split_lines: DataFrame) -> DataFrame:
    """The lines of ``export_line_fields`` that fail a check, with the first one as their reason."""
    return (split_lines.where(F.col("reason").isNotNull())
            .select("line_id", "file_path", "line_no", "reason"))


def bad_export_lines_of(export_lines: DataFrame) -> DataFrame:
    """Quarantine: one row per unparsable data line with the first failing check."""
    return bad_lines(export_line_fields(export_lines))


def _num(field: Column, dtype) -> Column:
    return field.try_cast("decimal(38,10)").try_cast(dtype)


def typed_snapshot_lines(split_lines: DataFrame) -> DataFrame:
    """The good snapshot lines of ``export_line_fields`` as typed rows."""
    good = split_lines.where(
        (F.col("dataset") == "consolidated") & F.col("reason").isNull())
    f = {c: F.get(F.col("fields"), i) for i, c in enumerate(schemas.SNAPSHOT_COLUMNS)}
    typed = []
    for field in schemas.SNAPSHOT.fields:
        c = f[field.name]
        if field.name == "month":
            typed.append(month_from_label(c).alias("month"))
        elif isinstance(field.dataType, T.StringType):
            typed.append(c.alias(field.name))
        else:
            typed.append(_num(c, field.dataType).alias(field.name))
    return good.select("line_id", "file_path", "line_no", "period", *typed)


def consolidated_lines_of(export_lines: DataFrame) -> DataFrame:
    """Good snapshot export lines as typed rows, with ``period`` and ``line_id``."""
    return typed_snapshot_lines(export_line_fields(export_lines))


def typed_feedback_lines(split_lines: DataFrame) -> DataFrame:
    """The good feedback lines of ``export_line_fields`` as typed rows; complaints as JSON text
    (``{}`` if unreadable)."""
    good = split_lines.where(
        (F.col("dataset") == "feedbacks") & F.col("reason").isNull())
    fields = [F.get(F.col("fields"), i) for i in range(4)]
    return good.select(
        "line_id", "file_path", "line_no", "period",
        fields[0].alias("property_id"),
        month_from_label(fields[1]).alias("month"),
        _num(fields[2], schemas.RATING).alias("avg_rating"),
        complaints_json(complaints_or_empty(fields[3])).alias("complaint_categories"),
    )


def feedback_lines_of(export_lines: DataFrame) -> DataFrame:
    """Good feedback export lines as typed rows, with ``period`` and ``line_id``."""
    return typed_feedback_lines(export_line_fields(export_lines))
