"""Typing and validation of the raw shipment export feed.

The feed holds every shipment field as text, the way hospitals' logistics systems export
them.  ``type_feed`` turns those texts into the typed shipment schema with one projection:

- every text is trimmed; the missing-value tokens and a real null become null;
- the six measures and the cost become doubles only when the text is a plain decimal
  number (junk such as ``#REF!``, a unit suffix or a thousands comma becomes null);
- Yes/No flags are matched case-insensitively and written ``Yes`` / ``No``; other text is null;
- dates parse as month/day/two-digit year (69-99 meaning 19xx), else null;
- ``bad_fields`` counts fields that held real text but became null under these rules, and a
  row is ``valid`` when none did and it has a shipment id.

Everything is a built-in column expression, so it stays inside whole-stage code generation
and the scan reads only the columns a caller keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.functions.missing import strip
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from cargolens.functions.dates import parse_date
from cargolens.sources.tables import DELIVERY_COLUMNS, ID, table_path

# Texts that export systems write for a missing value.  ``NaN`` isn't one: it is text in a number field.
MISSING_TEXTS = ["", "NA", "nan", "N/A", "null", "-"]
# Numeric fields of a shipment (the six measures and the cost).
NUMBER_FIELDS = ["Supplier_Reliability", "Equipment_Height", "Equipment_Width",
                 "Equipment_Weight", "Equipment_Value", "Base_Transport_Fee", "Transport_Cost"]
# Yes/No fields.
FLAG_FIELDS = ["CrossBorder_Shipping", "Urgent_Shipping", "Installation_Service",
               "Fragile_Equipment", "Rural_Hospital"]
DATE_FIELDS = ["Order_Placed_Date", "Delivery_Date"]
# A plain decimal number: optional sign, digits with an optional fraction, nothing else.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

FEED_META = [
    StructField("record_id", LongType()),
    StructField("source_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("received_at", TimestampType()),
]
FEED_SCHEMA = StructType(FEED_META + [StructField(c, StringType()) for c in DELIVERY_COLUMNS])


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed table read with its declared schema (no inference, no schema drift)."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, "delivery_feed"))


def clean_text(c: Column) -> Column:
    """Trimmed text; missing-value tokens become null."""
    t = strip(c)
    return F.when(~t.isin(MISSING_TEXTS), t)


def to_number(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_DECIMAL), text.cast("double"))


def to_flag(text: Column) -> Column:
    low = F.lower(text)
    return F.when(low == "yes", F.lit("Yes")).when(low == "no", F.lit("No"))


def typed_columns(raw: DataFrame) -> tuple[dict[str, Column], Column]:
    """Typed expression of every shipment field and the count of fields that went bad."""
    out, bad = {}, []
    for name in DELIVERY_COLUMNS:
        text = clean_text(F.col(name))
        if name in NUMBER_FIELDS:
            typed = to_number(text)
        elif name in FLAG_FIELDS:
            typed = to_flag(text)
        elif name in DATE_FIELDS:
            typed = parse_date(text)
        else:
            out[name] = text
            continue
        out[name] = typed
        bad.append((text.isNotNull() & typed.isNull()).cast("int"))
    return out, sum(bad[1:], bad[0])


def failing_fields(raw: DataFrame) -> Column:
    """Names of the fields whose text does not fit, and of the shipment id where it is missing."""
    typed, _ = typed_columns(raw)
    checked = {*NUMBER_FIELDS, *FLAG_FIELDS, *DATE_FIELDS}
    return F.array_compact(F.array(*[
        F.when(typed[name].isNull() & (F.lit(name == ID) | clean_text(F.col(name)).isNotNull()), F.lit(name))
        for name in DELIVERY_COLUMNS if name in checked or name == ID]))


def type_feed(raw: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One typed row per feed row with ``bad_fields`` and ``valid``.

    With ``keep_raw`` the original texts ride along in a ``raw`` struct, for quarantine.
    """
    typed, bad = typed_columns(raw)
    cols = [F.col("record_id"), F.col("received_at")]
    cols += [typed[c].alias(c) for c in DELIVERY_COLUMNS]
    cols += [bad.cast("int").alias("bad_fields")]
    if keep_raw:
        cols.append(F.struct(*[F.col(c) for c in ["source_file", "line_no", *DELIVERY_COLUMNS]])
                    .alias("raw"))
    out = raw.select(*cols)
    return out.withColumn("valid", (F.col("bad_fields") == 0) & F.col(ID).isNotNull())
