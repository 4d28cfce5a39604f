"""Column names, schemas and table rules shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven data columns of a raw export, in export order.
DATA_COLUMNS = (
    "transaction_id",
    "customer_id",
    "category",
    "item",
    "price_per_unit",
    "quantity",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
    "discount_applied",
)

# Position of a row in the export file; lower is earlier.
ORDER_COLUMN = "line_no"

RAW_SCHEMA = T.StructType(
    [T.StructField(ORDER_COLUMN, T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in DATA_COLUMNS]
)

# Cells whose entire value is one of these tokens are read as missing. These are
# the strings pandas' CSV reader treats as NA by default; matching is exact.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Text columns that are stripped of outer white space.
TEXT_COLUMNS = ("transaction_id", "customer_id", "category", "item", "payment_method", "location")
# Text columns that are also title-cased.
CASED_COLUMNS = ("category", "payment_method", "location")
# Measures parsed as numbers.
NUMBER_COLUMNS = ("price_per_unit", "quantity", "total_spent")

DISCOUNT_LABELS = ("Yes", "No", "Unknown")
UNKNOWN_ITEM = "Unknown Item"

# The published ledger: one row per transaction.
CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("customer_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("item", T.StringType(), True),
        T.StructField("price_per_unit", T.DoubleType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("total_spent", T.DoubleType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("transaction_date", T.DateType(), True),
        T.StructField("discount_applied", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("year_month", T.StringType(), True),
    ]
)
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_SCHEMA.fields)

# Tolerance of the rule price * quantity = total.
IDENTITY_TOLERANCE = 0.01
