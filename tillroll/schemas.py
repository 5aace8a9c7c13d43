"""Table schemas, feed contracts and the fixed value lists the cleaning rules use.

Everything here is data: other modules read it to cast, check and describe tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
MONEY_NET = T.DecimalType(21, 2)
RATIO = T.DecimalType(38, 2)

MERCHANTS = T.StructType([
    T.StructField("merchant_id", T.StringType(), False),
    T.StructField("merchant_name", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("onboarded_at", T.DateType()),
    T.StructField("status", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType(), False),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType(), False),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REFUNDS = T.StructType([
    T.StructField("refund_id", T.StringType(), False),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("reason", T.StringType()),
    T.StructField("refund_date", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LOAD_LOG = T.StructType([
    T.StructField("processed_at", T.TimestampNTZType(), False),
    T.StructField("file_name", T.StringType(), False),
])

LANDING_FILES = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("modified_at", T.TimestampNTZType(), False),
    T.StructField("content", T.BinaryType(), False),
])

TABLES: dict[str, T.StructType] = {
    "merchants": MERCHANTS,
    "customers": CUSTOMERS,
    "transactions": TRANSACTIONS,
    "refunds": REFUNDS,
}

PRIMARY_KEYS = {
    "merchants": "merchant_id",
    "customers": "customer_id",
    "transactions": "transaction_id",
    "refunds": "refund_id",
}

# (child table, column, parent table, parent key) for every foreign key of the warehouse.
FOREIGN_KEYS = [
    ("customers", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "merchant_id", "merchants", "merchant_id"),
    ("transactions", "customer_id", "customers", "customer_id"),
    ("refunds", "transaction_id", "transactions", "transaction_id"),
]

# Maximum text length of each bounded text column (characters, trailing spaces ignored).
TEXT_LIMITS = {
    "merchants": {"merchant_id": 36, "merchant_name": 200, "category": 50, "country": 2, "status": 20},
    "customers": {"customer_id": 36, "merchant_id": 36, "email": 200, "first_name": 100,
                  "last_name": 100, "country": 2},
    "transactions": {"transaction_id": 36, "merchant_id": 36, "customer_id": 36, "currency": 3,
                     "status": 20, "payment_method": 30},
    "refunds": {"refund_id": 36, "transaction_id": 36, "reason": 50},
}

# Required (NOT NULL) non-key columns.
REQUIRED = {"merchants": ["merchant_name"]}

# Column defaults applied when a load omits the column.
DEFAULT_CURRENCY = "GBP"
DEFAULT_MERCHANT_STATUS = "active"

# Money columns hold NUMERIC(10,2): magnitudes of 10^8 or more do not fit.
MONEY_LIMIT = 10 ** 8

# Feed contracts: the file pattern of each feed and its seven column names, in contract order.
FEEDS = {
    "transactions": {
        "pattern": r"^transactions_.*\.csv$",
        "format": "csv",
        "table": "transactions",
        "columns": ["transaction_id", "merchant_id", "customer_id", "amount",
                    "transaction_date", "status", "payment_method"],
        "row_no": "record_no",
    },
    "customers": {
        "pattern": r"^customers_.*\.json$",
        "format": "json",
        "table": "customers",
        "columns": ["customer_id", "merchant_id", "email", "first_name", "last_name",
                    "country", "created_at"],
        "row_no": "element_no",
    },
}

# Feeds are processed in this order by a standard ingestion run.
FEED_ORDER = ["transactions", "customers"]


def feed_columns(contract_name: str) -> list[str]:
    """Column names of a named feed contract; an unknown name is an error."""
    if contract_name not in FEEDS:
        raise ValueError(f"unknown feed contract: {contract_name!r}")
    return list(FEEDS[contract_name]["columns"])


# Text values that the CSV reader treats as missing: the pandas read_csv defaults.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# The 29 characters for which Python's str.isspace() is true, in code point order.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Report status populations.
DAILY_STATUSES = ["completed", "pending", "refunded"]
WEEKLY_STATUSES = ["completed", "refunded"]
TREND_STATUSES = ["completed"]
POPULATIONS = {"daily": DAILY_STATUSES, "weekly": WEEKLY_STATUSES, "trend": TREND_STATUSES}

# Header aliases of the drifted transaction layout (renamed column -> contract name).
DRIFTED_HEADER_ALIASES = {"id": "transaction_id", "txn_amount": "amount", "date": "transaction_date"}
