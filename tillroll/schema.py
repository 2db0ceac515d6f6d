"""Column names and types of the raw and cleaned invoice-line tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export fields as stored in the invoice_lines table, in table order.
RAW_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# Header line of a landed CSV export file.
CSV_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

# Raw names after snake-casing, mapped to the cleaned table's names.
NAME_ALIASES = {
    "stock_code": "stockcode",
    "invoice_date": "invoicedate",
    "customerid": "customer_id",
}

# The eight renamed raw columns that start the cleaned table.
BASE_COLUMNS = [
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
]

CLEANED_COLUMNS = BASE_COLUMNS + [
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "hour",
    "is_cancelled",
    "revenue",
    "abs_revenue",
    "category",
]

CLEANED_DDL = (
    "invoice string, stockcode string, description string, quantity bigint, invoicedate timestamp_ntz, "
    "price decimal(18,4), customer_id string, country string, year int, month int, month_name string, quarter int, "
    "day_of_week string, hour int, is_cancelled boolean, revenue decimal(28,4), abs_revenue decimal(28,4), category string"
)

# Column order the BI dashboard loads.
BI_COLUMNS = [
    "invoice",
    "stockcode",
    "description",
    "category",
    "quantity",
    "invoicedate",
    "price",
    "revenue",
    "abs_revenue",
    "customer_id",
    "country",
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "hour",
    "is_cancelled",
]

PRICE_TYPE = T.DecimalType(18, 4)
MONEY_TYPE = T.DecimalType(28, 4)

GUEST = "GUEST"
NULL_TEXT = "Nan"
# The description blocklist of the export (upper case, as the shop system writes it).
NOISE_BLOCKLIST = ["?", "??", "???", "DOTCOM POSTAGE", "POSTAGE", "MANUAL", "BANK CHARGES", "PACKING CHARGE", "AMAZON FEE"]
# The blocklist values that can still match once descriptions are title-cased: the
# cleaning compares cleaned text, so fee and postage lines stay in revenue.
NOISE_DESCRIPTIONS = ["?", "??", "???"]
# Tokens that a CSV export writes for a missing value.
NULL_TOKENS = ["", "NA", "N/A", "nan", "NaN", "NULL", "None"]

SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost"]
