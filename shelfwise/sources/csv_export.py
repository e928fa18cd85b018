"""Reading the retailer's CSV sales export.

The export is Latin-1 text with a header row naming the columns
``InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
CustomerID, Country`` in any order; fields are quoted with doubled inner
quotes. Columns are selected by header name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import RAW_COLUMNS

# Header name in the export for each raw column.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}
NUMERIC = {"quantity": "bigint", "unit_price": "double"}
MISSING_TOKENS = ("", "NA")
EXPORT_ENCODING = "ISO-8859-1"
# A file is read by one task, since a quoted field may hold a line break; this many lines take about 40 MB.
LINES_PER_FILE = 500_000


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw invoice lines from a CSV export, by header name.

    Every field is read as text first, so nothing is inferred; empty fields
    and the text ``NA`` become null; quantity and price are then cast. Text
    is kept exactly, padding included. A missing required header fails
    before any data is read; extra columns are ignored.
    """
    text = (
        spark.read.option("header", True)
        .option("encoding", EXPORT_ENCODING)
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    missing = [h for h in EXPORT_HEADERS.values() if h not in text.columns]
    if missing:
        raise ValueError(f"sales export is missing required column(s): {', '.join(missing)}")
    cols = []
    for name in RAW_COLUMNS:
        c = F.col(f"`{EXPORT_HEADERS[name]}`")
        c = F.when(c.isin(*MISSING_TOKENS), F.lit(None)).otherwise(c)
        if name in NUMERIC:
            c = c.cast(NUMERIC[name])
        cols.append(c.alias(name))
    return text.select(*cols)


def write_sales_csv(raw: DataFrame, path: str, files: int | None = None, lines_per_file: int = LINES_PER_FILE) -> None:
    """Write raw invoice lines as a Latin-1 CSV export with the standard header.

    No file holds more than ``lines_per_file`` lines, however many a task writes.

    NaN prices and nulls become empty fields; characters Latin-1 cannot hold
    are written as '?' by the encoder.
    """
    out = raw.select(
        *[
            (
                F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c))
                if c == "unit_price"
                else F.col(c)
            ).alias(EXPORT_HEADERS[c])
            for c in RAW_COLUMNS
        ]
    )
    if files:
        out = out.coalesce(files)
    (
        out.write.option("header", True)
        .option("maxRecordsPerFile", lines_per_file)
        .option("encoding", EXPORT_ENCODING)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
