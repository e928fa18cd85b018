"""Reading review feeds delivered as CSV.

The feed is UTF-8 with a header naming the review columns in any order. Review
text is quoted, with inner quotes doubled, and may hold commas and line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schema import REVIEW_COLUMNS, REVIEW_SCHEMA, require_columns

_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reviews from a CSV file or a folder of them, one row for each record, text kept exactly.

    Empty fields become null. A missing column fails before any review is
    read; further columns are ignored. A file is read by one task, since a
    line break may stand within a record: deliver large feeds in many files.
    """
    fields = spark.read.options(**_FORMAT, multiLine=True, inferSchema=False).csv(path)
    require_columns(fields, REVIEW_COLUMNS, "review feed")
    return fields.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA])


def write_review_csv(reviews: DataFrame, path: str) -> None:
    """Write reviews as such a feed, a file for each partition."""
    text = reviews.select(*[F.col(name).cast("string").alias(name) for name in REVIEW_COLUMNS])
    text.write.options(**_FORMAT, quoteAll=True, nullValue="", emptyValue="").csv(path)
