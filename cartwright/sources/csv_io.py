"""CSV feeds: strict reading with a declared schema, and lossless export.

Feeds may arrive as CSV with a header, ISO-8601 timestamps and empty fields
for NULL. Reading uses the declared schema (never inference) in FAILFAST
mode, so a row with the wrong number of fields or a value that does not fit
its type fails the read instead of turning silently into NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartwright.sources.schemas import FEED_SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header read against ``schema``; malformed rows fail the read.

    ``enforceSchema`` is off, so the header must name the declared columns.
    Text keeps its spaces, case and Unicode exactly.
    """
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    return read_csv(spark, path, FEED_SCHEMAS[feed])


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header into the folder ``path``.

    Timestamps are ISO-8601 with microseconds, NULL is an empty field, and
    text holding delimiters, quotes, line breaks or non-ASCII characters is
    quoted. The data holds no empty strings, so an empty field reads back as
    NULL. Files are written in parallel, one per partition.
    """
    (
        df.write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .csv(path)
    )
    return path
