"""Headerless CSV reader and writer that round-trip values losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting: quotes are escaped by doubling, and no other character is special inside quotes.
# Null is written as an empty field, and an empty string as a pair of quotes.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Limit file size: values may contain newlines, and multiline CSV files are not splittable.
_ROWS_PER_FILE = 500_000


def write_flat_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless CSV, overwriting ``path``."""
    writer = df.write.options(**CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.csv(path, mode="overwrite")


def read_flat_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files written by :func:`write_flat_csv`."""
    # Spark reads strings equal to nullValue as null, so use a sentinel that matches no real value.
    # Unquoted empty fields are null regardless of the sentinel.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")
