"""CSV and JSON-lines files that keep review text byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of a labelled review file; columns are bound by position.
LABELLED_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("review", T.StringType()),
    T.StructField("rating", T.IntegerType()),
])

# Quoting that survives quotes, commas, newlines, carriage returns and edge spaces.
_CSV_WRITE = {"header": "true", "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "nullValue": None, "emptyValue": '""', "encoding": "UTF-8"}
# On read, an unquoted empty field is null and a quoted one the empty string;
# the null marker is set to a character that cannot occur in a field.
_CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
             "nullValue": "\u0000", "emptyValue": "",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "encoding": "UTF-8", "mode": "FAILFAST", "enforceSchema": "true"}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 CSV with a header; an empty string is written quoted, a null as nothing."""
    w = df.write.mode(mode)
    for k, v in _CSV_WRITE.items():
        if v is not None:
            w = w.option(k, v)
    w.csv(path)


def read_labelled(spark: SparkSession, path: str,
                  schema: T.StructType = LABELLED_SCHEMA) -> DataFrame:
    """Read a labelled CSV with its header skipped and columns bound by position."""
    r = spark.read.schema(schema)
    for k, v in _CSV_READ.items():
        r = r.option(k, v)
    return r.csv(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export with inferred column types."""
    r = spark.read.option("inferSchema", "true")
    for k, v in _CSV_READ.items():
        if k != "enforceSchema":
            r = r.option(k, v)
    return r.csv(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are written as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
