"""Readers and writers for telemetry and its derived tables.

* ``read_table`` / ``read_telemetry``: Parquet as stored (names, types and values kept).
* ``roadlens.sources.uploads.read_telemetry_csv_typed``: headered telemetry CSV with the
  fixed 12-column schema and strict cell parsing.
* ``read_csv_inferred``: headered CSV with types inferred from the contents.
* ``write_csv`` / ``read_csv_typed``: a CSV export that reads back exactly
  (NULL, NaN, full double precision, and text with its spaces).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.schema import TELEMETRY_COLUMNS

# Time format written to and read from CSV: six fraction digits keep microseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Marker written for NULL cells; an empty quoted string stays an empty string.
CSV_NULL = "\\N"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry table with its 12 columns as stored."""
    return read_table(spark, data_dir, "telemetry").select(*TELEMETRY_COLUMNS)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed table (3 transport columns, then 12 sample columns) as a batch."""
    return read_table(spark, data_dir, "telemetry_feed")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with column types inferred from the contents (one extra pass).

    The types come from the files' lines.  When Spark infers them from a path, it lists each
    file in a task of its own, which takes most of the time when files are many and small.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).rdd.map(lambda row: row[0])
    found = spark.read.csv(lines, header=True, inferSchema=True).schema
    return spark.read.schema(found).csv(path, header=True, recursiveFileLookup=True)


def _csv_safe(df: DataFrame) -> DataFrame:
    """Columns rendered so that a CSV round trip is exact."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            # Shortest repr that parses back to the same double; NaN/Infinity as words.
            out.append(c.cast("string").alias(f.name))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            out.append(F.date_format(c, CSV_TIMESTAMP_FORMAT).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headered CSV folder that ``read_csv_typed`` reads back exactly."""
    (
        _csv_safe(df)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", CSV_NULL)
        .option("emptyValue", '""')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv`` back with ``schema``."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("nullValue", CSV_NULL)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(F.to_timestamp_ntz(c, F.lit(CSV_TIMESTAMP_FORMAT)).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
