"""Saving and loading the feature table.

Parquet is the default hand-off: it keeps types and splits across tasks.
CSV is supported for tools that need it. Note text holds commas, quotes,
line breaks and trailing spaces, so CSV fields are quoted where needed, quotes
escaped by doubling, whitespace never trimmed, empty text written as a quoted
empty field and NULL as an unquoted one, and files are read back as
multi-line records against an explicit schema (a multi-line CSV file cannot be
split, and schema inference would cost a full extra pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


# A CSV reader maps a field equal to its null marker to NULL, and the default
# marker is the empty string, which would turn quoted empty text into NULL.
# NULLs are written as unquoted empty fields and come back as NULL on their
# own, so the read marker is set to a value no field is expected to hold.
_READ_NULL_MARKER = "\u0000null\u0000"


def write_features(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write the feature table to ``path`` as Parquet or CSV."""
    if fmt == "parquet":
        df.write.mode(mode).parquet(path)
    elif fmt == "csv":
        df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"fmt must be 'parquet' or 'csv', got {fmt!r}")


def read_features(spark: SparkSession, path: str, fmt: str = "parquet",
                  schema: T.StructType | None = None) -> DataFrame:
    """Read a feature table written by :func:`write_features`.

    For CSV, pass the schema (for example ``df.schema`` of the table that was
    written); without it every column is inferred with an extra pass.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        reader = spark.read.options(nullValue=_READ_NULL_MARKER, **_CSV_OPTIONS)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
        return reader.csv(path)
    raise ValueError(f"fmt must be 'parquet' or 'csv', got {fmt!r}")
