"""CSV readers in the three modes jobs use.

* plain: no header, every column a string named ``_c0.._cN``;
* inferred: no header, column types inferred from the data (one extra pass);
* header: names from the first line, types inferred.

An explicit ``schema`` skips the inference pass, which matters on large
inputs: inference reads the data once more before the real scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options shared by every reader and the writer: keep white space inside fields
# as written, and escape a quote inside a quoted field by doubling it (RFC 4180).
_KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def read_csv_plain(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**_KEEP_TEXT).csv(path, header=False, inferSchema=False)


def read_csv_inferred(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.options(**_KEEP_TEXT)
    if schema is not None:
        return reader.schema(schema).csv(path, header=False)
    return reader.csv(path, header=False, inferSchema=True)


def read_csv_header(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.options(**_KEEP_TEXT)
    if schema is not None:
        return reader.schema(schema).csv(path, header=True)
    return reader.csv(path, header=True, inferSchema=True)


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV text, fields written exactly (no white-space trimming)."""
    df.write.mode(mode).options(**_KEEP_TEXT).csv(path, header=header)


def schema_report(plain: DataFrame, inferred: DataFrame) -> DataFrame:
    """column, plain_type, inferred_type for two reads of the same file."""
    spark = plain.sparkSession
    inferred_types = {f.name: f.dataType.simpleString() for f in inferred.schema.fields}
    rows = [
        (f.name, f.dataType.simpleString(), inferred_types.get(f.name)) for f in plain.schema.fields
    ]
    return spark.createDataFrame(rows, "column string, plain_type string, inferred_type string")
