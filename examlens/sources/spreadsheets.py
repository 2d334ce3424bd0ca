"""Reports as delimited text that a spreadsheet opens, one file for each name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Quotes are doubled inside quotes, white space at the edges of a value stays,
# and an empty text is told from a missing one.
FORMAT = {
    "sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_reports(rows: DataFrame, path: str, name_column: str, *order: str) -> None:
    """Write one file with a header row for each value of `name_column`, its rows
    in `order`, in a folder named after it (`report=<value>`, special
    characters as `%` and their code). The column itself stays in the file."""
    (
        rows.withColumn("report", F.col(name_column))
        .repartition(name_column)
        .sortWithinPartitions("report", *order)
        .write.mode("overwrite").option("partitionOverwriteMode", "static").options(**FORMAT)
        .partitionBy("report").csv(path)
    )


def read_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of the reports in `path`."""
    # A missing value is read as this sign, which an empty text in quotes is not.
    rows = spark.read.options(**FORMAT, nullValue="\0", multiLine="true", recursiveFileLookup="true").schema(schema).csv(path)
    return rows.select(*schema.fieldNames())
