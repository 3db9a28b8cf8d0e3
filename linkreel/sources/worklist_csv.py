"""Read and write worklists as CSV for tools outside Spark.

Ids are extracted from user-posted links, so they can contain commas, quotes, backslashes, line
breaks and leading or trailing spaces. Spark's default CSV options would not preserve these.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting with no trimming. An explicit line separator preserves line breaks inside ids.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_worklist(worklist: DataFrame, path: str) -> None:
    """Write a worklist to a new folder of CSV files, each with a header."""
    worklist.write.options(**_CSV_OPTIONS).csv(path)


def read_worklist(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read an exported worklist. Ids are never null, so an empty id is read as an empty string."""
    rows = (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, multiLine=True, mode="FAILFAST")
    )
    return rows.fillna({"video_id": ""})
