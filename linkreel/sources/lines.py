"""Parse, validate and serialize a store's JSON lines.

A line is *valid* if it is one complete JSON object with a non-null ``id``. Validity depends only on
the raw text, so a scan returns the same rows regardless of the selected columns. A scan for ids
parses no other fields.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkreel.functions import documents, times
from linkreel.functions.columns import prevent_inlining
from linkreel.sources import schemas

# A field of the wrong type becomes null and leaves the rest of its record intact.
JSON_READ_OPTIONS = documents.STRICT_OPTIONS | {
    "mode": "PERMISSIVE",
    "timestampNTZFormat": times.READ_PATTERN,
}

# Expressions that parse ``line``, written in SQL so the jobs and a store's view can share them.
_PARSE_OBJECT_SQL = documents.parse_object_sql("line", "id string")
_PARSE_RECORD_SQL = documents.from_json_sql(
    "line", schemas.RECORD.simpleString(), JSON_READ_OPTIONS
)
_HAS_SNIPPET_SQL = "from_json(line, 'snippet string').snippet IS NOT NULL"
_EMPTY_SNIPPET_SQL = f"from_json('{{}}', '{schemas.SNIPPET.simpleString()}')"
_RECORD_COLUMNS = (
    "parsed.kind",
    "parsed.etag",
    "object.id",
    "parsed.retrieved_at",
    f"coalesce(parsed.snippet, if({_HAS_SNIPPET_SQL}, {_EMPTY_SNIPPET_SQL}, NULL)) AS snippet",
    "creation_date",
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each ``line``, adding ``id``, ``is_tombstone`` and ``reason`` columns.

    For a malformed line only ``reason`` is set, to the first match among ``blank``, ``not_json``,
    ``not_object`` and ``no_id``.
    """
    line = F.col("line")
    record_id = F.col("object.id")
    reason = (
        F.when(line.rlike(r"\A[ \t]*\z"), "blank")
        .when(F.col("object").isNotNull(), "no_id")
        .when(documents.is_json_value(line), "not_object")
        .otherwise("not_json")
    )
    parsed = lines.withColumn("object", prevent_inlining(F.expr(_PARSE_OBJECT_SQL)))
    return parsed.select(
        *lines.columns,
        record_id,
        F.when(record_id.isNotNull(), ~F.expr(_HAS_SNIPPET_SQL)).alias("is_tombstone"),
        F.when(record_id.isNull(), reason).alias("reason"),
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid lines, with ``id`` and ``is_tombstone`` columns added."""
    return validate_lines(lines).filter(F.col("id").isNotNull()).drop("reason")


def filter_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that a scan skips, each with its ``reason``."""
    return (
        validate_lines(lines)
        .filter(F.col("id").isNull())
        .select(*lines.columns, "reason")
    )


def parse_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse each valid line into the store schema, passing ``extra_columns`` through.

    ``snippet`` is null only for tombstones; a non-object snippet becomes a struct of nulls.
    """
    return (
        lines.withColumn("object", prevent_inlining(F.expr(_PARSE_OBJECT_SQL)))
        .filter("object.id IS NOT NULL")
        .withColumn("parsed", F.expr(_PARSE_RECORD_SQL))
        .selectExpr(*_RECORD_COLUMNS, *extra_columns)
    )


def parse_records_sql(lines_sql: str, *extra_columns: str) -> str:
    """Build the SQL equivalent of `parse_records` over the ``lines_sql`` subquery."""
    return f"""
        SELECT {", ".join([*_RECORD_COLUMNS, *extra_columns])}
        FROM (
            SELECT *, {_PARSE_RECORD_SQL} AS parsed
            FROM (SELECT *, explode(array({_PARSE_OBJECT_SQL})) AS object FROM ({lines_sql}))
            WHERE object.id IS NOT NULL
        )"""


def serialize_record() -> Column:
    """Serialize a store record as a JSON line, truncating timestamps to milliseconds."""
    record = F.struct(*schemas.RECORD.fieldNames())
    return F.to_json(record, {"timestampNTZFormat": times.WRITE_PATTERN})
