"""Data quality audits for the stores and their batch files."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linkreel import cluster
from linkreel.functions import documents, times
from linkreel.functions.columns import let, row_count
from linkreel.inputs import Inputs
from linkreel.sources import schemas
from linkreel.sources.lines import validate_lines, filter_valid_lines


def store_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Count corrupt, duplicate, incomplete and inconsistently dated rows per store and rule."""
    retrieved_at = F.col("retrieved_at")
    row_rules = {
        "null_id": F.col("id").isNull(),
        "null_retrieved_at": retrieved_at.isNull(),
        "no_title": F.col("snippet").isNotNull()
        & (F.coalesce("snippet.title", F.lit("")) == ""),
        "published_after_retrieval": F.col("snippet.publishedAt") > retrieved_at,
        "filed_on_other_day": times.format_date(retrieved_at) != F.col("creation_date"),
    }
    counts_by_id = (
        Inputs.open(spark, location)
        .stored()
        .groupBy("id")
        .agg(
            row_count().alias("rows"),
            *(
                F.count_if((F.col("store") == store) & condition).alias(
                    f"{store}_{name}"
                )
                for store in schemas.STORES
                for name, condition in {"rows": F.lit(True), **row_rules}.items()
            ),
        )
    )

    def sum_or_zero(per_id_count: Column) -> Column:
        return F.coalesce(F.sum(per_id_count), F.lit(0))

    def build_findings(store: str) -> Iterator[Column]:
        num_rows = F.col(f"{store}_rows")
        has_id = F.col("id").isNotNull()
        violations = {name: F.col(f"{store}_{name}") for name in row_rules} | {
            "repeated_id": F.when(has_id & (num_rows > 1), num_rows - 1),
            "in_other_store": F.when(has_id & (num_rows < F.col("rows")), num_rows),
        }
        for rule, count in violations.items():
            yield F.struct(
                F.lit(store).alias("store"),
                F.lit(rule).alias("rule"),
                sum_or_zero(num_rows).alias("checked"),
                sum_or_zero(count).alias("violations"),
            )

    findings = [
        finding for store in schemas.STORES for finding in build_findings(store)
    ]
    return counts_by_id.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def count_daily_records(records: DataFrame) -> DataFrame:
    """Return record, distinct id and tombstone counts and the latest retrieval time per date."""
    return records.groupBy("creation_date").agg(
        row_count().alias("records"),
        F.count_distinct("id").alias("ids"),
        F.count_if(F.col("snippet").isNull()).alias("tombstones"),
        F.max("retrieved_at").alias("last_retrieved_at"),
    )


def batch_file_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check each archived file's record count against the request count in its name."""
    return audit_files(Inputs.open(spark, location).table("archive_lines"))


def audit_files(lines: DataFrame) -> DataFrame:
    """Detect missing or extra records by comparing each file with the request count in its name.

    Accepts any DataFrame of lines with ``creation_date`` and ``file_name``, such as a store's.
    """
    count_in_name = F.regexp_extract("file_name", r"-([0-9]{1,18})\.json\.bz2\z", 1)
    request_count = F.col("requested")
    record_count = F.col("records")
    status = (
        F.when(request_count.isNull(), "no_count")
        .when(record_count < request_count, "short")
        .when(record_count > request_count, "extra")
        .otherwise("match")
    )
    return (
        validate_lines(lines)
        .groupBy("creation_date", "file_name")
        .agg(
            count_in_name.try_cast("long").alias("requested"),
            row_count().alias("line_count"),
            F.count("id").alias("records"),
            F.count_distinct("id").alias("ids"),
            F.count_if("is_tombstone").alias("tombstones"),
        )
        .withColumn("status", status)
    )


def undeclared_field_census(spark: SparkSession, location: str) -> DataFrame:
    """Report archived JSON fields missing from the schema, with their types and date ranges."""
    return count_undeclared_fields(Inputs.open(spark, location).table("archive_lines"))


def count_undeclared_fields(lines: DataFrame) -> DataFrame:
    """Count stored JSON fields missing from the schema, to track schema drift in the API."""
    undeclared_fields = _find_undeclared_fields(F.col("line"), schemas.RECORD, "")
    return (
        filter_valid_lines(cluster.repartition_if_small(lines))
        .select("creation_date", F.inline(F.array_distinct(undeclared_fields)))
        .groupBy("member_path", "json_type")
        .agg(
            row_count().alias("line_count"),
            F.min("creation_date").alias("first_date"),
            F.max("creation_date").alias("last_date"),
        )
    )


def _find_undeclared_fields(
    document: Column, schema: StructType, prefix: str
) -> Column:
    """Return the path and type of each field not in the schema, recursing into declared structs.

    For duplicate keys, the last occurrence is used.
    """

    def describe_member(member: Column) -> Column:
        return F.struct(
            F.concat(F.lit(prefix), documents.get_member_name(member)).alias(
                "member_path"
            ),
            documents.json_type(documents.get_member_value(member)).alias("json_type"),
        )

    def deduplicate_by_path(fields: Column) -> Column:
        paths = fields["member_path"]
        return F.filter(
            fields, lambda x, i: F.array_position(paths, x["member_path"]) > i
        )

    def find_nested_fields(members: Column, field: StructField) -> Column:
        def find_in_value(value: Column) -> Column:
            nested = _find_undeclared_fields(
                value, field.dataType, f"{prefix}{field.name}."
            )
            return F.when(value.startswith("{"), nested).otherwise(F.array())

        return let(documents.get_last_value(members, field.name), find_in_value)

    def find_in_members(members: Column) -> Column:
        undeclared = F.filter(
            members, lambda x: ~documents.member_has_name(x, *schema.fieldNames())
        )
        top_level = let(
            F.transform(F.reverse(undeclared), describe_member), deduplicate_by_path
        )
        struct_fields = [
            field for field in schema if isinstance(field.dataType, StructType)
        ]
        return F.concat(
            top_level, *(find_nested_fields(members, field) for field in struct_fields)
        )

    return let(documents.parts(document), find_in_members)
