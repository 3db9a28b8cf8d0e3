"""Rebuild a lost store from the full history of its sources."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkreel.functions.columns import zero_if_null
from linkreel.operators import records, snippets
from linkreel.operators.discovery import union_all
from linkreel.operators.lookup import Lookup
from linkreel.plans.collect import store_answers
from linkreel.sources import files
from linkreel.sources.store import SnippetStore, batch_name

_PLAN_SCHEMA = "video_id string, creation_date string, wave int"


def backfill(
    mentions: DataFrame,
    store: SnippetStore,
    lookup: Lookup,
    state_dir: str,
    days_per_wave: int = 30,
) -> DataFrame:
    """Request each mentioned video once and store it under its earliest ``creation_date``.

    Days are processed in waves, each with one lookup and one append. The plan and each wave's
    responses are saved in ``state_dir``, so rerunning with the same directory resumes: no
    completed wave is requested or written twice. Returns daily counts.
    """
    spark = store.spark
    first_dates = mentions.groupBy("video_id").agg(
        F.min("creation_date").alias("creation_date")
    )
    wave = F.floor(F.unix_date(F.to_date("creation_date")) / days_per_wave)
    plan_writer = first_dates.withColumn("wave", wave).write.partitionBy("wave")
    plan_path = files.write_once(spark, f"{state_dir}/plan", plan_writer.parquet)
    plan = spark.read.schema(_PLAN_SCHEMA).parquet(plan_path)

    def fetch_responses(requests: DataFrame) -> DataFrame:
        return lookup.fetch(requests.drop("wave"), requests.count())

    waves = sorted(
        int(name.partition("=")[2]) for name in files.glob(spark, plan_path, "wave=*")
    )
    outcomes = [records.responses_to_outcomes(fetch_responses(plan.limit(0)))]
    for wave_no in waves:
        requests = plan.filter(F.col("wave") == wave_no)
        responses = files.materialize_once(
            spark, f"{state_dir}/wave-{wave_no}", partial(fetch_responses, requests)
        )
        batch = batch_name(plan_path.rpartition("/")[2], wave_no)
        outcomes.append(store_answers(store, responses, batch)[0])
    store.publish()
    return _daily_counts(union_all(outcomes), store)


def _daily_counts(outcomes: DataFrame, store: SnippetStore) -> DataFrame:
    counts = records.outcome_counts()

    def aggregate_by_day(df: DataFrame, *metrics: str) -> DataFrame:
        return df.groupBy("creation_date").agg(
            *(counts[name].alias(name) for name in metrics)
        )

    published = snippets.flatten(store.published(), "creation_date", "is_tombstone")
    return (
        aggregate_by_day(outcomes, "requested", "unanswered")
        .join(
            aggregate_by_day(published, "hits", "tombstones"), "creation_date", "left"
        )
        .select(
            "creation_date",
            "requested",
            *zero_if_null("hits", "tombstones"),
            "unanswered",
        )
    )
