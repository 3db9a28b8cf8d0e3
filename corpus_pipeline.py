"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory, which also
contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns.
Null ids and texts, duplicate rows, extra columns and empty tables are handled as in the underlying
operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.llm import (
    decontamination,
    jaccard_join,
    packing,
    secret_scan,
    tokenizing,
    toxicity,
)
from linkreel.llm.frames import read_table, unique_column_name


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled subset of ``docs`` and drop flagged documents.

    Null and empty texts are scored by the intercept alone. If no document is labelled, all are kept.
    """
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (5-gram Jaccard threshold of 0.8).

    Duplicate rows are reduced to one. Texts without words are never grouped and are all kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` for the modified rows. No rows are dropped."""
    original_col = unique_column_name(docs, "original_text")
    redacted = secret_scan.redact_secrets(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        redacted_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted = redacted.withColumn(
            "n_chars", redacted_length.otherwise(F.col("n_chars"))
        )
    return redacted.drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4,096-token sequences. A null or empty text yields a single EOS token."""
    return packing.pack_sequences(docs, tokenizing.default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences.

    Each stage's output is written to the shared work directory and read back by the next stage.
    """
    work_dir = cluster.new_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, cluster.repartition_if_small(docs), sf_dir).write.parquet(
            f"{work_dir}/{name}"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
