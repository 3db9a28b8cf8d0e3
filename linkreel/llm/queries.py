"""Queries that run the corpus operators on a directory of tables with production settings."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.llm import (
    decontamination,
    jaccard_join,
    language_model,
    license_scan,
    packing,
    secret_scan,
    sharding,
    tokenizing,
    toxicity,
    vector_search,
)
from linkreel.llm.frames import is_in_fold, read_table, text_or_empty
from linkreel.llm.prefix_filter import SimilarityConfig


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rebalanced_shard = sharding.rendezvous_shard(
        F.col("doc_id"), sharding.equal_shard_weights(num_shards + 1)
    )
    return sharding.assign_shards(
        documents, sharding.equal_shard_weights(num_shards)
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    documents = _load_documents(spark, data_dir)
    is_held_out = is_in_fold(0, 10)
    model = language_model.train_language_model(documents.filter(~is_held_out))
    return language_model.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the base-rule spans.

    Base-rule spans cover the whole match, so an assignment's span starts at the keyword.
    """
    base_rules = [replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES]
    rules = [*base_rules, *secret_scan.FORMAT_RULES]
    base_kinds = [rule.kind for rule in base_rules]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), rules
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license, if any, and all detected license ids."""
    best_match = F.get("licenses", 0)
    return license_scan.find_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            best_match[name].alias(name)
            for name in ("license", "family", "dice", "passage")
        ),
        F.array_join(F.col("licenses")["license"], ",").alias("licenses"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with word-trigram Jaccard similarity >= 0.9."""
    similarity = SimilarityConfig(width=3, threshold=0.9)
    return jaccard_join.find_similar_groups(
        _load_documents(spark, data_dir), similarity
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token ids."""
    documents = _load_documents(spark, data_dir)
    config = packing.PackingConfig()
    tokenizer = tokenizing.default_tokenizer()
    pieces = tokenizing.tokenize_into_pieces(
        documents, tokenizer, config.capacity, config.end_id
    )
    piece_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    max_pieces = tokenizing.estimate_max_pieces(documents, config.capacity)
    return packing.assign_pieces_to_sequences(piece_checksums, max_pieces, config).drop(
        "repeat"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all passages that match a benchmark item, allowing two mismatched words per 13-gram."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(_load_documents(spark, data_dir), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability under a model trained on 75% of the labels."""
    documents = _load_documents(spark, data_dir)
    is_held_out = is_in_fold(2, 4)
    model = toxicity.train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` other embeddings by inner product for every hundredth embedding."""
    vectors = vector_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    return vector_search.top_k(vector_search.build_index(vectors), queries, k)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster.repartition_if_small(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
