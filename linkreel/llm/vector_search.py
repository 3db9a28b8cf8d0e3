"""Exact top-k inner product search over a forest of M-trees stored as a DataFrame.

Rows are hash-partitioned into trees of bounded size, so identical vectors do not cause task skew.
Each task searches one tree for one block of queries, and only its top ``k`` per query are merged.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkreel import cluster
from linkreel.llm import arrays, mtree
from linkreel.llm.frames import prepare_workers, saved

_INDEX_SCHEMA = (
    "tree long, page int, sphere double, is_leaf boolean, targets array<long>, "
    "vectors array<long>, radii array<double>, parent_distances array<double>"
)
_SEARCH_RESULT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``x`` in ``embedding``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = (
        F.forall(components, lambda x: F.abs(x) < math.inf)
        & F.col("vec_id").isNotNull()
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def build_index(
    vectors: DataFrame, tree_size: int = 16_384, page_size: int = 64
) -> DataFrame:
    """Index all ``vec_id`` and ``vector`` rows as a storable table with one row per `mtree.Page`.

    Shorter vectors are zero-padded. Fails if a vector's inner products could overflow.
    """
    if page_size < 2:
        raise ValueError("a page needs room for two entries")
    prepare_workers(vectors.sparkSession)
    num_trees = max(math.ceil(vectors.count() / tree_size), 1)

    def build_tree(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        matrix = _to_padded_matrix(group["vector"])
        pages = mtree.bulk_load(group["vec_id"].to_numpy(), matrix, page_size)
        tree_metadata = {
            "tree": key[0].as_py(),
            "sphere": mtree.squared_norms(matrix).max(),
        }
        list_columns = {
            name: pa.array([getattr(page, name).ravel() for page in pages])
            for name in mtree.Page._fields[1:]
        }
        return pa.table(
            {
                name: pa.repeat(value, len(pages))
                for name, value in tree_metadata.items()
            }
            | {"page": np.arange(len(pages), dtype=np.int32)}
            | {"is_leaf": [page.is_leaf for page in pages]}
            | list_columns
        )

    hashed_vectors = vectors.select("vec_id", "vector", _row_hash().alias("lot"))
    return saved(
        hashed_vectors.groupBy(F.pmod("lot", F.lit(num_trees))).applyInArrow(
            build_tree, _INDEX_SCHEMA
        )
    )


def top_k(
    index: DataFrame, queries: DataFrame, k: int, block_size: int = 4096
) -> DataFrame:
    """Return each query's top ``k`` indexed rows by inner product, excluding the query's own id.

    The output has ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``. Ties are broken by
    ascending id, and a query with fewer than ``k`` candidates returns all of them. Duplicate
    indexed rows can occupy multiple ranks, whereas queries are deduplicated. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    prepare_workers(index.sparkSession)
    distinct_queries, num_queries = cluster.materialize_with_count(
        queries.select("vec_id", "vector").distinct()
    )
    num_blocks = max(math.ceil(num_queries / block_size), 1)
    max_tree_id = index.agg(F.max("tree")).first()[0] or 0
    replicated_pages = index.withColumn("block", _explode_range(num_blocks - 1))
    replicated_queries = (
        distinct_queries.withColumn("query_hash", _row_hash())
        .withColumn("block", F.pmod("query_hash", F.lit(num_blocks)))
        .withColumn("tree", _explode_range(max_tree_id))
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        replicated_pages.groupBy("tree", "block")
        .cogroup(replicated_queries.groupBy("tree", "block"))
        .applyInArrow(
            lambda tree, block: _search_tree(tree, block, k), _SEARCH_RESULT_SCHEMA
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "vector")


def _explode_range(max_value: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max_value)))


def _search_tree(tree: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    query_indices = ids = scores = np.zeros(0, np.int64)
    if len(tree) and len(query_block):
        pages = _deserialize_pages(tree.sort_by("page"))
        queries = _to_padded_matrix(
            query_block["vector"], width=pages[0].vectors.shape[1]
        )
        max_squared_norm = tree["sphere"][0].as_py()
        search = mtree.BestFirstSearch(
            query_block["vec_id"].to_numpy(), queries, k, max_squared_norm
        )
        query_indices, ids, scores = search.run(pages)
    query_keys = [
        query_block[name].take(query_indices) for name in ("vec_id", "query_hash")
    ]
    return pa.table(
        [*query_keys, ids, scores], ["query_id", "query_hash", "vec_id", "score"]
    )


def _deserialize_pages(tree: pa.Table) -> list[mtree.Page]:
    columns = [arrays.from_list_array(tree[name]) for name in mtree.Page._fields[1:]]
    page_fields = [np.split(values, offsets[1:-1]) for offsets, values in columns]
    return [
        mtree.Page(
            is_leaf,
            targets,
            flat.reshape(len(targets), len(flat) // len(targets)),
            *rest,
        )
        for is_leaf, targets, flat, *rest in zip(
            tree["is_leaf"].to_pylist(), *page_fields
        )
    ]


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating them to a common width.

    Truncation is safe because the dropped components would only be multiplied by zero padding.
    """
    offsets, values = arrays.from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    if mtree.squared_norms(matrix).max() >= 2.0**62:
        raise OverflowError(
            "a vector is so long that its inner products may not fit 64 bits"
        )
    return matrix[:, :width]
