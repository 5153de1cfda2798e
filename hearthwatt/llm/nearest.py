"""Exact top-k vector search with a KD-tree per shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so a task holds one shard
and one block regardless of how the vectors cluster. Each block searches the shards in *waves* of
increasing size, starting with a single shard. Each query carries its current kth distance into the
next wave as an upper bound, and shards only return results that beat it. A wave therefore produces
roughly the same number of rows no matter how many shards it covers.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthwatt.functions.numeric import finite_or_null
from hearthwatt.llm.kd_tree import EUCLIDEAN, UNBOUNDED_DISTANCE, INNER_PRODUCT, KDTree
from hearthwatt.llm.tasks import (
    Columns,
    map_groups,
    checkpoint_to_scratch,
    compute_shard_count,
)
from hearthwatt.operators.relations import max_row_per_key
from hearthwatt.sources.scratch import Scratch

# Scores fit in 64 bits while a vector's dimension times its largest squared component is below this.
_MAX_SAFE_PRODUCT = 2.0**60
# Each wave multiplies the number of shards searched by this factor.
WAVE_GROWTH = 16


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Null and non-finite components become null."""
    return F.transform(
        vector, lambda x: F.floor(finite_or_null(x.cast("double")) * scale)
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    metric: str = INNER_PRODUCT,
    skip_own: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query, as query_id, rank, vec_id and score.

    Both inputs have a ``vec_id`` and an integer ``vector`` (see :func:`quantize`), so scores are
    exact. The score is the inner product, or the negated squared distance for ``euclidean``.
    Ties go to the smaller ``vec_id``, and shorter vectors are zero-padded.

    A row is dropped if its id, its vector or any component is null, or if its components are large
    enough (about 10 ** 8) that scores could overflow. Rows are deduplicated by id, keeping the
    greatest vector. Other columns are not read.

    Args:
        skip_own: whether to exclude the vector with the same id as the query.
        shard_rows, block_rows: approximate number of vectors and queries per task.
    """
    if k < 1 or metric not in (INNER_PRODUCT, EUCLIDEAN):
        raise ValueError(
            f"need k of 1 or more, and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
        )
    scratch = Scratch(vectors.sparkSession, "nearest")
    vectors, queries = (
        checkpoint_to_scratch(scratch, _filter_valid_vectors(df))
        for df in (vectors, queries)
    )
    num_shards = compute_shard_count(vectors, F.lit(1), shard_rows)
    num_blocks = compute_shard_count(queries, F.lit(1), block_rows)

    # A tile is a (block, shard) pair. Blocks start at different shards, and step is the offset
    # from a block's starting shard.
    shard_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_shards))
    vectors = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    vectors = vectors.withColumn(
        "step", F.pmod(shard_id - F.col("block"), F.lit(num_shards))
    )
    queries = queries.select(
        F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block"),
    )

    def search_shards(asking: DataFrame, first_step: int, last_step: int) -> DataFrame:
        wave_vectors = vectors.filter(F.col("step").between(first_step, last_step))
        asking = asking.withColumn(
            "step", F.explode(F.sequence(F.lit(first_step), F.lit(last_step)))
        )
        tile_id = F.col("block").cast("long") * num_shards + F.col("step")
        inputs = [
            df.withColumn("tile", tile_id).drop("block", "step")
            for df in (wave_vectors, asking)
        ]
        search_fn = partial(_search_tile, k=k, metric=metric, skip_own=skip_own)
        return map_groups(
            "tile", inputs, search_fn, "query_id long, distance long, vec_id long"
        )

    hits = search_shards(
        queries.withColumn("kth", F.lit(None).cast("array<long>")), 0, 0
    )
    num_searched = 1
    while num_searched < num_shards:
        top_k = checkpoint_to_scratch(scratch, _keep_top_k(hits, k).drop("rank"))
        kth_hit = F.when(F.count("*") == k, F.max(F.array("distance", "vec_id"))).alias(
            "kth"
        )
        bounded_queries = queries.join(
            top_k.groupBy("query_id").agg(kth_hit), "query_id", "left"
        )
        wave_end = min(num_searched * WAVE_GROWTH, num_shards)
        hits = top_k.unionByName(
            search_shards(bounded_queries, num_searched, wave_end - 1)
        )
        num_searched = wave_end
    score = (-F.col("distance")).alias("score")
    return _keep_top_k(hits, k).select("query_id", "rank", "vec_id", score)


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    abs_extremes = (
        F.abs(fn("vector").cast("double")) for fn in (F.array_min, F.array_max)
    )
    fits_int64 = (
        F.pow(F.greatest(*abs_extremes, F.lit(0.0)), 2) * F.size("vector")
        < _MAX_SAFE_PRODUCT
    )
    has_no_nulls = F.col("vec_id").isNotNull() & ~F.exists(
        "vector", lambda x: x.isNull()
    )
    return max_row_per_key(df, ["vec_id"], ["vector"]).filter(has_no_nulls & fits_int64)


def _search_tile(
    stored: pa.Table, asking: pa.Table, k: int, metric: str, skip_own: bool
) -> Columns:
    if not (stored.num_rows and asking.num_rows):
        return {"query_id": [], "distance": [], "vec_id": []}
    vectors, queries = _to_matrices(stored["vector"], asking["query"])
    query_ids = asking["query_id"].to_numpy()
    limits = np.array(
        [kth_hit or UNBOUNDED_DISTANCE for kth_hit in asking["kth"].to_pylist()]
    )
    tree = KDTree(stored["vec_id"].to_numpy(), vectors, metric)
    query_idx, distances, vec_ids = tree.nearest(
        queries, k, limits, query_ids if skip_own else None
    ).T
    return {"query_id": query_ids[query_idx], "distance": distances, "vec_id": vec_ids}


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    dim_indices = np.arange(max(1, *(sizes.max() for sizes in lengths)))
    matrices = [np.zeros((len(sizes), len(dim_indices)), np.int64) for sizes in lengths]
    for matrix, sizes, column in zip(matrices, lengths, columns, strict=True):
        matrix[dim_indices < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices
