"""Exact top-k search by inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size, and each (block, shard)
pair forms one tile. Each tile computes a matrix product and keeps only the top k per query. The partial results are
then merged by tree aggregation, so no task sees more than a few per query, regardless of the number of shards.
Nothing is broadcast, so the query set can be as large as the candidate set.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from kitwright.distributed.scratch import lean_scratch, materialize_with_metrics
from kitwright.distributed.shipping import ship_library
from kitwright.llm.frames import explode_block_ids, alias_columns

_SCORES_PER_BATCH = 1 << 20
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class TilingConfig:
    """Partitioning settings for the search. They do not affect the result.

    Attributes:
        side_values: Approximate maximum number of vector components in a query block or candidate shard.
        fan_in: Number of partial top-k lists merged per query in each aggregation step.
    """

    side_values: int = 1 << 22
    fan_in: int = 64


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component cast to double, or null if it is null or non-finite."""
    return F.transform(
        vector.cast("array<double>"),
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x * scale)),
    )


def find_nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    k: int,
    id: str = "vec_id",
    vector: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """For each row matching ``is_query``, return up to k other rows with the highest inner product.

    Ties are broken by ascending id. Rows with a null id or vector, or a null or non-finite component, are excluded.
    Shorter vectors are zero-padded. Duplicate rows are treated as separate queries and candidates, and can match
    each other. The result is empty if there are no queries or no candidates. Other columns are ignored.

    Returns:
        ``query_id``, 1-based ``rank``, the candidate's id column, and ``score``. For integer vectors the score is an
        exact ``bigint``, clipped to the type's range; otherwise it is a ``double``.
    """
    return _search_top_k(
        _with_roles(df, id, vector, is_query, F.lit(True)), k, id, tiling
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id: str = "vec_id",
    vector: str = "embedding",
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Like ``find_nearest_neighbours``, but with the queries in a separate DataFrame."""
    tagged_queries = _with_roles(queries, id, vector, F.lit(True), F.lit(False))
    return _search_top_k(
        tagged_queries.union(
            _with_roles(candidates, id, vector, F.lit(False), F.lit(True))
        ),
        k,
        id,
        tiling,
    )


def _with_roles(
    df: DataFrame, id: str, vector: str, is_query: Column, is_candidate: Column
) -> DataFrame:
    tagged = df.select(
        *alias_columns(
            id=F.col(id).cast("long"),
            vector=F.col(vector),
            is_query=F.ifnull(is_query, F.lit(False)),
            is_candidate=is_candidate,
        )
    )
    return tagged.filter(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _search_top_k(df: DataFrame, k: int, id: str, tiling: TilingConfig) -> DataFrame:
    if k < 1 or tiling.fan_in < 2:
        raise ValueError("k must be at least 1, and fan_in at least 2")
    spark = df.sparkSession
    ship_library(spark)
    score_type = (
        "long"
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    typed = df.withColumn("vector", F.col("vector").cast(f"array<{score_type}>"))
    with lean_scratch():
        df, metrics = materialize_with_metrics(
            typed.withColumn("serial", F.monotonically_increasing_id()),
            queries=F.count_if("is_query"),
            candidates=F.count_if("is_candidate"),
            width=F.max(F.size("vector")),
        )
    rows_per_side = max(1, tiling.side_values // max(metrics["width"] or 1, k))
    num_blocks = max(1, math.ceil(metrics["queries"] / rows_per_side))
    num_shards = max(
        math.ceil(metrics["candidates"] / rows_per_side),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def hash_bucket(num_buckets: int) -> Column:
        return F.pmod(F.xxhash64("serial"), F.lit(num_buckets)).cast("int")

    def select_side(role: str, **tile_columns: Column) -> DataFrame:
        return df.filter(role).select(
            "serial", "id", "vector", *alias_columns(**tile_columns)
        )

    queries = select_side(
        "is_query",
        asks=F.lit(True),
        block=hash_bucket(num_blocks),
        shard=explode_block_ids(F.lit(num_shards)),
    )
    tiles = queries.union(
        select_side(
            "is_candidate",
            asks=F.lit(False),
            block=explode_block_ids(F.lit(num_blocks)),
            shard=hash_bucket(num_shards),
        )
    )
    # The loss is the negated score, so that ascending order puts the best first and breaks ties by id.
    top_k = tiles.groupBy("block", "shard").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k),
        f"serial long, query_id long, branch int, best array<struct<loss: {score_type}, id: long>>",
    )
    merged = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        branch = F.floor(F.col("branch") / tiling.fan_in).alias("branch")
        top_k = top_k.groupBy("serial", "query_id", branch).agg(merged)
        num_shards = math.ceil(num_shards / tiling.fan_in)
    hits = top_k.select("query_id", F.posexplode("best").alias("place", "hit"))
    rank = (F.col("place") + 1).alias("rank")
    score = (0 - F.col("hit.loss")).alias("score")
    return hits.select("query_id", rank, F.col("hit.id").alias(id), score)


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    width = pc.max(pc.list_value_length(tile["vector"])).as_py()
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(pc.invert(tile["asks"])).sort_by("id")
    left = _to_matrix(queries["vector"], width)
    right = _to_matrix(candidates["vector"], width)
    query_row_ids = queries["serial"].to_numpy()
    candidate_row_ids = candidates["serial"].to_numpy()
    exact_dtype = _select_exact_dtype(left, right)
    left, right, score_type = (
        left.astype(exact_dtype),
        right.astype(exact_dtype).T,
        left.dtype,
    )

    lengths = np.zeros(len(queries), np.int32)
    losses = [np.zeros(0, score_type)]
    hit_indices = [np.zeros(0, np.int64)]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(candidates)))
    for start in range(0, len(queries) if len(candidates) else 0, batch_size):
        products = left[start : start + batch_size] @ right
        scores = (
            products.clip(-_MAX_SCORE, _MAX_SCORE)
            if exact_dtype is object
            else products
        ).astype(score_type)
        # Select k + 1 candidates, since the query's own row may be among them.
        top_indices = _top_k_indices(scores, min(k + 1, len(candidates)))
        is_other_row = (
            candidate_row_ids[top_indices]
            != query_row_ids[start : start + batch_size, None]
        )
        is_hit = is_other_row & (is_other_row.cumsum(axis=1) <= k)
        lengths[start : start + batch_size] = is_hit.sum(axis=1)
        losses.append(-np.take_along_axis(scores, top_indices, axis=1)[is_hit])
        hit_indices.append(top_indices[is_hit])

    ids = candidates["id"].to_numpy()[np.concatenate(hit_indices)]
    hits = pa.StructArray.from_arrays([np.concatenate(losses), ids], ["loss", "id"])
    hits_per_query = pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), hits
    )
    return pa.table(
        {
            "serial": queries["serial"],
            "query_id": queries["id"],
            "branch": queries["shard"],
            "best": hits_per_query,
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _select_exact_dtype(left: np.ndarray, right: np.ndarray) -> type:
    """Return the fastest dtype in which the inner products of integer vectors are exact."""
    max_magnitudes = [
        max(-float(matrix.min(initial=0)), float(matrix.max(initial=0)))
        for matrix in (left, right)
    ]
    bound = math.prod(max_magnitudes) * left.shape[1]
    return (
        np.float64
        if left.dtype.kind == "f" or bound < 2**52
        else np.int64 if bound < 2**62 else object
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's top ``k`` column indices, by descending score then ascending index, without a full sort."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_selected = scores >= threshold
    for row in np.flatnonzero(np.count_nonzero(is_selected, axis=1) > k):
        tied = np.flatnonzero(scores[row] == threshold[row])
        is_selected[row, tied[k - np.count_nonzero(is_selected[row]) :]] = False
    columns = np.flatnonzero(is_selected).reshape(-1, k) % scores.shape[1]
    order = np.argsort(
        -np.take_along_axis(scores, columns, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(columns, order, axis=1)
