"""Exact detection of near-duplicate embeddings using an epsilon grid order join.

1. Identical vectors are deduplicated and counted, so a million copies cost the join as much as one.
2. The distinct vectors are projected onto their leading principal axes and sorted by grid cell. The cell width, epsilon,
   is the maximum distance between linked unit vectors. The sorted sequence is split into equal-sized blocks, so a dense
   cell spans many blocks.
3. The sequence is self-joined top-down. Each pair of intervals is recursively split into pairs of subintervals, or pruned
   if their bounding boxes are more than epsilon apart. Each remaining block pair continues the recursion in its own task.
4. Tasks return link counts and a spanning forest instead of pairs, and the forests are merged into connected components.

Pruning effectiveness depends on the data. If vectors are spread evenly over many dimensions, no interval can be
pruned and every pair of distinct vectors is compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.graphs import find_connected_components
from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize, materialize_with_metrics, release
from kitwright.distributed.sequences import Sequences
from kitwright.distributed.shipping import ship_library
from kitwright.llm.frames import alias_columns, hint_shuffle_join
from kitwright.llm.grid_order import Grid, IntervalJoin, to_unit_vectors
from kitwright.llm.tasks import map_in_batches, get_run_offsets

_VECTOR_KEY = ["key_high", "key_low"]
_TILE_KEY = ["length", "left", "right"]
_PARTS_PER_INTERVAL = 16
_MIN_BLOCK_ROWS = 1024
_MAX_BLOCK_COMPONENTS = 1 << 22


def group_similar_vectors(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    min_cosine: float = 0.95,
    grid_axes: int = 16,
    sample_rows: int = 8192,
    block_rows: int | None = None,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and group them into connected components.

    Similarity is computed in double precision. Null, empty and zero vectors, and those with a null or non-finite
    component, are never linked. Vectors of different lengths never link, and identical ones always do, including
    duplicate rows. Ids may be null or duplicated. Empty input gives an empty result.

    Args:
        grid_axes: The number of principal axes that span the grid.
        sample_rows: The maximum number of vectors, sampled by hash, used to fit the axes.
        block_rows: The number of vectors per block. The default is small enough to use all cores and fit in task memory.
            None of these three parameters affects the result.

    Returns:
        One row per input row, with only the id column; ``n_links``, the number of other rows directly linked to it;
        ``component_id``, the smallest id in its connected component; and ``kept``, whether that is its own id.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must be from -1 to 1")
    ship_library(df.sparkSession)
    vector_col = F.col(vector)
    # Hashes skip null components, so the size is hashed too.
    key_columns = {
        name: F.xxhash64(F.lit(name), F.array_size(vector_col), vector_col)
        for name in _VECTOR_KEY
    }
    keyed = df.select(*alias_columns(id=F.col(id), vector=vector_col, **key_columns))
    distinct_vectors, metrics = materialize_with_metrics(
        keyed.filter(_is_valid_vector(F.col("vector")))
        .groupBy(_VECTOR_KEY)
        .agg(
            *alias_columns(
                vector=F.first("vector"), copies=F.count("*"), lowest=F.min("id")
            )
        )
        .withColumn("node", F.monotonically_increasing_id()),
        rows=F.count("*"),
        longest=F.max(F.size("vector")),
    )
    grid = Grid(
        _compute_principal_axes(
            distinct_vectors, metrics["rows"], grid_axes, sample_rows
        ),
        min_cosine,
    )
    target_blocks = math.sqrt(8 * df.sparkSession.sparkContext.defaultParallelism)
    target_block_rows = max(math.ceil(metrics["rows"] / target_blocks), _MIN_BLOCK_ROWS)
    block_rows = block_rows or min(
        target_block_rows, math.ceil(_MAX_BLOCK_COMPONENTS / (metrics["longest"] or 1))
    )
    matches = _join_in_grid_order(
        distinct_vectors, grid, block_rows, math.ceil(metrics["rows"] / block_rows)
    )

    component_id = F.coalesce("component_id", "id")
    return skew_join(
        keyed.drop("vector"),
        hint_shuffle_join(_get_vector_components(distinct_vectors, matches)),
        _VECTOR_KEY,
        "left",
    ).select(
        F.col("id").alias(id),
        *alias_columns(
            n_links=F.zeroifnull("n_links"),
            component_id=component_id,
            kept=F.col("id").eqNullSafe(component_id),
        ),
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero, finite and null-free. NaN sorts above infinity, so the min and max suffice."""
    max_magnitude = F.greatest(
        F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
    )
    return (
        F.forall(vector, F.isnotnull) & (max_magnitude > 0) & (max_magnitude < math.inf)
    )


def _group_by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and the matrix of vectors for each distinct vector length."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, pc.list_flatten(vectors.take(indices)).to_numpy().reshape(
            -1, length
        )


def _compute_principal_axes(
    distinct_vectors: DataFrame, count: int, axes: int, sample_rows: int
) -> np.ndarray:
    """Compute the leading principal axes in a single task, using the sampled vectors of the most common length."""

    def fit_pca(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vectors := [batch["vector"] for batch in batches if len(batch)]:
            unit_vectors = to_unit_vectors(
                max(
                    (
                        matrix
                        for _, matrix in _group_by_length(pa.concat_arrays(vectors))
                    ),
                    key=len,
                )
            )
            directions = np.linalg.svd(
                unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
            ).Vh
            yield pa.record_batch({"axis": list(directions[:axes])})

    is_sampled = F.pmod("key_low", F.lit(count // sample_rows + 1)) == 0
    sample = distinct_vectors.filter(is_sampled).select("vector").limit(sample_rows)
    return np.array(
        [row.axis for row in sample.mapInArrow(fit_pca, "axis array<double>").collect()]
        or [[1.0]]
    ).T


def _join_in_grid_order(
    distinct_vectors: DataFrame, grid: Grid, block_rows: int, num_blocks: int
) -> DataFrame:
    """Return one row per block pair and linked ``node``, with its count of ``links`` and its local component ``root``."""

    def project(vectors: pa.Array) -> pa.Array:
        positions = np.zeros((len(vectors), grid.axes.shape[1]))
        for indices, matrix in _group_by_length(vectors):
            positions[indices] = grid.positions(to_unit_vectors(matrix))
        return pa.FixedSizeListArray.from_arrays(
            positions.ravel(), positions.shape[1]
        ).cast(pa.list_(pa.float64()))

    spark = distinct_vectors.sparkSession
    position = map_in_batches(spark, F.col("vector"), project, "array<double>")
    projected = distinct_vectors.select(
        "node",
        "copies",
        "vector",
        *alias_columns(length=F.size("vector"), position=position),
    )
    cell = F.transform(
        "position", lambda coordinate: F.floor(coordinate / grid.epsilon).cast("int")
    )
    sequence = Sequences.of(
        projected.withColumn("cell", cell), ["length"], ["cell", "node"]
    )
    ranked = sequence.scan(totals={"rank": F.lit(1)}).rows.drop("cell")
    ordered = materialize(
        ranked.withColumn("block", F.expr(f"(rank - 1) div {block_rows}"))
    )
    release(sequence.stored)

    points = ordered.selectExpr(
        "length", "block AS number", "position AS low", "position AS high"
    )
    tiles = find_nearby_interval_pairs(
        points, grid.axes.shape[1], num_blocks, grid.epsilon
    )
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), num_blocks
    )
    matches = materialize(
        skew_join(ordered.drop("position"), tile_blocks, ["length", "block"])
        .repartition(num_partitions, *_TILE_KEY)
        .groupBy(_TILE_KEY)
        .applyInArrow(
            lambda tile: _join_tile(tile, grid), "node long, links long, root long"
        )
    )
    release(ordered, tiles)
    return matches


def find_nearby_interval_pairs(
    child_boxes: DataFrame, axes: int, count: int, epsilon: float
) -> DataFrame:
    """Materialize the interval pairs (``left`` <= ``right``) whose bounding boxes are within epsilon of each other.

    Args:
        child_boxes: Bounding boxes from ``low`` to ``high``, each with the ``number`` (less than ``count``) of its
            enclosing interval. Each ``length`` forms a separate sequence.
    """
    low = [F.min(F.col("low")[axis]) for axis in range(axes)]
    high = [F.max(F.col("high")[axis]) for axis in range(axes)]
    boxes = materialize(
        child_boxes.groupBy("length", "number").agg(
            *alias_columns(low=F.array(low), high=F.array(high))
        )
    )
    parent = F.expr(f"number div {_PARTS_PER_INTERVAL}")
    left_boxes, right_boxes = (
        boxes.select(
            "length",
            parent.alias(side),
            F.struct("number", "low", "high").alias(f"{side}_box"),
        )
        for side in ("left", "right")
    )
    if count > _PARTS_PER_INTERVAL:
        parents = boxes.withColumn("number", parent)
        parent_pairs = find_nearby_interval_pairs(
            parents, axes, math.ceil(count / _PARTS_PER_INTERVAL), epsilon
        )
        pairs = skew_join(
            skew_join(parent_pairs, left_boxes, ["length", "left"]),
            right_boxes,
            ["length", "right"],
        )
    else:
        pairs = left_boxes.join(right_boxes, "length")

    left = F.col("left_box")
    right = F.col("right_box")
    gaps = [
        F.greatest(
            left["low"][axis] - right["high"][axis],
            right["low"][axis] - left["high"][axis],
            F.lit(0.0),
        )
        for axis in range(axes)
    ]
    nearby_pairs = pairs.filter(
        (left["number"] <= right["number"])
        & (sum(gap * gap for gap in gaps) <= epsilon**2)
    )
    return materialize(
        nearby_pairs.select(
            "length", *alias_columns(left=left["number"], right=right["number"])
        )
    )


def _join_tile(tile: pa.Table, grid: Grid) -> pa.Table:
    tile = tile.sort_by("rank")
    [(indices, vectors)] = _group_by_length(tile["vector"])
    join = IntervalJoin(vectors, tile["copies"].to_numpy(), grid)
    offsets = get_run_offsets(tile["block"].to_numpy()).tolist()
    join.join(range(*offsets[:2]), range(*offsets[-2:]))
    nodes = tile["node"].to_numpy()
    linked_indices = indices[join.links > 0]
    return pa.table(
        {
            "node": nodes[linked_indices],
            "links": join.links[linked_indices],
            "root": nodes[join.roots(linked_indices)],
        }
    )


def _get_vector_components(
    distinct_vectors: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` per vector key, for vectors that have a duplicate or a link."""
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        matches.selectExpr("node AS source", "root AS target")
    )
    members = materialize(
        distinct_vectors.drop("vector")
        .join(
            hint_shuffle_join(link_counts.join(hint_shuffle_join(components), "node")),
            "node",
            "left",
        )
        .withColumn("n_links", F.zeroifnull("links") + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .select(
            *_VECTOR_KEY,
            "lowest",
            "n_links",
            F.coalesce("group_id", "node").alias("group_id"),
        )
    )
    component_ids = members.groupBy("group_id").agg(
        F.min("lowest").alias("component_id")
    )
    return skew_join(members, hint_shuffle_join(component_ids), "group_id").select(
        *_VECTOR_KEY, "n_links", "component_id"
    )
