"""Merkle manifest for a dataset: a root hash that commits to every row, plus a short inclusion proof per row.

Each group (for example, a source) has its own tree with leaves ordered by id, so its *subroot* depends only on its own
rows. The subroots, ordered by group, are the leaves of a top-level tree that produces the *root*. Each level is built
by hashing every ``arity`` consecutive nodes (possibly fewer at the end) into a parent, until one node remains.

Leaf indices come from bitmap ranks. A node's index determines its parent and its slot among its siblings, so each level
takes one aggregation into slot arrays. Proofs are then propagated top-down, and only the last step runs per row. Every
grouping and join key has at most ``arity`` rows, so large groups do not cause skew.

Digests are lowercase hex SHA-256 strings, and parent nodes hash that hex text.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    materialize_with_metrics,
    release,
)
from kitwright.distributed.sequences import Sequences
from kitwright.llm.bitmap_ranks import slot_map_to_array, with_ranks
from kitwright.llm.frames import (
    alias_columns,
    pack_columns,
    hint_shuffle_join,
    record,
    unpack_columns,
)

_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the given columns, encoding each as ``<UTF-8 byte length>:<text>``, or as ``-`` if null."""
    texts = [F.col(name).cast("string") for name in fields]
    encoded = [
        F.ifnull(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
        )
        for text in texts
    ]
    return F.sha2(F.concat(*encoded), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest root only if the leaf is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256),
    )


def with_proofs(
    df: DataFrame,
    leaf: str = "leaf",
    id: str = "doc_id",
    group: str = "source",
    arity: int = 16,
) -> DataFrame:
    """Build Merkle trees over a ``leaf_digest`` column and add an inclusion proof to each row.

    The rows are materialized and shuffled, so drop text columns first.

    Groups are ordered by their UTF-8 bytes, nulls first. Ids are integers. Every row gets its own leaf: null ids sort
    first, and ties on id, including duplicate rows, are broken by leaf digest. A null leaf is treated as an empty
    string, a single leaf is its own subroot, and empty input produces empty output.

    Adds:
        ``position``: the zero-based index of the leaf within its group.
        ``subroot`` and ``root``.
        ``proof``: the concatenated ``left`` and ``right`` sibling digests for each level up to the root.
    """
    if arity < 2:
        raise ValueError("arity must be at least 2")
    input_id = F.col(id).cast("long")
    keyed = pack_columns(
        df,
        group=F.ifnull(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit("")),
        given_id=input_id,
        digest=F.ifnull(leaf, F.lit("")),
        serial=F.monotonically_increasing_id(),
    )
    with lean_scratch():
        materialized, metrics = materialize_with_metrics(
            keyed, lowest=F.min("given_id")
        )
        with_id = materialized.withColumn(
            "id", F.ifnull("given_id", F.lit(metrics["lowest"] or 0))
        )
        ranked = with_ranks(with_id, ["given_id", "digest", "serial"])
        leaves = ranked.selectExpr(
            "row", "group", "rank AS index", "group_rows AS width", "digest"
        )
        levels = _build_levels(leaves, arity)
        release(materialized)
        group_proofs = materialize(_build_group_proofs(levels, arity))
    output_columns = {"position": F.col("index")} | {
        name: F.col(name) for name in ("subroot", "root", "proof")
    }
    return unpack_columns(
        _propagate_proofs(levels, group_proofs, arity), output_columns
    )


def verify_against_manifest(
    docs: DataFrame,
    fields: Sequence[str],
    received: Mapping[str, str],
    id: str = "doc_id",
    group: str = "source",
) -> DataFrame:
    """Build a manifest over ``fields`` and verify the received version of each row using only its proof.

    Texts of any length are hashed in full, before any shuffle. See ``with_proofs`` for other edge cases.

    Args:
        received: Maps a field to the column holding its received value. Unlisted fields are treated as unchanged.

    Returns:
        The id, the group, ``leaf``, the columns added by ``with_proofs``, ``folded_root`` (the root recomputed from
        the received row) and ``verified`` (whether it matches the manifest root).
    """
    received_digest = leaf_digest([received.get(name, name) for name in fields])
    digests = docs.select(
        id,
        group,
        *alias_columns(leaf=leaf_digest(fields), received_leaf=received_digest),
    )
    return (
        with_proofs(digests, "leaf", id, group)
        .withColumn(
            "folded_root",
            compute_root_from_proof(F.col("received_leaf"), F.col("proof")),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
        .drop("received_leaf")
    )


def _build_levels(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """Build and materialize the tree levels, bottom-up.

    Each node has ``group``, ``index``, ``digest`` and ``width`` (its group's node count at that level). Internal nodes
    also hold their children's digests in ``slots``. A group's tree ends at the level where its width is 1.
    """
    leaf_level, metrics = materialize_with_metrics(leaves, widest=F.max("width"))
    levels = [leaf_level]
    max_width = metrics["widest"] or 0
    parent_keys = alias_columns(
        index=F.expr(f"index div {arity}"), width=F.expr(f"(width - 1) div {arity} + 1")
    )
    digests_by_slot = F.map_from_entries(
        F.collect_list(F.struct((F.col("index") % arity).cast("int"), "digest"))
    )
    while max_width > 1:
        parents = (
            levels[-1]
            .filter("width > 1")
            .groupBy("group", *parent_keys)
            .agg(slot_map_to_array(digests_by_slot).alias("slots"))
        )
        levels.append(
            materialize(
                parents.withColumn("digest", F.sha2(F.array_join("slots", ""), 256))
            )
        )
        max_width = math.ceil(max_width / arity)
    return levels


def _get_group_roots(levels: list[DataFrame]) -> DataFrame:
    """Return the ``digest`` and ``height`` of each group's root node."""
    roots = [
        level.filter("width = 1").select(
            "group", "digest", F.lit(height).alias("height")
        )
        for height, level in enumerate(levels)
    ]
    return reduce(DataFrame.union, roots)


def _build_group_proofs(levels: list[DataFrame], arity: int) -> DataFrame:
    """Return each ``group`` with its tree ``height``, ``subroot``, the ``root`` and the subroot-to-root ``proof``."""
    subroots = _get_group_roots(levels).selectExpr(
        "'' AS group", "group AS name", "height AS own_height", "digest"
    )
    ordered = Sequences.of(subroots, ["group"], ["name"])
    coordinates = {"index": F.col("index") - 1, "width": F.lit(ordered.stored.count())}
    top_levels = _build_levels(
        ordered.scan(totals={"index": F.lit(1)}).rows.withColumns(coordinates), arity
    )
    root = _get_group_roots(top_levels).select(
        "group",
        "height",
        F.array().cast(_PROOF_SCHEMA).alias("proof"),
        F.col("digest").alias("root"),
    )
    subroot_proofs = _propagate_proofs(top_levels, root, arity)
    return subroot_proofs.selectExpr(
        "name AS group", "own_height AS height", "digest AS subroot", "root", "proof"
    )


def _propagate_proofs(
    levels: list[DataFrame], group_proofs: DataFrame, arity: int
) -> DataFrame:
    """Propagate the ``group_proofs`` columns down to the leaves, prepending one ``proof`` step per level."""
    slots = F.col("run_slots")
    slot = (F.col("index") % arity).cast("int")
    siblings = {
        "left": F.slice(slots, 1, slot),
        "right": F.slice(slots, slot + 2, arity),
    }
    step = record(
        **{side: F.array_join(digests, "") for side, digests in siblings.items()}
    )
    proof = F.when(slots.isNull(), F.col("proof")).otherwise(
        F.concat(F.array(step), "proof")
    )

    # Each group proof row acts as a virtual parent of its group's root node.
    virtual_parents = group_proofs.withColumns(
        {"run": F.lit(0).cast("long"), "run_slots": F.lit(None).cast("array<string>")}
    )
    nodes = None
    for height, level in reversed(list(enumerate(levels))):
        parents = virtual_parents.filter(F.col("height") == height).drop("height")
        if nodes is not None:
            internal_nodes = nodes.withColumns(
                {"run": F.col("index"), "run_slots": F.col("slots")}
            )
            parents = parents.union(internal_nodes.select(parents.columns))
        children = level.withColumn("run", F.expr(f"index div {arity}"))
        nodes = children.join(hint_shuffle_join(parents), ["group", "run"]).withColumn(
            "proof", proof
        )
    return nodes
