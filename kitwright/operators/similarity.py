"""Exact similarity joins on component sets, using rare components to generate candidate pairs.

Sets stay in long format, as (``owner``, ``component``) rows, so no set has to fit in a single task.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import anti_join, skew_join, tiled_join
from kitwright.distributed.scratch import materialize
from kitwright.distributed.sequences import Sequences
from kitwright.distributed.sets import fingerprint
from kitwright.operators.fill import (
    get_all_kits,
    get_contained_components,
    get_valid_bom_lines,
)
from kitwright.warehouse import Warehouse

_COPIES_PER_BLOCK = 100


def get_bom_sets(product_component: DataFrame) -> DataFrame:
    """Return the distinct pairs of product (``owner``) and ``component`` with a required quantity of at least one."""
    lines = get_valid_bom_lines(product_component)
    return lines.selectExpr(
        "product_id AS owner", "component_product_id AS component"
    ).distinct()


def compute_overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute intersection (``shared``) and union (``either``) sizes for distinct, overlapping pairs (``a``, ``b``).

    Only the smaller set of each pair is expanded, so the cost of a very large set is bounded by its partners' sizes.
    """
    sizes = members.groupBy("owner").agg(
        F.struct(F.count("*").alias("size"), "owner").alias("set")
    )
    for side in ("a", "b"):
        pairs = skew_join(pairs, sizes.toDF(side, f"set_{side}"), side)
    ordered_pairs = pairs.selectExpr(
        "a",
        "b",
        "set_a.size + set_b.size AS sizes",
        "least(set_a, set_b).owner AS smaller",
        "greatest(set_a, set_b).owner AS owner",
    )
    probe_rows = skew_join(
        ordered_pairs, members.selectExpr("owner AS smaller", "component"), "smaller"
    )
    return (
        skew_join(probe_rows, members, ["owner", "component"], "left_semi")
        .groupBy("a", "b", "sizes")
        .agg(F.count("*").alias("shared"))
        .selectExpr("a", "b", "shared", "sizes - shared AS either")
    )


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    return F.call_function(
        "div",
        size * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )


def find_similar_boms(
    product_component: DataFrame, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of products whose component sets have a Jaccard similarity of at least ``threshold``."""
    products, similar_pairs = _find_similar_exemplars(
        get_bom_sets(product_component), threshold
    )
    exemplars = products.filter(F.col("owner") == F.col("exemplar"))
    self_pairs = exemplars.selectExpr(
        "owner AS a", "owner AS b", "size AS shared", "size AS either"
    )
    matches = _expand_exemplar_matches(similar_pairs.unionByName(self_pairs), products)
    return matches.filter(
        (F.col("a") != F.col("b")) | (F.col("product_a") < F.col("product_b"))
    ).select(
        F.least("product_a", "product_b").alias("product_a"),
        F.greatest("product_a", "product_b").alias("product_b"),
        F.col("shared").alias("shared_components"),
        (F.col("shared") / F.col("either")).alias("similarity"),
    )


def build_similarity_edges(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Build (source, target) edges with the same connectivity as the graph of all pairs that meet ``threshold``."""
    owners, similar_pairs = _find_similar_exemplars(members, threshold)
    return similar_pairs.selectExpr("a AS source", "b AS target").union(
        owners.select("owner", "exemplar")
    )


def _find_similar_exemplars(
    members: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical sets, returning the ``owner`` to ``exemplar`` mapping and the similar exemplar pairs."""
    members = materialize(members)
    fingerprints = members.groupBy("owner").agg(fingerprint("component").alias("print"))
    exemplars = fingerprints.groupBy("print").agg(
        F.min("owner").alias("exemplar"), F.count("*").alias("copies")
    )
    owners = materialize(
        skew_join(fingerprints, exemplars, "print").select(
            "owner", "exemplar", "copies", "print.size"
        )
    )
    distinct_sets = owners.filter(F.col("owner") == F.col("exemplar")).select(
        "owner", "size"
    )
    return owners, _find_similar_sets(
        skew_join(members, distinct_sets, "owner"), threshold
    )


def _expand_exemplar_matches(matches: DataFrame, products: DataFrame) -> DataFrame:
    """Expand each exemplar match into all the (``product_a``, ``product_b``) pairs it represents.

    The join can have a very large fan-out, which adaptive query execution does not detect. The duplicates of ``b``
    are therefore hashed into blocks, and the blocks are distributed across tasks.
    """
    block = F.pmod(
        F.xxhash64("owner"), F.ceil(F.col("copies") / _COPIES_PER_BLOCK)
    ).alias("block")
    right = products.select(
        F.col("exemplar").alias("b"), block, F.col("owner").alias("product_b")
    )
    left = skew_join(
        matches, products.selectExpr("exemplar AS a", "owner AS product_a"), "a"
    )
    replicated_left = skew_join(left, right.select("b", "block").distinct(), "b")
    return replicated_left.repartition("b", "block").join(right, ["b", "block"])


def _find_similar_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the pairs (``a``, ``b``) that meet the threshold, with their intersection and union sizes.

    Uses prefix filtering (Bayardo et al. 2007, Xiao et al. 2008): with every set sorted rarest first,
    two similar sets must share one of their first few components, so only those are joined.
    """
    size, rank = F.col("size"), F.col("rank")
    with_frequency = skew_join(
        members,
        members.groupBy("component").agg(F.count("*").alias("users")),
        "component",
    )
    ranked = Sequences.of(with_frequency, ["owner"], ["users", "component"]).scan(
        totals={"rank": F.lit(1)}
    )
    prefixes = materialize(
        ranked.rows.filter(
            (F.col("users") > 1) & (rank <= size - _ceil_fraction(size, threshold) + 1)
        )
    )
    short_prefixes = prefixes.filter(
        rank <= size - _ceil_fraction(size, 2 * threshold / (1 + threshold)) + 1
    )
    candidates = (
        tiled_join(
            short_prefixes.selectExpr("component", "owner AS a", "size AS size_a"),
            prefixes.selectExpr("component", "owner AS b", "size AS size_b"),
            "component",
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(F.col("size_a") >= _ceil_fraction(F.col("size_b"), threshold))
        .select("a", "b")
        .distinct()
    )
    return compute_overlaps(candidates, members).filter(
        F.col("shared") >= _ceil_fraction(F.col("either"), threshold)
    )


def identify_unlabelled_kits(
    warehouse: Warehouse, common_threshold: int = 100
) -> DataFrame:
    """Match each kit without a known product to the BOM most similar to its contents, if any BOM overlaps them.

    Kits and BOMs are compared pairwise only when they share a rare component. Components in at least
    ``common_threshold`` BOMs are compared in bulk, and only for kits whose best match they could still beat or tie.
    The threshold shifts work between the two strategies and never affects the result.
    """
    known_products = warehouse.product.selectExpr("id AS kit_product_id")
    unlabelled = materialize(
        anti_join(get_all_kits(warehouse), known_products, "kit_product_id").select(
            "kit_stock_id"
        )
    )
    contents = skew_join(
        get_contained_components(warehouse), unlabelled, "kit_stock_id", "left_semi"
    )
    kit_members = (
        contents.selectExpr(
            "kit_stock_id AS owner", "component_product_id AS component"
        )
        .dropna()
        .distinct()
    )

    bom_members = get_bom_sets(warehouse.product_component)
    common_flags = bom_members.groupBy("component").agg(
        (F.count("*") >= common_threshold).alias("common")
    )
    kits = _with_set_profile(
        skew_join(kit_members, common_flags, "component", "left"), "kit"
    )
    boms = _with_set_profile(skew_join(bom_members, common_flags, "component"), "bill")

    rare_matches = materialize(_find_best_matches(_count_rare_overlaps(kits, boms)))
    scored_kits = skew_join(
        kits.withColumn("kit_stock_id", F.col("kit.id")),
        rare_matches,
        "kit_stock_id",
        "left",
    )
    unresolved_kits = scored_kits.filter(
        F.col("kit_profile.size") / F.col("kit.size") >= F.zeroifnull("similarity")
    )
    common_matches = _find_best_matches(_count_common_overlaps(unresolved_kits, boms))
    return unlabelled.join(
        _select_most_similar(rare_matches.union(common_matches)), "kit_stock_id", "left"
    )


def _with_set_profile(members: DataFrame, prefix: str) -> DataFrame:
    """Add each set's (size, id) struct and *profile*, the fingerprint of its common components, to its member rows."""
    profiles = (
        members.withColumn(
            "common_component", F.when(F.col("common"), F.col("component"))
        )
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            fingerprint("common_component").alias(f"{prefix}_profile"),
        )
    )
    return materialize(
        skew_join(members, profiles, "owner").selectExpr(
            f"struct(size, owner AS id) AS {prefix}",
            f"{prefix}_profile",
            "component",
            "common",
        )
    )


def _count_rare_overlaps(kits: DataFrame, boms: DataFrame) -> DataFrame:
    """Count all ``shared`` components for each kit and BOM that share at least one rare component."""
    pair_key = ["kit", "bill"]
    shared_rare = skew_join(
        kits.filter("NOT common"), boms.select("bill", "component"), "component"
    ).select(pair_key)
    probe_rows = skew_join(shared_rare.distinct(), kits.filter("common"), "kit")
    shared_common = skew_join(
        probe_rows, boms.filter("common"), ["bill", "component"], "left_semi"
    ).select(pair_key)
    return (
        shared_rare.union(shared_common)
        .groupBy(pair_key)
        .agg(F.count("*").alias("shared"))
    )


def _count_common_overlaps(kits: DataFrame, boms: DataFrame) -> DataFrame:
    """Return the smallest BOM for each kit and each count of ``shared`` common components.

    No other BOM can be the best match on common components alone. Compares profiles instead of their many owners.
    """
    kits = kits.filter("common")
    boms = boms.filter("common")
    smallest_boms = materialize(
        boms.groupBy("bill_profile", "component").agg(F.min("bill").alias("bill"))
    )
    best_per_overlap = (
        tiled_join(
            materialize(kits.select("kit_profile", "component").distinct()),
            smallest_boms,
            "component",
        )
        .groupBy("kit_profile", "bill")
        .agg(F.count("*").alias("shared"))
        .groupBy("kit_profile", "shared")
        .agg(F.min("bill").alias("bill"))
    )
    return skew_join(
        kits.select("kit", "kit_profile").distinct(), best_per_overlap, "kit_profile"
    )


def _find_best_matches(overlaps: DataFrame) -> DataFrame:
    similarity = "shared / (kit.size + bill.size - shared) AS similarity"
    return _select_most_similar(
        overlaps.selectExpr(
            "kit.id AS kit_stock_id", "bill.id AS best_product_id", similarity
        )
    )


def _select_most_similar(matches: DataFrame) -> DataFrame:
    sort_key = F.struct(-F.col("similarity"), "best_product_id")
    return matches.groupBy("kit_stock_id").agg(
        F.min_by("best_product_id", sort_key).alias("best_product_id"),
        F.max("similarity").alias("similarity"),
    )
