"""Cluster kit products into families by shared components, for planning assembly cells and shelf layout."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.graphs import find_connected_components
from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import materialize
from kitwright.operators.fill import get_all_kits
from kitwright.operators.similarity import get_bom_sets, build_similarity_edges
from kitwright.warehouse import Warehouse


def kit_families(
    warehouse: Warehouse, min_similarity: Fraction = Fraction(2, 5)
) -> DataFrame:
    """Return each stocked kit product with its ``family_id`` (the family's lowest product id) and ``family_size``.

    Families are the connected components of a graph linking products whose bills of materials have a Jaccard similarity
    of at least ``min_similarity``. The threshold keeps a part common to all kits, such as a seal, from merging families.
    """
    stocked_products = materialize(
        get_all_kits(warehouse)
        .selectExpr("kit_product_id AS owner")
        .dropna()
        .distinct()
    )
    bom_sets = skew_join(
        get_bom_sets(warehouse.product_component),
        stocked_products,
        "owner",
        "left_semi",
    )
    families = find_connected_components(
        build_similarity_edges(bom_sets, min_similarity)
    )
    return stocked_products.join(
        families, F.col("owner") == F.col("node"), "left"
    ).selectExpr(
        "owner AS kit_product_id",
        "coalesce(group_id, owner) AS family_id",
        "coalesce(group_size, 1) AS family_size",
    )
