"""Kit completeness, measured as booked quantities against the bill of materials (BOM).

The status job duplicates lines and lets a surplus of one component mask a shortage of another. These
operators do neither: they match by product id, count each piece once and ignore tags.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright.distributed.joins import semi_join, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.functions.predicates import at_site, has_pieces, is_kit, is_kit_content
from kitwright.warehouse import Warehouse

KIT_COMPONENT_KEY = ["kit_stock_id", "component_product_id"]
SITE_COMPONENT_KEY = ["location_id", "component_product_id"]


def get_valid_bom_lines(product_component: DataFrame) -> DataFrame:
    """Return the distinct BOM lines that have both product ids and a positive quantity."""
    return product_component.filter(F.col("quantity") > 0).dropna().distinct()


def get_required_quantities(warehouse: Warehouse) -> DataFrame:
    """Return the ``required_quantity`` per kit product and component."""
    return (
        get_valid_bom_lines(warehouse.product_component)
        .groupBy(F.col("product_id").alias("kit_product_id"), "component_product_id")
        .agg(F.sum("quantity").alias("required_quantity"))
    )


def get_all_kits(warehouse: Warehouse) -> DataFrame:
    """Return kit stock rows at any location, with ids renamed to ``kit_stock_id`` and ``kit_product_id``."""
    return warehouse.stock.filter(is_kit()).withColumnsRenamed(
        {"id": "kit_stock_id", "product_id": "kit_product_id"}
    )


def get_site_kits(warehouse: Warehouse) -> DataFrame:
    """Return the kits that are at a known site and can therefore be worked on."""
    return get_all_kits(warehouse).filter(at_site())


def get_contained_components(warehouse: Warehouse) -> DataFrame:
    """Return in-stock component rows with their container id as ``kit_stock_id``, even for non-kit containers."""
    return warehouse.stock.filter(is_kit_content() & has_pieces()).withColumnsRenamed(
        {"container_id": "kit_stock_id", "product_id": "component_product_id"}
    )


def get_held_quantities(warehouse: Warehouse) -> DataFrame:
    """Return the ``held_quantity`` per container and component."""
    return (
        get_contained_components(warehouse)
        .filter(F.isnotnull("kit_stock_id") & F.isnotnull("component_product_id"))
        .groupBy(KIT_COMPONENT_KEY)
        .agg(F.sum("quantity_available").alias("held_quantity"))
    )


def compute_bom_balances(warehouse: Warehouse, kits: DataFrame) -> DataFrame:
    """Compute the required, held and missing quantities per kit and BOM component."""
    requirements = skew_join(
        kits.select("kit_stock_id", "kit_product_id", "location_id"),
        get_required_quantities(warehouse),
        "kit_product_id",
    )
    return (
        requirements.join(get_held_quantities(warehouse), KIT_COMPONENT_KEY, "left")
        .fillna(0, "held_quantity")
        .withColumn(
            "missing_quantity",
            F.greatest(F.col("required_quantity") - F.col("held_quantity"), F.lit(0)),
        )
    )


def compute_shortages(warehouse: Warehouse, kits: DataFrame) -> DataFrame:
    """Return the BOM balances with a positive ``missing_quantity``."""
    return compute_bom_balances(warehouse, kits).filter(F.col("missing_quantity") > 0)


def _compute_kit_totals(warehouse: Warehouse, kits: DataFrame) -> DataFrame:
    """Sum the required and missing pieces for each kit that has a BOM."""
    return (
        compute_bom_balances(warehouse, kits)
        .groupBy("kit_stock_id", "kit_product_id", "location_id")
        .agg(
            F.sum("required_quantity").alias("required_pieces"),
            F.sum("missing_quantity").alias("missing_pieces"),
        )
    )


def fill_state(required: Column, missing: Column) -> Column:
    """Classify a kit as ``NO_BILL``, ``COMPLETE``, ``EMPTY`` or ``PARTIAL``."""
    return (
        F.when(required == 0, "NO_BILL")
        .when(missing == 0, "COMPLETE")
        .when(missing == required, "EMPTY")
        .otherwise("PARTIAL")
    )


def compute_completeness(warehouse: Warehouse, kits: DataFrame) -> DataFrame:
    """Compute each kit's required, missing and surplus pieces, and its fill ``state``."""
    requirements = skew_join(
        kits.select("kit_stock_id", "kit_product_id"),
        get_required_quantities(warehouse),
        "kit_product_id",
    )
    shortage = F.zeroifnull("required_quantity") - F.zeroifnull("held_quantity")
    totals = (
        requirements.join(get_held_quantities(warehouse), KIT_COMPONENT_KEY, "full")
        .groupBy("kit_stock_id")
        .agg(
            F.sum("required_quantity").alias("required_pieces"),
            F.sum(F.when(shortage > 0, shortage)).alias("missing_pieces"),
            F.sum(F.when(shortage < 0, -shortage)).alias("surplus_pieces"),
        )
    )
    return (
        kits.select("kit_stock_id")
        .join(totals, "kit_stock_id", "left")
        .fillna(0)
        .withColumn(
            "state", fill_state(F.col("required_pieces"), F.col("missing_pieces"))
        )
    )


def compute_subset_completeness(warehouse: Warehouse, kits: DataFrame) -> DataFrame:
    """Run ``compute_completeness`` on a small subset of kits, filtering to their contents before aggregating."""
    kits = materialize(kits.select("kit_stock_id", "kit_product_id"))
    container_ids = kits.selectExpr("kit_stock_id AS container_id")
    contents = skew_join(warehouse.stock, container_ids, "container_id", "left_semi")
    return compute_completeness(warehouse.with_tables(stock=contents), kits)


def find_surplus_contents(warehouse: Warehouse) -> DataFrame:
    """Return surplus components in kits that have a BOM: ``EXCESS`` if listed on the BOM, otherwise ``FOREIGN``."""
    required_quantities = get_required_quantities(warehouse)
    kits_with_bom = semi_join(
        get_all_kits(warehouse).select("kit_stock_id", "kit_product_id"),
        required_quantities,
        "kit_product_id",
    )
    held_quantities = skew_join(
        get_held_quantities(warehouse), kits_with_bom, "kit_stock_id"
    )
    required = F.col("required_quantity")
    surplus = F.col("held_quantity") - F.col("required_quantity")
    return (
        skew_join(
            held_quantities,
            required_quantities,
            ["kit_product_id", "component_product_id"],
            "left",
        )
        .fillna(0, "required_quantity")
        .filter(surplus > 0)
        .select(
            *KIT_COMPONENT_KEY,
            required,
            "held_quantity",
            surplus.alias("surplus_quantity"),
            F.when(required == 0, "FOREIGN").otherwise("EXCESS").alias("kind"),
        )
    )


def top_missing_components(warehouse: Warehouse, top_n: int = 10) -> DataFrame:
    """Return each site's top components by number of short kits, and how often each is a kit's only shortage."""
    # Grouping sets give both counts in one pass: per-component totals, and per-kit rows to identify sole blockers.
    is_kit_level = F.col("kit_stock_id").isNotNull()
    shortages = compute_shortages(warehouse, get_site_kits(warehouse)).withColumn(
        "lack", F.col("component_product_id")
    )
    grouped = shortages.groupingSets(
        [SITE_COMPONENT_KEY, ["location_id", "kit_stock_id"]],
        "location_id",
        *KIT_COMPONENT_KEY,
    ).agg(
        F.min("lack").alias("component"),
        F.count("*").alias("lacks"),
        F.sum("missing_quantity").alias("pieces"),
    )
    component_totals = (
        grouped.filter(~is_kit_level | (F.col("lacks") == 1))
        .groupBy("location_id", F.col("component").alias("component_product_id"))
        .agg(
            F.sum(F.when(~is_kit_level, F.col("lacks"))).alias("short_kits"),
            F.sum(F.when(~is_kit_level, F.col("pieces"))).alias("missing_quantity"),
            F.count_if(is_kit_level).alias("sole_blocker_kits"),
        )
    )
    # Spark applies the window group limit in each task before the shuffle, so even a large site shuffles few rows.
    rank_window = Window.partitionBy("location_id").orderBy(
        F.desc("short_kits"), F.desc("missing_quantity"), "component_product_id"
    )
    return (
        component_totals.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "location_id",
            "place",
            "component_product_id",
            "short_kits",
            "missing_quantity",
            "sole_blocker_kits",
        )
    )


def compute_fill_rate_rollup(warehouse: Warehouse) -> DataFrame:
    """Compute the fill rate (filled / required pieces) per site and product, per site, and overall."""
    level = (
        F.when(F.isnull("location_id"), "ALL")
        .when(F.isnull("kit_product_id"), "SITE")
        .otherwise("PRODUCT")
    )
    return (
        _compute_kit_totals(warehouse, get_site_kits(warehouse))
        .rollup("location_id", "kit_product_id")
        .agg(
            F.count("*").alias("kits"),
            F.count_if(F.col("missing_pieces") == 0).alias("complete_kits"),
            F.sum("required_pieces").alias("required_pieces"),
            F.sum(F.col("required_pieces") - F.col("missing_pieces")).alias(
                "filled_pieces"
            ),
        )
        .select(
            level.alias("level"),
            "*",
            (F.col("filled_pieces") / F.col("required_pieces")).alias("fill_rate"),
        )
    )
