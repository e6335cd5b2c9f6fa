"""Data quality checks for issues that make the status job silently drop, add or misidentify kits."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitwright import codes
from kitwright.config import Config
from kitwright.distributed.joins import anti_join, with_match_flag, skew_join
from kitwright.distributed.scratch import materialize
from kitwright.functions import rules
from kitwright.functions.predicates import (
    at_site,
    in_bin,
    in_stock_row,
    is_excluded,
    is_kit,
)
from kitwright.operators.fill import (
    get_all_kits,
    compute_subset_completeness,
    get_contained_components,
    get_site_kits,
)
from kitwright.operators.watchlist import (
    KIT_NUMBER_COLUMN,
    PAIR_KEY,
    KIT_SERIAL_COLUMN,
    Scope,
    with_identity,
)
from kitwright.warehouse import Warehouse


class ForeignKey(NamedTuple):
    """A reference to another table's id, optionally restricted to rows with a given container type."""

    source_table: str
    source_column: str
    target_table: str
    only_where: tuple[str, int] | None = None


FOREIGN_KEYS = (
    ForeignKey("stock", "product_id", "product"),
    ForeignKey("stock", "serial_id", "product_serial"),
    ForeignKey("stock", "lot_id", "product_lot"),
    ForeignKey(
        "stock",
        "container_id",
        "storage_bin",
        ("container_type", codes.BIN_CONTAINER_TYPE),
    ),
    ForeignKey(
        "stock",
        "container_id",
        "stock",
        ("container_type", codes.STOCK_ROW_CONTAINER_TYPE),
    ),
    ForeignKey("product_component", "product_id", "product"),
    ForeignKey("product_component", "component_product_id", "product"),
    ForeignKey("rfid_tag", "product_lot_id", "product_lot"),
    ForeignKey(
        "rfid_tag",
        "last_known_container_id",
        "storage_bin",
        ("last_known_container_type", codes.BIN_CONTAINER_TYPE),
    ),
    ForeignKey(
        "rfid_tag",
        "last_known_container_id",
        "stock",
        ("last_known_container_type", codes.STOCK_ROW_CONTAINER_TYPE),
    ),
    ForeignKey("stock_transfer", "to_kit_product_id", "product"),
    ForeignKey("stock_transfer", "to_kit_serial_id", "product_serial"),
)


def count_dangling_references(warehouse: Warehouse) -> DataFrame:
    """Count null and dangling references for each foreign key in ``FOREIGN_KEYS``."""
    return reduce(
        DataFrame.union,
        [_check_foreign_key(warehouse, foreign_key) for foreign_key in FOREIGN_KEYS],
    )


def _check_foreign_key(warehouse: Warehouse, foreign_key: ForeignKey) -> DataFrame:
    source_rows = warehouse.table(foreign_key.source_table)
    if foreign_key.only_where:
        column, code = foreign_key.only_where
        source_rows = source_rows.filter(F.col(column) == code)
    reference_counts = source_rows.groupBy(
        F.col(foreign_key.source_column).alias("id")
    ).count()
    target_ids = warehouse.table(foreign_key.target_table).selectExpr(
        "id", "true AS found"
    )
    is_dangling = F.isnotnull("id") & F.isnull("found")
    return reference_counts.join(target_ids, "id", "left").agg(
        F.lit(foreign_key.source_table).alias("source_table"),
        F.lit(foreign_key.source_column).alias("source_column"),
        F.lit(foreign_key.target_table).alias("target_table"),
        F.zeroifnull(F.sum("count")).alias("checked_rows"),
        F.zeroifnull(F.sum(F.when(F.isnull("id"), F.col("count")))).alias("null_rows"),
        F.zeroifnull(F.sum(F.when(is_dangling, F.col("count")))).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_ids"),
    )


def find_unreported_pairs(
    warehouse: Warehouse, watchlist: DataFrame, config: Config
) -> DataFrame:
    """Return the watchlist pairs that get no status, each with the first applicable reason."""
    kit_counts = (
        with_identity(warehouse.stock, warehouse, Scope(numbers=watchlist))
        .groupBy(PAIR_KEY)
        .agg(
            F.count_if(is_kit()).alias("kits"),
            F.count_if(is_kit() & at_site(config.site)).alias("kits_here"),
        )
    )
    pairs = (
        watchlist.select(PAIR_KEY)
        .dropna()
        .distinct()
        .join(kit_counts, PAIR_KEY, "left")
    )
    reason = (
        F.when(~F.col("known"), "UNKNOWN_NUMBER")
        .when(F.isnull("kits"), "NOT_STOCKED")
        .when(is_excluded(KIT_NUMBER_COLUMN, config), "EXCLUDED_PREFIX")
        .when(F.col("kits") == 0, "NOT_A_KIT")
        .when(F.col("kits_here") == 0, "ELSEWHERE")
    )
    catalogue = warehouse.product.withColumnRenamed("product_number", KIT_NUMBER_COLUMN)
    return (
        with_match_flag(pairs, catalogue, KIT_NUMBER_COLUMN, "known")
        .select(*PAIR_KEY, reason.alias("reason"))
        .dropna()
    )


def find_unwatched_kits_in_scope(
    warehouse: Warehouse, watchlist: DataFrame, config: Config
) -> DataFrame:
    """Return kits that get a status only because their number and serial match different watchlist rows."""
    kits = warehouse.stock.filter(is_kit() & at_site(config.site))
    in_scope = with_identity(kits, warehouse, Scope.of(watchlist)).filter(
        ~is_excluded(KIT_NUMBER_COLUMN, config)
    )
    return anti_join(in_scope, watchlist, PAIR_KEY).selectExpr(
        "id AS kit_stock_id", *PAIR_KEY
    )


def find_duplicate_identities(warehouse: Warehouse) -> DataFrame:
    """Return the (kit number, serial) pairs shared by multiple kit rows, with all their stock ids."""
    kits = with_identity(warehouse.stock.filter(is_kit()), warehouse, Scope())
    duplicates = (
        kits.groupBy(PAIR_KEY)
        .agg(
            F.count("*").alias("bookings"),
            F.count_distinct("product_id").alias("product_ids"),
            F.count_distinct("serial_id").alias("serial_ids"),
            F.count_distinct("location_id").alias("locations"),
        )
        .filter(F.col("bookings") > 1)
    )
    distinct_count_columns = ["product_ids", "serial_ids", "locations"]
    return (
        skew_join(kits, duplicates, PAIR_KEY)
        .groupBy(*PAIR_KEY, *distinct_count_columns)
        .agg(F.sort_array(F.collect_list("id")).alias("stock_ids"))
        .select(*PAIR_KEY, "stock_ids", *distinct_count_columns)
    )


def audit_tag_counts(warehouse: Warehouse) -> DataFrame:
    """Return the (kit, lot) pairs whose booked quantity differs from the number of tags last seen there."""
    join_key = ["kit_stock_id", "lot_id"]
    booked = (
        get_contained_components(warehouse)
        .filter(F.isnotnull("lot_id"))
        .groupBy(join_key)
        .agg(F.sum("quantity_available").alias("booked_quantity"))
    )
    tag_counts = (
        warehouse.rfid_tag.filter(
            in_stock_row("last_known_container_type") & F.isnotnull("product_lot_id")
        )
        .groupBy(
            F.col("last_known_container_id").alias("kit_stock_id"),
            F.col("product_lot_id").alias("lot_id"),
        )
        .agg(F.count_distinct("tag_number").alias("tags_seen"))
    )
    quantity = F.col("booked_quantity")
    tags_seen = F.col("tags_seen")
    finding = (
        F.when(tags_seen == 0, "UNTAGGED")
        .when(quantity == 0, "UNBOOKED")
        .when(tags_seen < quantity, "TOO_FEW_TAGS")
        .otherwise("TOO_MANY_TAGS")
    )
    mismatches = (
        booked.join(tag_counts, join_key, "full")
        .fillna(0, ["booked_quantity", "tags_seen"])
        .filter(quantity != tags_seen)
    )
    kit_mismatches = skew_join(
        mismatches,
        get_all_kits(warehouse).select("kit_stock_id"),
        "kit_stock_id",
        "left_semi",
    )
    return kit_mismatches.withColumn("finding", finding)


def find_conflicting_tags(warehouse: Warehouse) -> DataFrame:
    """Return duplicate tag numbers and whether their rows conflict on lot or container."""
    finding = (
        F.when(F.col("lots") > 1, "SEVERAL_LOTS")
        .when(F.col("places") > 1, "SEVERAL_PLACES")
        .otherwise("REPEATED")
    )
    # Nearly all tag numbers are unique, so compute the more expensive distinct counts only for duplicates.
    tags = warehouse.rfid_tag
    duplicates = (
        tags.groupBy("tag_number")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
    return (
        skew_join(tags, duplicates, "tag_number")
        .groupBy("tag_number", "row_count")
        .agg(
            F.count_distinct(
                "last_known_container_type", "last_known_container_id"
            ).alias("places"),
            F.count_distinct("product_lot_id").alias("lots"),
        )
        .withColumn("finding", finding)
    )


def find_location_mismatches(warehouse: Warehouse) -> DataFrame:
    """Return stock rows whose location differs from that of their container (a bin or another stock row)."""

    def as_containers(table: DataFrame, container_type: int, kind: str) -> DataFrame:
        return table.select(
            F.lit(container_type).alias("container_type"),
            F.col("id").alias("container_id"),
            F.lit(kind).alias("container_kind"),
            F.col("location_id").alias("container_location_id"),
        )

    join_key = ["container_type", "container_id"]
    stock = warehouse.stock
    bin_stock = skew_join(
        stock.filter(in_bin()),
        as_containers(warehouse.storage_bin, codes.BIN_CONTAINER_TYPE, "BIN"),
        join_key,
    )
    nested_stock = skew_join(
        stock.filter(in_stock_row()),
        as_containers(stock, codes.STOCK_ROW_CONTAINER_TYPE, "STOCK"),
        join_key,
    )
    return (
        bin_stock.unionByName(nested_stock)
        .filter(~F.col("location_id").eqNullSafe(F.col("container_location_id")))
        .selectExpr(
            "id AS stock_id",
            "container_kind",
            "container_id",
            "location_id",
            "container_location_id",
        )
    )


def find_misclassified_kits(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """Return put-away kits whose snapshot health contradicts their completeness by booked quantity.

    ``FALSELY_VALID`` kits have a shortage, usually masked by a surplus. ``FALSELY_SHORT`` kits are complete,
    usually with a tag that was last seen elsewhere.
    """
    health = F.col("kit_health")
    state = F.col("state")
    finding = F.when(
        (health == rules.VALID) & state.isin("PARTIAL", "EMPTY"), "FALSELY_VALID"
    ).when(
        health.isin(rules.INVALID, rules.EMPTY, rules.REPLENISHMENT)
        & (state == "COMPLETE"),
        "FALSELY_SHORT",
    )
    snapshot = materialize(snapshot.select("kit_stock_id", *PAIR_KEY, health))
    snapshot_kits = get_site_kits(warehouse).join(snapshot, "kit_stock_id", "left_semi")
    return (
        snapshot.join(
            compute_subset_completeness(warehouse, snapshot_kits), "kit_stock_id"
        )
        .select(
            "kit_stock_id",
            *PAIR_KEY,
            health,
            state,
            "missing_pieces",
            "surplus_pieces",
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def find_stale_tracked_kits(tracked_kits: DataFrame, stock: DataFrame) -> DataFrame:
    """Return tracked kits whose stock row was ``DELETED``, or ``RELABELLED`` with another product or serial."""
    current_stock = stock.selectExpr(
        "id AS kit_stock_id", "struct(product_id, serial_id) AS now"
    )
    is_unchanged = F.expr(
        "now.product_id <=> kit_product_id AND now.serial_id <=> kit_serial_id"
    )
    return (
        tracked_kits.join(current_stock, "kit_stock_id", "left")
        .filter(F.isnull("now") | ~is_unchanged)
        .selectExpr(
            "kit_stock_id",
            *PAIR_KEY,
            "if(now IS NULL, 'DELETED', 'RELABELLED') AS finding",
            "now.product_id AS current_product_id",
            "now.serial_id AS current_serial_id",
        )
    )


def find_mistyped_numbers(warehouse: Warehouse, watchlist: DataFrame) -> DataFrame:
    """Return watchlist kit numbers that are missing from the catalogue, each with its best fuzzy match.

    Matching ignores case, whitespace and punctuation. Normalized numbers match if they are equal (0 ``typos``)
    or differ by one insertion, deletion, substitution or adjacent transposition. ``look_alikes`` counts the matches
    at the minimum edit distance. Among those, ``suggestion`` is the lowest that is a prefix of the entered number,
    or else the lowest overall. Both ``suggestion`` and ``typos`` are null if nothing matches.

    Two strings one edit apart become equal after deleting at most one character from each (symmetric delete), so
    candidates are found with an equi-join on those deletion variants.
    """
    catalogue = (
        warehouse.product.selectExpr(f"product_number AS {KIT_NUMBER_COLUMN}")
        .dropna()
        .distinct()
    )
    watched_numbers = watchlist.groupBy(KIT_NUMBER_COLUMN).agg(
        F.count_distinct(KIT_SERIAL_COLUMN).alias("watched_serials")
    )
    unknown_numbers = materialize(
        watched_numbers.join(catalogue, KIT_NUMBER_COLUMN, "left_anti")
    )

    entered = F.col("typed")
    candidate = F.col("meant")
    is_transposition = (F.abs(entered["at"] - candidate["at"]) == 1) & (
        entered["dropped"] == candidate["dropped"]
    )
    edit_distance = F.least(
        F.levenshtein(entered["spelling"], candidate["spelling"]),
        F.when(is_transposition, 1),
    )
    tiebreaker = F.struct(
        ~entered[KIT_NUMBER_COLUMN].startswith(candidate[KIT_NUMBER_COLUMN]),
        candidate[KIT_NUMBER_COLUMN],
    )
    best_matches = (
        skew_join(
            _generate_deletion_variants(unknown_numbers, "typed"),
            _generate_deletion_variants(catalogue, "meant"),
            "variant",
        )
        .filter(edit_distance <= 1)
        .groupBy(
            entered[KIT_NUMBER_COLUMN].alias(KIT_NUMBER_COLUMN),
            edit_distance.alias("typos"),
        )
        .agg(
            F.min_by(candidate[KIT_NUMBER_COLUMN], tiebreaker).alias("suggestion"),
            F.count_distinct(candidate[KIT_NUMBER_COLUMN]).alias("count"),
        )
        .groupBy(KIT_NUMBER_COLUMN)
        .agg(F.min(F.struct("typos", "suggestion", "count")).alias("best"))
    )
    return unknown_numbers.join(best_matches, KIT_NUMBER_COLUMN, "left").selectExpr(
        KIT_NUMBER_COLUMN,
        "watched_serials",
        "best.suggestion",
        "coalesce(best.count, 0) AS look_alikes",
        "best.typos",
    )


def _generate_deletion_variants(numbers: DataFrame, struct_name: str) -> DataFrame:
    """Explode each number into hashes of its normalized form and of every single-character deletion from it."""
    spelling = F.col("spelling")
    position = F.col("at")
    normalized = numbers.withColumn(
        "spelling", F.upper(F.regexp_replace(KIT_NUMBER_COLUMN, r"[^\p{L}\p{N}]", ""))
    )
    return normalized.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.length(spelling) + 1))
    ).select(
        F.xxhash64(F.overlay(spelling, F.lit(""), position, 1)).alias("variant"),
        F.struct(
            KIT_NUMBER_COLUMN,
            spelling,
            position,
            F.substring(spelling, position, 1).alias("dropped"),
        ).alias(struct_name),
    )
