"""The status job: reconcile kits against their bills of materials (BOMs), then derive health and recommended actions.

Totals are defined over *reconciled lines*: one row per kit BOM line, matching tag and shelf pack of the
component. For a component used by nearly every kit, this fans out to kits x packs rows. Only the two
drill-down reports build those rows; totals and status are computed from pre-aggregated counts, with
one row per kit and BOM line.

A kit's bookings, tags and BOM lines are each shuffled once to the kit's shard, then joined and aggregated there. The
drill-downs carry each BOM line's tags and packs as bounded arrays (bundles) and explode them last.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright.config import Config
from kitwright.distributed.bundles import (
    collect_bundle,
    is_oversized_bundle,
    explode_bundles,
)
from kitwright.distributed.joins import semi_join, skew_join, prefilter_by_ids
from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    materialize_counted,
    materialize_with_metrics,
    map_concurrently,
)
from kitwright.distributed.shards import SHARD_COLUMN, Shards, compute_task_count
from kitwright.functions import labels
from kitwright.functions.predicates import is_excluded, is_kit
from kitwright.functions.rules import classify_health, recommend_action
from kitwright.operators import inventory
from kitwright.operators.inventory import IDENTITY_KEY, ShardedHolders
from kitwright.operators.watchlist import (
    KIT_NUMBER_COLUMN,
    PAIR_KEY,
    KIT_SERIAL_COLUMN,
    Scope,
    filter_allowed,
    with_identity,
)
from kitwright.schemas import STATUS_SNAPSHOT
from kitwright.warehouse import Warehouse

UNITS_PER_SHARD = 25_000
CONTENTS_PER_BUNDLE = 128
# A component's packs are replicated for every kit that needs it, so keep this limit small.
PACKS_PER_BUNDLE = 4
# The available pack sizes up to this limit can be encoded as a bitmask in a single long.
_MAX_BITMASK_PACK_SIZE = 62

_KIT_KEY = [SHARD_COLUMN, *IDENTITY_KEY]
_KIT_PRODUCT_KEY = ["kit_product_id", KIT_NUMBER_COLUMN]
_BOM_GROUP_KEY = ["kit_product_id", "resolved"]
_CONTENTS_KEY = [*_KIT_KEY, "component_edi_number"]
_SHELF_KEY = ["location_id", "component_product_id"]
_PACK_COLUMNS = ["component_qty_on_shelf", "component_bin"]


class _MaterializedExtracts(NamedTuple):
    """Column-pruned BOM and shelf pack extracts for the kits in scope, materialized concurrently."""

    bills: DataFrame
    packs: DataFrame


class Reconciliation:
    """Reconciles a site's in-scope kits against their BOMs, contents, shelf stock and transfers.

    BOMs are joined on kit number, so all products sharing a number contribute their lines. Contents
    are joined on EDI number, so revisions of a component are interchangeable.
    """

    def __init__(self, warehouse: Warehouse, scope: Scope, config: Config) -> None:
        self._warehouse = warehouse
        self._config = config
        self._scope = scope

    def expected_contents(self) -> DataFrame:
        """Return one row per kit and BOM line."""
        warehouse, config = self._warehouse, self._config
        scoped_stock = with_identity(warehouse.stock, warehouse, self._scope)
        kits = inventory.to_units(scoped_stock, warehouse, config, "hold_note")
        bom_lines = inventory.get_bom_lines(
            warehouse, inventory.get_included_kit_products(warehouse, config)
        )
        return skew_join(kits.filter("is_site_kit"), bom_lines, KIT_NUMBER_COLUMN)

    def health(self) -> DataFrame:
        """Return each kit's totals and ``kit_health``, per product id and ``resolved`` value."""
        return self._health_from(self._store()).drop(SHARD_COLUMN, "small_sizes")

    def status(self) -> DataFrame:
        """Return each kit's health and the distinct actions recommended for its reconciled lines.

        An action depends on a pack only by whether it is absent, exactly matches the missing quantity, or
        has another size. It is therefore enough to evaluate the smallest, largest and exact-match packs.
        """
        extracts = self._store()
        pack_sizes = F.array(
            F.when(F.col("has_unshelved"), 0),
            "smallest_pack",
            "largest_pack",
            "exact_pack",
        )

        def get_action(pack_size: Column) -> Column:
            return recommend_action(
                F.col("kit_health"),
                F.col("pieces_missing"),
                pack_size,
                F.col("hold_reason"),
            )

        columns = ["location_id", *STATUS_SNAPSHOT.schema.names]
        # Repartition by stock id so this deduplication and the snapshot's per-kit ranking share one shuffle.
        return (
            _with_exact_pack(self._health_from(extracts), extracts)
            .withColumn(
                "actions",
                F.array_distinct(F.transform(F.array_compact(pack_sizes), get_action)),
            )
            .withColumn("potential_action_on_kit", F.explode("actions"))
            .withColumn("kit_bin", labels.display_bin(F.col("kit_bin")))
            .select([name for name in columns if name != "kit_barcode"])
            .repartition(STATUS_SNAPSHOT.key)
            .distinct()
            .withColumn(
                "kit_barcode",
                labels.format_kit_barcode(
                    F.col("kit_product_id"), F.col(KIT_SERIAL_COLUMN)
                ),
            )
            .select(columns)
        )

    def lines(self) -> DataFrame:
        """Return the reconciled lines, each with its kit's totals and health."""
        return self._spell_out(self._kits, self._store(), self._contents)

    def component_detail(self) -> DataFrame:
        """Return the reconciled lines with display names and each lot's tags aggregated into a sorted list."""
        hold_notes = (
            self._warehouse.stock.filter(is_kit())
            .selectExpr("id AS kit_stock_id", "hold_note")
            .dropna()
        )
        names_agg = F.collect_list(
            F.struct("component_product_number", "component_description")
        ).alias("names")
        lines = self._spell_out(
            self._kits.join(hold_notes, "kit_stock_id", "left"),
            self._store(names_agg),
            self._lots,
        )
        lines_with_names = lines.select("*", F.inline("names")).drop("names")
        return lines_with_names.withColumns(
            {
                "kit_name": labels.format_kit_name(
                    F.col(KIT_NUMBER_COLUMN), F.col(KIT_SERIAL_COLUMN)
                ),
                "total_pieces_in_kit": F.col("line_count") - F.col("pieces_missing"),
                "hold_reason_description": labels.hold_name(F.col("hold_reason")),
            }
        )

    @cached_property
    def _in_scope(self) -> tuple[DataFrame, dict[str, int]]:
        """The materialized union of the units and the products that supply their BOMs, plus unit counts.

        Units are stock rows matching the number and serial of an in-scope kit, enriched with bins and transfer counts.
        """
        warehouse, config = self._warehouse, self._config
        with_transfers = inventory.with_transfer_counts(
            with_identity(warehouse.stock, warehouse, self._scope), warehouse, config
        )
        bookings = inventory.get_site_kit_bookings(with_transfers, config)
        units = inventory.to_units(
            bookings, warehouse, config, "number_of_transfers_in", "first_booking"
        )
        products = filter_allowed(
            inventory.get_stocked_products(warehouse),
            self._scope.numbers,
            KIT_NUMBER_COLUMN,
        ).select(_KIT_PRODUCT_KEY)
        return materialize_with_metrics(
            units.unionByName(products, allowMissingColumns=True),
            count=F.count(KIT_SERIAL_COLUMN),
            rebooked=F.count_if(F.col("first_booking") != F.col("kit_stock_id")),
        )

    @cached_property
    def _products(self) -> DataFrame:
        return (
            self._in_scope[0]
            .filter(
                F.isnull(KIT_SERIAL_COLUMN)
                & ~is_excluded(KIT_NUMBER_COLUMN, self._config)
            )
            .select(_KIT_PRODUCT_KEY)
        )

    @cached_property
    def _holders(self) -> ShardedHolders:
        scoped_df, counts = self._in_scope
        shards = Shards(
            compute_task_count(scoped_df.sparkSession, counts["count"], UNITS_PER_SHARD)
        )
        return ShardedHolders(
            scoped_df.filter(F.isnotnull(KIT_SERIAL_COLUMN)).drop("kit_product_id"),
            **counts,
            shards=shards,
        )

    @cached_property
    def _kits(self) -> DataFrame:
        return self._holders.units.filter("is_site_kit")

    def _store(self, *detail_aggs: Column) -> _MaterializedExtracts:
        """Materialize the extracts. ``detail_aggs`` aggregate the descriptive columns of each BOM line."""
        warehouse = self._warehouse
        products = self._products

        def extract_bom_lines() -> DataFrame:
            columns = [
                KIT_NUMBER_COLUMN,
                *_BOM_GROUP_KEY,
                "component_product_id",
                "component_edi_number",
                "required_quantity",
            ]
            lines = inventory.get_bom_lines(warehouse, products)
            return (
                lines.groupBy(columns).agg(*detail_aggs)
                if detail_aggs
                else lines.select(columns).distinct()
            )

        def extract_packs() -> DataFrame:
            kit_components = warehouse.product_component.withColumnRenamed(
                "product_id", "kit_product_id"
            )
            shelf_packs = inventory.get_shelf_rows(
                warehouse, self._config.site
            ).selectExpr(
                "location_id",
                "product_id AS component_product_id",
                "quantity_available AS component_qty_on_shelf",
                "component_bin",
            )
            if self._scope.numbers is not None:
                required_components = skew_join(
                    kit_components, products, "kit_product_id", "left_semi"
                )
                shelf_packs = semi_join(
                    shelf_packs, required_components, "component_product_id"
                )
            # Deduplicate packs with the same size and bin label.
            return shelf_packs.distinct()

        return _MaterializedExtracts(
            *map_concurrently(
                products.sparkSession,
                lambda extract: materialize(extract()),
                [extract_bom_lines, extract_packs],
            )
        )

    def _contents(self, holders: ShardedHolders) -> DataFrame:
        """Return distinct tagged contents, sharded by kit. ``tag_rows`` is the number of tag rows each row represents."""
        warehouse = self._warehouse
        kit_ids = holders.stored.select("kit_stock_id")
        filtered_warehouse = warehouse.with_tables(
            stock=prefilter_by_ids(
                warehouse.stock, "container_id", kit_ids, holders.count
            ),
            rfid_tag=prefilter_by_ids(
                warehouse.rfid_tag, "last_known_container_id", kit_ids, holders.count
            ),
        )
        columns = [
            *_CONTENTS_KEY,
            "component_lot_number",
            "tag_number",
            "quantity AS component_qty_in_kit",
        ]
        tagged_contents = inventory.get_tagged_contents(
            filtered_warehouse, self._config, holders
        ).selectExpr(columns)
        return tagged_contents.distinct().withColumn("tag_rows", F.lit(1))

    def _lots(self, holders: ShardedHolders) -> DataFrame:
        """Aggregate the tags in ``_contents`` into one row per kit, component, lot and quantity."""
        return (
            self._contents(holders)
            .fillna(0, "component_qty_in_kit")
            .groupBy(*_CONTENTS_KEY, "component_lot_number", "component_qty_in_kit")
            .agg(
                F.sort_array(F.collect_list("tag_number")).alias("tags"),
                F.count("*").alias("tag_rows"),
            )
            .withColumn("tags", F.when(F.size("tags") > 0, F.array_join("tags", ",")))
        )

    def _health_from(self, stored: _MaterializedExtracts) -> DataFrame:
        return self._with_health(
            self._kits,
            self._totals(stored, _aggregate_contents(self._contents(self._holders))),
        )

    def _with_health(self, kits: DataFrame, totals: DataFrame) -> DataFrame:
        health = classify_health(
            missing=F.col("pieces_missing"),
            lines=F.col("line_count"),
            transfers=F.col("number_of_transfers_in"),
            in_assembly=F.col("kit_bin") == self._config.assembly_bin,
        )
        return (
            self._holders.shards.gather(kits)
            .join(totals, _KIT_KEY)
            .withColumn("kit_health", health)
        )

    def _totals(
        self, stored: _MaterializedExtracts, content_totals: DataFrame
    ) -> DataFrame:
        """Compute ``line_count``, ``pieces_missing`` and the pack size range per kit identity and BOM group."""
        shelf_summary = stored.packs.groupBy(_SHELF_KEY).agg(
            F.count("*").alias("packs"),
            F.min("component_qty_on_shelf").alias("smallest_pack"),
            F.max("component_qty_on_shelf").alias("largest_pack"),
            F.bit_or(_pack_size_bit("component_qty_on_shelf")).alias("small_sizes"),
        )
        line_counts = self._counted_lines(stored.bills, shelf_summary, content_totals)
        bom_group_totals = line_counts.groupBy(*_KIT_KEY, *_BOM_GROUP_KEY).agg(
            F.sum("lines").alias("lines"),
            F.sum("missing").alias("missing"),
            F.bool_or(F.isnull("packs")).alias("has_unshelved"),
            F.min("smallest_pack").alias("smallest_pack"),
            F.max("largest_pack").alias("largest_pack"),
            F.bit_or("small_sizes").alias("small_sizes"),
        )
        return _with_totals(bom_group_totals)

    def _counted_lines(
        self, bom_lines: DataFrame, shelf_summary: DataFrame, content_totals: DataFrame
    ) -> DataFrame:
        """Return each kit identity's sharded BOM lines with their counts of reconciled ``lines`` and ``missing`` pieces."""
        booking_counts = self._kits.groupBy(_KIT_KEY).agg(
            F.count("*").alias("bookings")
        )
        # Look up shelf stock once per site and BOM line rather than once per kit.
        site_kit_key = ["location_id", KIT_NUMBER_COLUMN]
        site_bom_lines = skew_join(
            self._kits.select(site_kit_key).distinct(), bom_lines, KIT_NUMBER_COLUMN
        )
        expected_lines = skew_join(
            booking_counts,
            skew_join(site_bom_lines, shelf_summary, _SHELF_KEY, "left"),
            site_kit_key,
        )

        # Each BOM line represents tags x packs x bookings reconciled lines.
        tag_count = F.coalesce("tags", F.lit(1))
        multiplier = F.col("bookings") * F.coalesce("packs", F.lit(1))
        return (
            self._holders.shards.gather(expected_lines)
            .join(content_totals, _CONTENTS_KEY, "left")
            .withColumn("lines", multiplier * tag_count)
            .withColumn(
                "missing",
                multiplier
                * (tag_count * F.col("required_quantity") - F.zeroifnull("held")),
            )
            .drop("bookings", "tags", "held")
        )

    @lean_scratch()
    def _spell_out(
        self,
        kits: DataFrame,
        stored: _MaterializedExtracts,
        get_contents: Callable[[ShardedHolders], DataFrame],
    ) -> DataFrame:
        """Explode each kit's BOM lines into one row per matching content row and shelf pack."""
        bundled_contents = _bundle_contents(get_contents(self._holders))
        totals = _with_totals(
            self._counted_lines(
                stored.bills, _bundle_packs(stored.packs), bundled_contents
            )
        )
        expected_lines, oversized_count = materialize_counted(
            self._with_health(kits, totals).drop("is_site_kit", "packs"),
            is_oversized_bundle("found"),
        )
        overflow_contents = None
        if oversized_count:
            # Re-read contents only for kits where a component exceeds the bundle size limit.
            oversized_lines = expected_lines.filter(is_oversized_bundle("found"))
            units, unit_count = materialize_counted(
                semi_join(self._holders.stored, oversized_lines, PAIR_KEY)
            )
            overflow_contents = materialize(
                get_contents(
                    replace(self._holders, stored=units, count=unit_count)
                ).drop("tag_rows")
            )
        content_lines = explode_bundles(
            expected_lines, "found", _CONTENTS_KEY, overflow_contents
        )
        lines = explode_bundles(
            content_lines.drop(SHARD_COLUMN), "shelved", _SHELF_KEY, stored.packs
        )
        return lines.fillna(0, ["component_qty_in_kit", "component_qty_on_shelf"])


def _aggregate_contents(contents: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the tag count (``tags``), tagged quantity (``held``) and ``extra_aggs`` per kit and component."""
    held_quantity = F.sum(F.col("tag_rows") * F.col("component_qty_in_kit"))
    return contents.groupBy(_CONTENTS_KEY).agg(
        F.sum("tag_rows").alias("tags"), held_quantity.alias("held"), *extra_aggs
    )


def _bundle_contents(contents: DataFrame) -> DataFrame:
    """Apply ``_aggregate_contents`` and also collect the content rows into the ``found`` bundle."""
    value_columns = [
        name for name in contents.columns if name not in (*_CONTENTS_KEY, "tag_rows")
    ]
    with_group_size = contents.withColumn(
        "size", F.count("*").over(Window.partitionBy(_CONTENTS_KEY))
    )
    return _aggregate_contents(
        with_group_size,
        collect_bundle(value_columns, "size", CONTENTS_PER_BUNDLE).alias("found"),
    )


def _bundle_packs(packs: DataFrame) -> DataFrame:
    """Count the ``packs`` per site and component, and collect them into the ``shelved`` bundle."""
    with_pack_count = skew_join(
        packs, packs.groupBy(_SHELF_KEY).agg(F.count("*").alias("packs")), _SHELF_KEY
    )
    return with_pack_count.groupBy(*_SHELF_KEY, "packs").agg(
        collect_bundle(_PACK_COLUMNS, "packs", PACKS_PER_BUNDLE).alias("shelved")
    )


def _with_totals(line_counts: DataFrame) -> DataFrame:
    """Sum ``lines`` and ``missing`` into each kit identity's ``line_count`` and ``pieces_missing``."""
    # Each window partition is bounded by one kit number's BOM lines, regardless of the number of bookings.
    return line_counts.withColumns(
        {
            "pieces_missing": F.sum("missing").over(Window.partitionBy(_KIT_KEY)),
            "line_count": F.sum("lines").over(
                Window.partitionBy(*_KIT_KEY, "resolved")
            ),
        }
    ).drop("lines", "missing")


def _pack_size_bit(pieces: str) -> Column:
    """Return the single-bit mask for a pack size, or null if the size is outside the bitmask range."""
    size = F.when(F.col(pieces).between(1, _MAX_BITMASK_PACK_SIZE), F.col(pieces))
    return F.call_function("shiftleft", F.lit(1).cast("long"), size.cast("int"))


def _with_exact_pack(health: DataFrame, stored: _MaterializedExtracts) -> DataFrame:
    """Add ``exact_pack``: the missing quantity, if a component in the BOM group has a pack of exactly that size.

    Small sizes are checked against the row's bitmask. Only larger quantities strictly between the smallest and largest
    pack need a join to the shelf packs. These lookups are deduplicated by site, BOM group and missing quantity.
    """
    missing = F.col("pieces_missing")
    lookup_key = ["location_id", *_BOM_GROUP_KEY, "pieces_missing"]
    needs_lookup = (
        (missing > _MAX_BITMASK_PACK_SIZE)
        & (F.col("smallest_pack") < missing)
        & (missing < F.col("largest_pack"))
    )
    bitmask_match = F.when(
        F.col("small_sizes").bitwiseAND(_pack_size_bit("pieces_missing")) != 0, missing
    )
    health, lookup_count = materialize_counted(
        health.withColumn("exact_pack", bitmask_match).drop(
            SHARD_COLUMN, "small_sizes"
        ),
        needs_lookup,
    )
    if not lookup_count:
        return health
    pending_df = health.filter(needs_lookup).drop("exact_pack")
    components = stored.bills.select(*_BOM_GROUP_KEY, "component_product_id")
    candidates = skew_join(
        pending_df.select(lookup_key).distinct(), components, _BOM_GROUP_KEY
    )
    pack_sizes = stored.packs.withColumnRenamed(
        "component_qty_on_shelf", "pieces_missing"
    )
    matched_keys = (
        semi_join(candidates, pack_sizes, [*_SHELF_KEY, "pieces_missing"])
        .select(lookup_key)
        .distinct()
    )
    enriched_df = skew_join(
        pending_df, matched_keys.withColumn("exact_pack", missing), lookup_key, "left"
    )
    return health.filter(~needs_lookup.eqNullSafe(True)).unionByName(enriched_df)
