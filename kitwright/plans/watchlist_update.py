"""Merge manifests into the saved watchlist, retire finished kits from it, and export it for planners."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kitwright.distributed.joins import with_match_flag
from kitwright.distributed.scratch import (
    materialize,
    materialize_counted,
    scratch_scope,
    run_concurrently,
)
from kitwright.operators.manifests import announced_by, deciding_lines, refused_for
from kitwright.operators.registry import (
    select_pairs,
    build_registry_documents,
    parse_registry_pairs,
    parse_registry_rows,
    select_unreadable_documents,
)
from kitwright.operators.reports import get_finished_pairs
from kitwright.operators.watchlist import (
    KIT_NUMBER_COLUMN,
    PAIR_KEY,
    union_pairs,
    build_planner_sheet,
    deduplicate_watchlist,
    compute_watchlist_size,
)
from kitwright.schemas import BIGINT, INT, TEXT, schema_of
from kitwright.sources.folders import FolderTable, create_if_not_exists
from kitwright.sources.registry_folder import RegistryFolder
from kitwright.sources.sheets import SortedCsvTable

log = logging.getLogger(__name__)

REJECTED_FILES_SCHEMA = schema_of(file_name=TEXT, kind=TEXT, reason=TEXT, line_no=INT)
RETIRED_PAIRS_SCHEMA = schema_of(kit_product_number=TEXT, kit_serial_number=BIGINT)
PAIRS_PER_DOCUMENT = 100_000


class RejectedFilesError(ValueError):
    """Raised when a strict update encounters a rejected manifest or an unreadable registry document."""


@dataclass(frozen=True)
class UpdateStats:
    """The size of the merged watchlist, and the counts of rejected files."""

    kit_numbers: int
    pairs: int
    distinct_serials: int
    refused_manifests: int
    unreadable_documents: int


def get_rejected_files_table(registry: RegistryFolder) -> FolderTable:
    """Return the table of manifests and registry documents rejected by the latest update, with the reason for each."""
    return FolderTable(
        registry.spark, f"{registry.path}/refused_files", REJECTED_FILES_SCHEMA
    )


def get_retired_pairs_table(registry: RegistryFolder) -> FolderTable:
    """Return the archive table of pairs removed from the watchlist because their kits were finished."""
    return FolderTable(
        registry.spark,
        f"{registry.path}/retired_pairs",
        RETIRED_PAIRS_SCHEMA,
        sort_by=KIT_NUMBER_COLUMN,
    )


@scratch_scope()
def update_registry(
    registry: RegistryFolder,
    manifests: DataFrame,
    strict: bool = False,
    pairs_per_document: int = PAIRS_PER_DOCUMENT,
) -> UpdateStats:
    """Publish the union of the saved watchlist and the accepted manifests. The registry update is idempotent.

    Args:
        strict: Raise ``RejectedFilesError`` and leave the registry unchanged if any file is rejected.
        pairs_per_document: Approximate number of pairs per JSON file.
    """
    spark, documents = registry.spark, registry.read()
    registry_rows, manifest_lines = run_concurrently(
        spark,
        lambda: materialize(parse_registry_rows(documents)),
        lambda: materialize(deciding_lines(manifests)),
    )
    merged = union_pairs(select_pairs(registry_rows), announced_by(manifest_lines))
    rejected_manifests = refused_for(manifest_lines).withColumn(
        "kind", F.lit("manifest")
    )
    unreadable_documents = select_unreadable_documents(registry_rows).withColumn(
        "kind", F.lit("registry")
    )
    rejected_files = rejected_manifests.unionByName(
        unreadable_documents, allowMissingColumns=True
    )

    report = get_rejected_files_table(registry)
    observation = Observation()
    counts = [
        F.count_if(F.col("kind") == kind).alias(kind)
        for kind in ("manifest", "registry")
    ]
    observed_df = rejected_files.observe(observation, *counts)
    size, _ = run_concurrently(
        spark, compute_watchlist_size(merged).first, lambda: report.replace(observed_df)
    )
    rejected_count = observation.get["manifest"]
    unreadable_count = observation.get["registry"]
    stats = UpdateStats(*size, rejected_count, unreadable_count)
    if rejected_count or unreadable_count:
        message = f"refused manifests: {rejected_count}, unreadable documents: {unreadable_count}; see {report.path}"
        if strict:
            raise RejectedFilesError(message)
        log.warning("%s", message)

    registry.replace(
        build_registry_documents(
            merged, (stats.kit_numbers + stats.pairs) // pairs_per_document + 1
        )
    )

    log.info(
        "the watchlist now has %d kit numbers and %d kit-serial pairs",
        stats.kit_numbers,
        stats.pairs,
    )
    return stats


@scratch_scope()
def retire_finished(
    registry: RegistryFolder,
    snapshot: DataFrame,
    pairs_per_document: int = PAIRS_PER_DOCUMENT,
) -> None:
    """Move the pairs whose snapshot rows are all valid from the registry to its archive.

    The archive is written first, so a failure between the two writes leaves a pair in both places until a rerun.
    """
    registry_rows, unreadable_count = materialize_counted(
        parse_registry_rows(registry.read()), F.isnotnull("fault")
    )
    report = FolderTable(
        registry.spark,
        f"{registry.path}/unreadable_at_retirement",
        select_unreadable_documents(registry_rows).schema,
    )
    if unreadable_count:
        report.replace(select_unreadable_documents(registry_rows))
        log.warning("unreadable documents: %d; see %s", unreadable_count, report.path)

    flagged_pairs = with_match_flag(
        deduplicate_watchlist(select_pairs(registry_rows)),
        get_finished_pairs(snapshot),
        PAIR_KEY,
        "finished",
    )
    watchlist, remaining_count = materialize_counted(flagged_pairs, ~F.col("finished"))
    archive = get_retired_pairs_table(registry)
    create_if_not_exists(archive)
    newly_retired, retired_count = materialize_counted(
        watchlist.filter("finished").join(archive.read(), PAIR_KEY, "left_anti")
    )
    if retired_count:
        archive.append(newly_retired)
    registry.replace(
        build_registry_documents(
            watchlist.filter(~F.col("finished")),
            remaining_count // pairs_per_document + 1,
        )
    )
    log.info("retired %d kit-serial pairs", retired_count)


def export_registry(registry: RegistryFolder, sheet: SortedCsvTable) -> DataFrame:
    """Export the saved watchlist as a two-column CSV sheet, and return the exported rows."""
    rows = build_planner_sheet(parse_registry_pairs(registry.read()))
    sheet.replace(rows)
    return sheet.read(rows.schema)
