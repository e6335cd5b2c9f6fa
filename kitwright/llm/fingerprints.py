"""Document fingerprints for paragraph-level change detection, using invertible Bloom lookup tables (IBLTs).

A text is represented as the set of its paragraphs' 64-bit digests. Each digest is inserted into three cells, and
each cell stores a count, the XOR of its digests and the XOR of their checksums. Subtracting two tables cancels the
paragraphs common to both versions, regardless of document length. The difference is decoded by peeling: a pure cell
yields its single digest, which is then removed from its other cells, until the table is empty or no pure cell remains.

If decoding fails, the digests are partitioned into four tables by their next two bits, quadrupling the capacity.
Only failed partitions are split further, so n paragraphs take at most O(n log n) steps.

Everything is a column expression that runs in the JVM, row by row and without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.llm.frames import let, record, with_struct_fields

_WAYS, _SLOT_BITS = 3, 3
NUM_CELLS = _WAYS << _SLOT_BITS

_GROWTH_BITS = 2
_DIFF_FIELDS = ("removed", "added", "likeness", "cells")
_CELL_SCHEMA = "struct<count: int, digest: long, check: long>"
_PARTITION_SCHEMA = "struct<old: array<long>, new: array<long>>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct digests of the text's paragraphs (non-empty lines). Null is treated as empty."""
    paragraphs = F.array_remove(F.split(F.ifnull(text, F.lit("")), "\n"), "")
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column) -> Column:
    """Return the text's IBLT encoded as a string of ``NUM_CELLS`` cells, regardless of text length.

    The result depends only on the set of paragraphs, so equal texts have equal fingerprints, as do null and empty ones.
    """

    def encode_cell(cell: Column) -> Column:
        fields = [F.hex(cell[name]) for name in ("count", "digest", "check")]
        return F.when(cell["count"] > 0, F.concat_ws(":", *fields)).otherwise("")

    return F.lower(
        F.array_join(
            F.transform(_build_sketch(paragraph_digests(text)), encode_cell), ","
        )
    )


def subtract_fingerprints(old: Column, new: Column) -> Column:
    """Return a struct of the sorted ``removed`` and ``added`` digests, using only the two fingerprints.

    Returns null if either input is null or decoding fails, which is rare for one changed paragraph and common for
    more than eight. ``diff_texts`` handles such failures by retrying with larger tables.
    """

    def parse_cell(cell: Column) -> Column:
        count, digest, checksum = [
            F.conv(F.split_part(cell, F.lit(":"), F.lit(i)), 16, -10) for i in (1, 2, 3)
        ]
        return F.when(cell == "", _empty_cell()).otherwise(
            F.struct(count, digest, checksum).cast(_CELL_SCHEMA)
        )

    peeled = _peel(
        _subtract_tables(
            *[F.transform(F.split(encoded, ","), parse_cell) for encoded in (old, new)]
        )
    )
    return let(
        peeled, lambda peeled: F.when(peeled["is_empty"], _build_diff(peeled["found"]))
    )


def diff_texts(old: Column, new: Column) -> Column:
    """Diff two texts using their IBLTs, retrying with larger tables until all differences are recovered.

    Returns:
        A struct of the sorted ``removed`` and ``added`` digests; ``likeness``, the Jaccard similarity of the
        paragraph sets (1 if both are empty); and ``cells``, the total size of the successfully decoded tables.
    """

    def decode_pending(state: Column, bit_offset: Column) -> Column:
        def decode_partition(partition: Column) -> Column:
            return record(
                part=partition,
                peeled=_peel(
                    _subtract_tables(
                        _build_sketch(partition["old"]), _build_sketch(partition["new"])
                    )
                ),
            )

        def update_state(attempts: Column) -> Column:
            decoded = F.filter(attempts, lambda x: x["peeled"]["is_empty"])
            failed = F.filter(attempts, lambda x: ~x["peeled"]["is_empty"])
            return record(
                open=F.flatten(
                    F.transform(
                        failed, lambda x: _split_partition(x["part"], bit_offset)
                    )
                ),
                found=F.concat(
                    state["found"],
                    F.flatten(F.transform(decoded, lambda x: x["peeled"]["found"])),
                ),
                cells=state["cells"] + NUM_CELLS * F.size(decoded),
            )

        return F.when(F.size(state["open"]) == 0, state).otherwise(
            let(F.transform(state["open"], decode_partition), update_state)
        )

    def diff_digests(digests: Column) -> Column:
        def build_result(state: Column) -> Column:
            num_added = F.size(F.filter(state["found"], lambda cell: cell["count"] < 0))
            union_size = F.size(digests["old"]) + num_added
            similarity = F.ifnull(
                F.try_divide(union_size - F.size(state["found"]), union_size),
                F.lit(1.0),
            )
            return _build_diff(
                state["found"], likeness=similarity, cells=state["cells"]
            )

        initial = record(open=F.array(digests), found=F.array(), cells=F.lit(0))
        initial = initial.cast(
            f"struct<open: array<{_PARTITION_SCHEMA}>, found: array<{_CELL_SCHEMA}>, cells: long>"
        )
        # Once all 64 bits are used, each table holds at most one digest, so the last attempt cannot fail.
        return F.aggregate(
            F.lit(list(range(0, 64 + _GROWTH_BITS, _GROWTH_BITS))),
            initial,
            decode_pending,
            build_result,
        )

    return let(
        record(old=paragraph_digests(old), new=paragraph_digests(new)), diff_digests
    )


def compare_versions(df: DataFrame, old: str, new: str) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and the fields of ``diff_texts`` for two text columns.

    Null text is treated as empty. Rows are processed independently, so duplicate rows get identical results and
    empty input gives empty output.
    """
    text_cols = {"old_fingerprint": F.col(old), "new_fingerprint": F.col(new)}

    def with_fingerprints(diff: Column) -> Column:
        fingerprints = {name: fingerprint(text) for name, text in text_cols.items()}
        return record(**fingerprints, **{name: diff[name] for name in _DIFF_FIELDS})

    return with_struct_fields(
        df,
        let(diff_texts(*text_cols.values()), with_fingerprints),
        [*text_cols, *_DIFF_FIELDS],
    )


def _empty_cell() -> Column:
    return F.struct(F.lit(0), F.lit(0), F.lit(0)).cast(_CELL_SCHEMA)


def _combine_cells(cell: Column, other: Column, sign: int) -> Column:
    return record(
        count=cell["count"] + sign * other["count"],
        digest=cell["digest"].bitwiseXOR(other["digest"]),
        check=cell["check"].bitwiseXOR(other["check"]),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest), 24)


def _table(entries: Column) -> Column:
    """Aggregate single-digest cells into an IBLT. Each subtable is indexed by a different bit range of the checksum."""
    num_slots = 1 << _SLOT_BITS
    shifts = [subtable * _SLOT_BITS for subtable in range(_WAYS)]
    slot_specs = [
        f"struct({num_slots - 1 << shift}L AS mask, {slot << shift}L AS slot)"
        for shift in shifts
        for slot in range(num_slots)
    ]

    def build_cell(entries: Column, spec: Column) -> Column:
        slot_entries = F.filter(
            entries,
            lambda entry: entry["check"].bitwiseAND(spec["mask"]) == spec["slot"],
        )
        return F.aggregate(
            slot_entries,
            _empty_cell(),
            lambda acc, entry: _combine_cells(acc, entry, 1),
        )

    return let(
        entries,
        lambda x: F.transform(
            F.expr(f"array({', '.join(slot_specs)})"), lambda spec: build_cell(x, spec)
        ),
    )


def _build_sketch(digests: Column) -> Column:
    return _table(
        F.transform(
            digests,
            lambda digest: record(
                count=F.lit(1), digest=digest, check=_checksum(digest)
            ),
        )
    )


def _subtract_tables(table: Column, other: Column) -> Column:
    return F.zip_with(
        table, other, lambda cell, other_cell: _combine_cells(cell, other_cell, -1)
    )


def _peel(table: Column) -> Column:
    """Decode an IBLT difference into ``found`` (the recovered pure cells) and ``is_empty`` (true if fully decoded)."""

    def is_pure(cell: Column) -> Column:
        return (F.abs(cell["count"]) == 1) & (
            cell["check"] == _checksum(cell["digest"])
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_cells(pure_cells: Column) -> Column:
            residual = F.when(
                F.size(pure_cells) > 0,
                _subtract_tables(state["table"], _table(pure_cells)),
            ).otherwise(state["table"])
            return record(
                table=residual,
                found=F.concat(state["found"], pure_cells),
                moves=F.size(pure_cells) > 0,
            )

        pure_cells = F.array_distinct(F.filter(state["table"], is_pure))
        return F.when(state["moves"], let(pure_cells, remove_cells)).otherwise(state)

    def build_result(state: Column) -> Column:
        def is_zero(cell: Column) -> Column:
            return cell["count"].bitwiseOR(cell["digest"]).bitwiseOR(cell["check"]) == 0

        return record(found=state["found"], is_empty=F.forall(state["table"], is_zero))

    initial = record(table=table, found=F.array(), moves=F.lit(True))
    initial = initial.cast(
        f"struct<table: array<{_CELL_SCHEMA}>, found: array<{_CELL_SCHEMA}>, moves: boolean>"
    )
    # Every iteration that makes progress permanently empties a cell, so NUM_CELLS iterations are enough.
    return F.aggregate(
        F.array_repeat(F.lit(0), NUM_CELLS), initial, peel_once, build_result
    )


def _split_partition(partition: Column, bit_offset: Column) -> Column:
    def filter_bucket(digests: Column, bucket_id: Column) -> Column:
        mask = (1 << _GROWTH_BITS) - 1
        return F.filter(
            digests,
            lambda x: F.call_function("shiftright", x, bit_offset).bitwiseAND(mask)
            == bucket_id,
        )

    bucket_ids = F.lit(list(range(1 << _GROWTH_BITS)))
    return F.transform(
        bucket_ids,
        lambda i: record(
            old=filter_bucket(partition["old"], i),
            new=filter_bucket(partition["new"], i),
        ),
    )


def _build_diff(pure_cells: Column, **extra_fields: Column) -> Column:
    def select_digests(count: int) -> Column:
        return F.sort_array(
            F.filter(pure_cells, lambda cell: cell["count"] == count)["digest"]
        )

    return record(removed=select_digests(1), added=select_digests(-1), **extra_fields)
