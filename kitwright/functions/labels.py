"""Human-readable formatting for bin labels, kit names, barcodes, hold names and serial lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kitwright import codes

NO_BIN = "--"
OTHER_BIN = "OTHER_BIN"


def _text(*parts: Column) -> Column:
    """Concatenate the parts as strings, treating nulls as empty strings."""
    return F.concat_ws("", *[part.cast("string") for part in parts])


def bin_label() -> Column:
    """Format a storage bin row as ``zone-position-shelf``."""
    dash = F.lit("-")
    return _text(F.col("zone"), dash, F.col("position"), dash, F.col("shelf"))


def display_bin(label: Column) -> Column:
    """Return the bin label shown in the snapshot, using ``OTHER_BIN`` for a kit that is not in a bin."""
    return F.when(label == NO_BIN, OTHER_BIN).otherwise(label)


def format_kit_name(kit_number: Column, serial: Column) -> Column:
    """Format a kit name as ``number (serial)``."""
    return _text(kit_number, F.lit(" ("), serial, F.lit(")"))


def format_kit_barcode(product_id: Column, serial: Column) -> Column:
    """Format the barcode printed on a kit as ``Z-productid-serial``."""
    return _text(F.lit("Z-"), product_id, F.lit("-"), serial)


def hold_name(code: Column) -> Column:
    """Look up the name of a hold code, returning null if it has none."""
    names_by_code = F.create_map(
        *[F.lit(item) for entry in codes.HOLD_NAMES.items() for item in entry]
    )
    return F.try_element_at(names_by_code, code)


def collect_sorted_set(values: Column | str) -> Column:
    """Aggregate the distinct non-null values into an ascending array, so serial 9 sorts before 10."""
    return F.sort_array(F.collect_set(values))


def format_serials(serials: Column) -> Column:
    """Format an array of serials as ``1, 2, 3``. An empty array yields an empty string."""
    return F.array_join(serials.cast("array<string>"), ", ")
