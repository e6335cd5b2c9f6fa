"""Parse and build the registry, the set of JSON documents that persists the watchlist.

A document looks like ``{"data": {"KB-1": [7, 9]}, "kits": ["KB-1"], "serials": [7, 9]}``. ``data`` is the
source of truth; the two lists repeat its keys and values for human readers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.functions.labels import collect_sorted_set

INVALID_JSON = "INVALID_JSON"
INVALID_DATA = "INVALID_DATA"

# Strict JSON, with the parser's limits on nesting depth, number length and string length lifted.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# The parser has a non-configurable key limit of 50,000 characters. Placeholders are used from well below that.
_LONG_KEY_CHARS = 10_000
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = (
    rf'(?="(?:[^"\\]|\\.){{{_LONG_KEY_CHARS}}}+){_JSON_STRING_PATTERN}\s*+:'
)
# Scans string by string, matching a segment without long keys, a long key, or the remainder after an unclosed quote.
_SEGMENT_PATTERN = rf'(?s)(?:[^"]++|(?!{_LONG_KEY_PATTERN}){_JSON_STRING_PATTERN})++|{_JSON_STRING_PATTERN}|".*+'
_SERIAL_BUCKET_BITS = 10


def _with_long_key_placeholders(documents: DataFrame) -> DataFrame:
    """Replace each long key in ``body`` with a placeholder: the body's ``digest`` plus an index into ``long_keys``.

    Only valid strings are replaced, and placeholders are valid strings too, so JSON validity is unchanged.
    """

    def decode_long_key(segment: Column) -> Column:
        is_long_key = (F.octet_length(segment) > _LONG_KEY_CHARS) & segment.rlike(
            rf"(?s)\A{_JSON_STRING_PATTERN}\z"
        )
        as_array = F.concat(F.lit("["), segment, F.lit("]"))
        return F.when(
            is_long_key,
            F.get(F.from_json(as_array, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), 0),
        )

    def replace_long_key(segment: Column, index: Column) -> Column:
        placeholder = F.concat(F.lit('"'), "digest", index.cast("string"), F.lit('"'))
        return F.when(F.col("long_keys")[index].isNull(), segment).otherwise(
            placeholder
        )

    return (
        documents.withColumns(
            {
                "digest": F.md5("body"),
                "pieces": F.regexp_extract_all("body", F.lit(_SEGMENT_PATTERN), 0),
            }
        )
        .withColumn("long_keys", F.transform("pieces", decode_long_key))
        .withColumn("body", F.array_join(F.transform("pieces", replace_long_key), ""))
    )


def _restore_long_key(key: Column) -> Column:
    """Resolve a placeholder to its long key, leaving other keys as is. No real key can start with its body's digest."""
    index = F.replace(key, F.col("digest")).try_cast("int")
    return F.when(key.startswith(F.col("digest")), F.col("long_keys")[index]).otherwise(
        key
    )


def _parse_body(body: Column) -> Column:
    """Parse the body twice into a struct: ``sealed`` for syntax validation and ``marked`` for type checks.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the body is parsed as
    the first of two array elements. The second is a sentinel that the body cannot forge: its own digest.

    When reading a value as a string, the parser returns the same text for ``[1]`` and ``"[1]"``. The second parse
    inserts a space after every quote, which preserves validity and makes only JSON strings start with a space.
    """
    digest = F.col("digest")
    with_sentinel = F.from_json(
        F.concat(
            F.lit('{"items": ['), body, F.lit(', {"seal": "'), digest, F.lit('"}]}')
        ),
        "items ARRAY<STRUCT<data: STRING, kits: STRING, seal: STRING>>, error STRING",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    marked_body = F.replace(body, F.lit('"'), F.lit('" '))
    marked = F.from_json(
        marked_body,
        "` data` STRING, ` kits` STRING, ` serials` STRING",
        _STRICT_JSON_OPTIONS,
    )
    renamed = marked.cast("STRUCT<data: STRING, kits: STRING, serials: STRING>")
    return F.struct(
        digest, "long_keys", with_sentinel.alias("sealed"), renamed.alias("marked")
    )


def _to_integer_array(marked_json: Column) -> Column:
    """Parse a marked JSON value as an array of 64-bit integers, returning null if it is anything else."""
    return F.when(
        marked_json.rlike(r"\A\[[-0-9,\s]*+\]\z"),
        F.from_json(marked_json, "ARRAY<BIGINT>", _STRICT_JSON_OPTIONS),
    )


def _to_string_array(raw_json: Column, marked_json: Column) -> Column:
    """Parse a JSON value as an array of strings, returning null if it is anything else."""
    items = F.from_json(marked_json, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
    is_string_array = marked_json.startswith("[") & F.forall(
        items, lambda item: item.startswith(" ")
    )
    return F.when(
        is_string_array, F.from_json(raw_json, "ARRAY<STRING>", _STRICT_JSON_OPTIONS)
    )


def _extract_entries(raw_json: Column, marked_json: Column) -> Column:
    """Return every occurrence of a kit number in the ``data`` object, sorted, with its position and serials."""

    def build_entry(pair: Column, position: Column) -> Column:
        kit_number = _restore_long_key(pair["key"])
        serials = _to_integer_array(pair["value"])
        return F.struct(
            kit_number.alias("kit_product_number"),
            position.alias("place"),
            serials.alias("serials"),
        )

    keys = F.map_keys(
        F.from_json(raw_json, "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
    ).alias("key")
    values = F.map_values(
        F.from_json(marked_json, "MAP<STRING, STRING>", _STRICT_JSON_OPTIONS)
    ).alias("value")
    return F.sort_array(F.transform(F.arrays_zip(keys, values), build_entry))


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document into a row of ``file_name``, ``fault``, ``entries``, ``kits`` and ``serials``.

    For a readable document, ``fault`` is null and ``entries`` holds the sorted kit numbers, each with the serials
    from its last occurrence. Otherwise ``entries`` is null. A missing or wrongly typed list is null. Keys and
    values may be of any length.
    """
    entries = F.col("entries")
    document = F.get("sealed.items", 0)
    sentinel = F.get("sealed.items", 1)
    is_json = (
        F.isnull("sealed.error")
        & document.isNotNull()
        & sentinel["seal"].eqNullSafe(F.col("digest"))
    )
    has_valid_data = F.col("data_is_object") & F.forall(entries["serials"], F.isnotnull)
    fault = (
        F.when(~F.col("is_json"), INVALID_JSON)
        .when(has_valid_data, None)
        .otherwise(INVALID_DATA)
    )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["kit_product_number"].eqNullSafe(
            F.get(entries, index + 1)["kit_product_number"]
        )

    # inline() prevents the optimizer from re-parsing the body for every reference to the result.
    # Each operator buffers the entire row, so drop the parsed strings as soon as they have been used.
    return (
        _with_long_key_placeholders(documents)
        .select("file_name", F.inline(F.array(_parse_body(F.col("body")))))
        .select(
            "file_name",
            is_json.alias("is_json"),
            F.col("marked.data").startswith("{").alias("data_is_object"),
            _extract_entries(document["data"], F.col("marked.data")).alias("entries"),
            _to_string_array(document["kits"], F.col("marked.kits")).alias("kits"),
            _to_integer_array(F.col("marked.serials")).alias("serials"),
        )
        .withColumn("entries", F.filter(entries, is_last_occurrence))
        .select(
            "file_name",
            fault.alias("fault"),
            F.when(fault.isNull(), entries).alias("entries"),
            "kits",
            "serials",
        )
    )


def parse_registry_rows(documents: DataFrame) -> DataFrame:
    """Parse and explode the entries, with ``file_name`` and ``fault``. A document without entries gets a null pair."""
    return (
        parse_documents(documents)
        .select("file_name", "fault", F.inline_outer("entries"))
        .select(
            "file_name",
            "fault",
            "kit_product_number",
            F.explode_outer("serials").alias("kit_serial_number"),
        )
    )


def parse_registry_pairs(documents: DataFrame) -> DataFrame:
    """Return the (kit number, serial) pairs from readable documents, including duplicates.

    An empty array yields a null serial: the kit number is watched, but no specific pair is.
    """
    return select_pairs(parse_registry_rows(documents))


def select_pairs(registry_rows: DataFrame) -> DataFrame:
    """Select the (kit number, serial) pairs from the output of ``parse_registry_rows``."""
    return registry_rows.filter(F.isnotnull("kit_product_number")).select(
        "kit_product_number", "kit_serial_number"
    )


def find_unreadable_documents(documents: DataFrame) -> DataFrame:
    """Return one row per unreadable document, with the ``reason``."""
    return select_unreadable_documents(parse_documents(documents))


def select_unreadable_documents(registry_rows: DataFrame) -> DataFrame:
    """Select the unreadable documents from the output of ``parse_registry_rows`` or ``parse_documents``."""
    return registry_rows.select(
        "file_name", F.explode(F.array_compact(F.array("fault"))).alias("reason")
    )


def audit_consistency(documents: DataFrame) -> DataFrame:
    """Check that each document is readable, its arrays are sorted and distinct, and both lists match its data."""
    is_readable = F.col("fault").isNull()
    serial_arrays = F.col("entries")["serials"]

    def sort_distinct(serials: Column) -> Column:
        return F.sort_array(F.array_distinct(serials))

    checks = {
        "arrays_tidy": F.forall(
            serial_arrays, lambda serials: serials == sort_distinct(serials)
        ),
        "kits_match": F.col("kits").eqNullSafe(F.col("entries")["kit_product_number"]),
        "serials_match": F.col("serials").eqNullSafe(
            sort_distinct(F.flatten(serial_arrays))
        ),
    }
    return parse_documents(documents).select(
        "file_name",
        is_readable.alias("readable"),
        *[F.when(is_readable, check).alias(name) for name, check in checks.items()],
    )


def build_registry_documents(watchlist: DataFrame, max_documents: int) -> DataFrame:
    """Hash-partition a watchlist into at most ``max_documents`` documents of ``data``, ``kits`` and ``serials``.

    Nearby serials of a kit are bucketed together, but a kit with very many serials is split across documents.
    """
    serial_bucket = F.shiftright("kit_serial_number", _SERIAL_BUCKET_BITS)
    document_id = F.pmod(
        F.xxhash64("kit_product_number", serial_bucket), F.lit(max_documents)
    )
    entries = F.col("entries")
    return (
        watchlist.groupBy(document_id.alias("document"), "kit_product_number")
        .agg(collect_sorted_set("kit_serial_number").alias("serials"))
        .groupBy("document")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("kit_product_number", "serials"))
            ).alias("entries")
        )
        .select(
            F.map_from_entries(entries).alias("data"),
            entries["kit_product_number"].alias("kits"),
            F.sort_array(F.array_distinct(F.flatten(entries["serials"]))).alias(
                "serials"
            ),
        )
    )
