"""Removal of boilerplate lines that occur on many different sites.

A line repeated a million times on one site may be real content, while a line found on thousands of sites is a notice,
a menu or a licence. Line frequency is therefore measured in distinct sites. The count is first estimated with one
HyperLogLog sketch per line, merged before and after the shuffle, so even a line on every page costs only a few
kilobytes. Exact counts are computed only for lines whose estimate is within the error margin of the threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import lean_scratch, materialize, release
from kitwright.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    let,
    alias_columns,
    pack_columns,
    hint_shuffle_join,
    unpack_columns,
)

# A sketch with 2**n registers has a relative standard error of about 1.04 / sqrt(2**n). Estimates more than this
# many standard errors from the threshold skip the exact count.
_STANDARD_ERRORS = 7


@dataclass(frozen=True)
class ReprintCriteria:
    """Criteria for distinguishing a reprint of a syndicated article from original content surrounded by boilerplate.

    Attributes:
        share: A document is a reprint if frequent lines make up more than this fraction of its bytes, excluding blank
            lines. An exact copy contains only frequent lines, so it is a reprint regardless of length.
    """

    share: float = 0.5


def remove_boilerplate(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    min_sites: int = 10,
    sketch_bits: int = 12,
    reprints: ReprintCriteria | None = None,
) -> DataFrame:
    """Remove every line that occurs on at least ``min_sites`` distinct sites from the text column.

    Text is split on line feeds, and lines are compared after trimming ASCII whitespace. Blank lines are always kept,
    and retained lines keep their content and order. Null text stays null; text with every line removed becomes empty.
    Null sites and duplicate rows do not increase site counts, but their text is still cleaned.
    IDs may be null or duplicated, text is never truncated, and empty input yields empty output.

    By default, this removes widely syndicated articles from the corpus entirely. With ``reprints``, their exact and
    near duplicates are excluded from site counts, so they lose only lines that are still frequent without them, and
    near-duplicate removal can then keep one copy. Reprints also keep frequent lines that occur mostly in reprints,
    since other pages are only quoting them.

    Adds ``n_lines`` and ``n_lines_removed``, overwriting columns with those names. Both are 0 for null or empty text.
    """
    with lean_scratch():
        lines = materialize(_explode_and_hash_lines(docs, id, text, site))
        frequent_lines = materialize(
            find_frequent_lines(lines, min_sites, sketch_bits).select("line")
        )
        boilerplate = skew_join(lines, frequent_lines, "line", "left_semi")
        if reprints:
            candidates = materialize(boilerplate)
            release(lines, frequent_lines)
            lines = materialize(_with_reprint_flag(candidates, reprints))
            frequent_lines = materialize(
                _find_frequent_lines_excluding_reprints(lines, min_sites, sketch_bits)
            )
            release(candidates)
            boilerplate = skew_join(lines, frequent_lines, "line").filter(
                "NOT (is_reprint AND is_quoted)"
            )
        removals = materialize(
            boilerplate.groupBy(DOCUMENT_KEY).agg(
                F.collect_set("position").alias("removed")
            )
        )
    release(lines, frequent_lines)

    body, removed = F.col("body"), F.col("removed")
    packed_docs = pack_columns(docs, body=F.col(text), **document_key(id, text))
    return unpack_columns(
        skew_join(packed_docs, hint_shuffle_join(removals), DOCUMENT_KEY, "left"),
        {
            text: F.when(removed.isNull(), body).otherwise(
                _remove_lines_at(F.split(body, "\n"), removed)
            ),
            "n_lines": F.when(body != "", F.size(F.split(body, "\n")))
            .otherwise(0)
            .cast("long"),
            "n_lines_removed": F.zeroifnull(F.array_size(removed)).cast("long"),
        },
    )


def find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Given rows of ``line`` and ``site``, find the lines that occur on at least ``min_sites`` distinct non-null sites.

    Returns:
        Columns ``line``, ``sites`` and ``is_exact``, which is true for an exact count and false for an estimate.
    """
    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2))
    site_count = F.col("sites")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "sites"
    )
    approx_counts = materialize(
        lines.groupBy("line").agg(estimate).filter(site_count >= min_sites - margin)
    )
    is_confident = site_count > min_sites + margin
    exact_counts = (
        skew_join(
            lines,
            approx_counts.filter(~is_confident).select("line"),
            "line",
            "left_semi",
        )
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    confident_estimates = approx_counts.filter(is_confident).withColumn(
        "is_exact", F.lit(False)
    )
    return confident_estimates.unionByName(
        exact_counts.withColumn("is_exact", F.lit(True))
    )


def _with_reprint_flag(candidates: DataFrame, reprints: ReprintCriteria) -> DataFrame:
    """Add a document-level ``is_reprint`` flag to each occurrence of a frequent line."""
    is_reprint = F.sum("line_bytes") > reprints.share * F.min("text_bytes")
    doc_flags = (
        candidates.drop("site", "line")
        .distinct()
        .groupBy(DOCUMENT_KEY)
        .agg(is_reprint.alias("is_reprint"))
    )
    return skew_join(
        candidates.drop("line_bytes", "text_bytes"),
        hint_shuffle_join(doc_flags),
        DOCUMENT_KEY,
    )


def _find_frequent_lines_excluding_reprints(
    flagged_lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Find lines that are frequent outside reprints, setting ``is_quoted`` if most occurrences are in reprints."""
    frequent_lines = find_frequent_lines(
        flagged_lines.filter("NOT is_reprint"), min_sites, sketch_bits
    ).select("line")
    is_quoted = (2 * F.count_if("is_reprint") > F.count("*")).alias("is_quoted")
    return flagged_lines.groupBy("line").agg(is_quoted).join(frequent_lines, "line")


def _explode_and_hash_lines(
    docs: DataFrame, id: str, text: str, site: str
) -> DataFrame:
    """Return one row per non-blank line with a 128-bit hash, since 64-bit hashes would collide at 10**11 lines."""
    keyed = docs.select(
        *alias_columns(
            site=F.col(site).cast("string"), body=F.col(text), **document_key(id, text)
        )
    )
    trimmed = keyed.withColumn(
        "lines",
        F.transform(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(" \t\r\f\v"))),
    )
    with_size = trimmed.withColumn(
        "text_bytes",
        F.aggregate("lines", F.lit(0), lambda acc, x: acc + F.octet_length(x)),
    )
    lines = with_size.select(
        "*", F.posexplode_outer("lines").alias("position", "line")
    ).filter(F.col("line") != "")
    # HLL sketches ignore empty strings, so hash the site to make sure they are counted.
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    line_columns = alias_columns(
        line_bytes=F.octet_length("line"), site=site_hash, line=F.unhex(F.md5("line"))
    )
    return lines.select(*DOCUMENT_KEY, "position", "text_bytes", *line_columns)


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(lines, join_remaining_lines)
