"""Validate rows before loading them into an output table, and record a reason for each rejected row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitwright.functions.rules import status_sort_order
from kitwright.schemas import STATUS_SNAPSHOT, OutputSpec

NULL_REQUIRED = "NULL_REQUIRED"
TOO_LONG = "TOO_LONG"
WRONG_TYPE = "WRONG_TYPE"
DUPLICATE_KEY = "DUPLICATE_KEY"
ALREADY_STORED = "ALREADY_STORED"

RULE_VIOLATION_REASONS = (NULL_REQUIRED, TOO_LONG, WRONG_TYPE)
KEY_CONFLICT_REASONS = (DUPLICATE_KEY, ALREADY_STORED)


def _any(conditions: list[Column]) -> Column:
    return F.array_contains(F.array(F.lit(False), *conditions), True)


def is_within_max_length(column: str, spec: OutputSpec) -> Column:
    """Check that the text length, in code points, does not exceed the output's limit."""
    return F.length(column) <= spec.max_text_length


def check_rules(df: DataFrame, spec: OutputSpec) -> DataFrame:
    """Select the output columns by name, cast them to the schema, and set ``reject_reason`` to the first failed rule."""
    selected_df = df.select([F.col(name).alias(name) for name in spec.schema.names])
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in spec.schema
        if selected_df.schema[field.name].dataType != field.dataType
    }
    reject_reason = (
        F.when(_any([F.isnull(name) for name in spec.required]), NULL_REQUIRED)
        .when(
            _any([~is_within_max_length(name, spec) for name in spec.text_columns]),
            TOO_LONG,
        )
        .when(
            _any(
                [
                    F.isnotnull(name) & value.isNull()
                    for name, value in cast_columns.items()
                ]
            ),
            WRONG_TYPE,
        )
    )
    return selected_df.withColumns({"reject_reason": reject_reason, **cast_columns})


def validate_rows(
    df: DataFrame,
    spec: OutputSpec,
    order_by: list[Column] | None = None,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return every input row with a ``reject_reason``, which is null for accepted rows.

    For each key, accept the first valid row ordered by ``order_by`` and then by all columns, unless the key
    is already in ``existing_df``. Invalid rows never displace valid ones, and null keys are never duplicates.
    """
    reject_reason = F.col("reject_reason")
    sort_order = [
        reject_reason.asc_nulls_first(),
        *(order_by or []),
        *map(F.asc_nulls_last, spec.schema.names),
    ]
    # The key is a stock id with only a few candidate rows each. Salt null keys to avoid a skewed partition.
    salt = F.when(F.isnull(spec.key), F.xxhash64(*spec.schema.names))
    is_duplicate = (
        F.row_number().over(Window.partitionBy(spec.key, salt).orderBy(*sort_order)) > 1
    )
    reasons = [
        reject_reason,
        F.when(F.isnotnull(spec.key) & is_duplicate, DUPLICATE_KEY),
    ]

    checked_df = check_rules(df, spec)
    if existing_df is not None:
        existing_keys = existing_df.select(
            spec.key, F.lit(ALREADY_STORED).alias("taken")
        )
        checked_df = checked_df.join(existing_keys, spec.key, "left")
        reasons.insert(1, F.col("taken"))
    return checked_df.select(
        *spec.schema.names, F.coalesce(*reasons).alias("reject_reason")
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.isnull("reject_reason")).drop("reject_reason")


def validate_status(status: DataFrame) -> DataFrame:
    """Validate status rows for the snapshot, accepting the highest-priority action per kit."""
    return validate_rows(status, STATUS_SNAPSHOT, status_sort_order())


def get_snapshot_rows(status: DataFrame) -> DataFrame:
    """Return one valid status row per kit for the snapshot."""
    return get_accepted_rows(validate_status(status))
