"""Sample a corpus so that its tokens match target shares by source, language and topic simultaneously.

Documents with the same values in all target columns form a cell. Iterative proportional fitting (raking) assigns each
cell a weight: it scales the cells of each source to that source's target, then does the same for each language, and
keeps cycling through the axes until convergence. Each document is then sampled with its cell's weight as probability.

Probabilities are capped at 1, so a cell with a larger weight is selected in full and other cells cover the shortfall.
A cell's weight is the product of one factor per axis value, and only those factors are updated. They are stored in log
space because conflicting targets make them diverge.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitwright.distributed.joins import skew_join
from kitwright.distributed.scratch import (
    lean_scratch,
    materialize,
    materialize_with_metrics,
    release,
)
from kitwright.llm.frames import alias_columns, pack_columns, record, unpack_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TargetShares:
    """Relative target weights keyed by column value (a string or None). Unlisted values get a weight of 0."""

    weights: Mapping[str | None, float]

    def weight(self, value: Column, tokens: Column) -> Column:
        if any(not weight >= 0 for weight in self.weights.values()):
            raise ValueError("target weights must not be negative")
        weights_by_name = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        names = F.lit(list(weights_by_name)).cast("array<string>")
        weights = F.lit(list(weights_by_name.values())).cast("array<double>")
        mapped_weight = F.zeroifnull(
            F.try_element_at(F.map_from_arrays(names, weights), value)
        )
        return F.when(value.isNull(), float(self.weights.get(None, 0))).otherwise(
            mapped_weight
        )


@dataclass(frozen=True)
class TemperedShares:
    """Weights each value by its token count raised to a power: 1 keeps the corpus distribution, 0 makes it uniform."""

    exponent: float

    def weight(self, value: Column, tokens: Column) -> Column:
        return F.pow(tokens, self.exponent)


@dataclass(frozen=True)
class RakingConfig:
    """Convergence and execution settings for raking.

    Attributes:
        tolerance: Maximum relative error for a target to count as met.
        max_sweeps: Maximum number of passes over the axes. Raking stops early if all targets are met or a pass makes
            no progress.
        max_local_cells: Maximum number of cells to rake on the driver. Larger inputs use distributed joins, with the
            same result.
    """

    tolerance: float = 1e-6
    max_sweeps: int = 500
    max_local_cells: int = 200_000


def calibrate(
    docs: DataFrame,
    targets: Mapping[str, TargetShares | TemperedShares],
    tokens: Column | str,
    budget_share: float,
    id: str = "doc_id",
    text: str = "text",
    seed: int = 0,
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Add each document's sampling ``probability`` and a ``selected`` flag.

    Null is treated as a regular value in target columns. A value with too few tokens for its share is selected in
    full, and the column's other values cover the shortfall. Null or negative token counts are treated as 0, and a cell
    with no tokens has probability 0. Sampling hashes the seed, id and text, so it is deterministic across retries and
    duplicate rows; ids may be null or duplicated. Empty input produces empty output, and existing columns with the
    same names as the output columns are overwritten.

    Targets can conflict, for example when a language occurs in only one source. For each target column, rows therefore
    also get their value's target and achieved share of the budget, as ``<column>_goal`` and ``<column>_reached``; both
    are null in a cell with no tokens. If any of those targets is missed, ``on_target`` is false and a warning is logged.

    Args:
        targets: Maps each column to the target shares of selected tokens for its values.
        tokens: The document's token count.
        budget_share: The fraction of all tokens to select, in (0, 1].
    """
    if not targets or not 0 < budget_share <= 1:
        raise ValueError(
            "give at least one target, and a budget_share above 0 and at most 1"
        )
    # Null array elements compare as equal, so the array is a single null-safe grouping and join key.
    cell = F.array(*[F.col(name).cast("string") for name in targets])
    token_counts = docs.select(
        *alias_columns(cell=cell, tokens=F.greatest(tokens, F.lit(0)).cast("long"))
    )
    with lean_scratch():
        cells = (
            token_counts.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        raked = _rake_cells(cells, targets, budget_share, raking)

    uniform_draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), id, text), 11) / 2.0**53
    joined = skew_join(
        pack_columns(docs, cell=cell, draw=uniform_draw), raked, "cell", "left"
    )
    probability = F.zeroifnull("probability")
    margins = [F.col(f"margin_{axis}") for axis in range(len(targets))]
    shares = {
        f"{name}_{kind}": margin[kind]
        for name, margin in zip(targets, margins)
        for kind in ("goal", "reached")
    }
    on_target = F.least(F.lit(True), *[margin["is_met"] for margin in margins])
    sample_columns = {
        "probability": probability,
        "selected": F.col("draw") < probability,
    }
    return unpack_columns(joined, {**sample_columns, **shares, "on_target": on_target})


def _rake_cells(
    cells: DataFrame,
    targets: Mapping[str, TargetShares | TemperedShares],
    budget_share: float,
    raking: RakingConfig,
) -> DataFrame:
    """Compute and materialize the ``probability`` of each ``cell``, with a ``margin_<axis>`` struct per axis."""
    cells, totals = materialize_with_metrics(
        cells, cells=F.count("*"), tokens=F.sum("tokens")
    )
    axes = range(len(targets))
    budget = budget_share * (totals["tokens"] or 1)
    token_targets = _goals(cells, list(targets.values()), budget)
    raker = (
        _InMemoryRaker
        if totals["cells"] <= raking.max_local_cells
        else _DistributedRaker
    )(cells, token_targets, axes, budget_share)
    previous_error = math.inf
    for _ in range(raking.max_sweeps):
        error = sum(raker.scale(axis) for axis in axes)
        if error <= raking.tolerance / 2 or math.isclose(
            error, previous_error, rel_tol=raking.tolerance / 1000
        ):
            break
        previous_error = error

    # Round so that results do not depend on floating-point summation order.
    weighted = raked = raker.probabilities().withColumn(
        "probability", F.round("probability", 12)
    )
    capped_target = F.least("goal", "tokens")
    expected_tokens = F.col("reached")
    shares = {
        "goal": F.round(capped_target / budget, 12),
        "reached": F.round(expected_tokens / budget, 12),
    }
    for axis in axes:
        margin = record(**shares, is_met=_relative_error() <= raking.tolerance).alias(
            f"margin_{axis}"
        )
        raked = _join_axis_values(
            raked,
            _reached(weighted, _get_axis_targets(token_targets, axis), axis).select(
                "key", margin
            ),
            axis,
        )
    off_target_counts = {
        name: F.count_if(~F.col(f"margin_{axis}.is_met"))
        for axis, name in enumerate(targets)
    }
    raked, off_target_counts = materialize_with_metrics(
        raked.drop("tokens"), **off_target_counts
    )
    if any(off_target_counts.values()):
        log.warning(
            "raking misses goals for %s; see on_target",
            ", ".join(filter(off_target_counts.get, targets)),
        )
    release(cells)
    return raked


def _goals(
    cells: DataFrame, targets: Sequence[TargetShares | TemperedShares], budget: float
) -> DataFrame:
    """Compute the target token count (``goal``) for each ``value`` of each ``axis``, an index into ``targets``.

    Each axis's weights are scaled up until they fill the budget, with no value contributing more than its ``tokens``.
    """
    axis, value, weight, tokens = map(F.col, ["axis", "value", "weight", "tokens"])
    values = cells.select(F.posexplode("cell").alias("axis", "value"), tokens)
    weights = F.array(*[target.weight(value, tokens) for target in targets])
    margins = (
        values.groupBy(axis, value)
        .agg(F.sum(tokens).alias("tokens"))
        .withColumn("weight", weights[axis])
    )
    margins, scales = materialize(margins), [0.0] * len(targets)
    while True:
        target_tokens = weight * F.lit(scales)[axis]
        remaining_budget = budget - F.zeroifnull(
            F.sum(F.when(target_tokens >= tokens, tokens))
        )
        required_scales = dict(
            margins.groupBy(axis)
            .agg(
                F.try_divide(
                    remaining_budget, F.sum(F.when(target_tokens < tokens, weight))
                )
            )
            .collect()
        )
        new_scales = [
            max(scale, required_scales.get(i) or 0.0) for i, scale in enumerate(scales)
        ]
        if all(map(math.isclose, new_scales, scales)):
            return margins.select(axis, value, tokens, target_tokens.alias("goal"))
        scales = new_scales


def _get_axis_targets(token_targets: DataFrame, axis: int) -> DataFrame:
    """Return the targets for one axis, wrapping each value in an array to form a null-safe join ``key``."""
    return token_targets.filter(F.col("axis") == axis).select(
        F.array("value").alias("key"), "tokens", "goal"
    )


def _join_axis_values(cells: DataFrame, axis_values: DataFrame, axis: int) -> DataFrame:
    return skew_join(
        cells.withColumn("key", F.slice("cell", axis + 1, 1)), axis_values, "key"
    ).drop("key")


def _reached(weighted: DataFrame, axis_targets: DataFrame, axis: int) -> DataFrame:
    """Add ``reached``, each value's expected token count under the current cell probabilities."""
    expected = F.sum(F.col("tokens") * F.col("probability")).alias("reached")
    return (
        weighted.groupBy(F.slice("cell", axis + 1, 1).alias("key"))
        .agg(expected)
        .join(axis_targets, "key")
    )


def _relative_error() -> Column:
    """Return the relative error against a value's target, with the target capped at its available tokens."""
    capped_target = F.least("goal", "tokens")
    expected_tokens = F.col("reached")
    return F.zeroifnull(
        F.try_divide(
            F.abs(expected_tokens - capped_target),
            F.greatest(expected_tokens, capped_target),
        )
    )


class _InMemoryRaker:
    """Driver-side NumPy equivalent of ``_DistributedRaker``, used when the cell count is known to be small."""

    def __init__(
        self, cells: DataFrame, token_targets: DataFrame, axes: range, start: float
    ) -> None:
        self._spark = cells.sparkSession
        self._cells = cells.toArrow()
        table = token_targets.toArrow()
        self._goals = [table.filter(pc.equal(table["axis"], axis)) for axis in axes]
        self._values = [
            pc.index_in(
                pc.list_element(self._cells["cell"], axis),
                axis_targets["value"].combine_chunks(),
            ).to_numpy()
            for axis, axis_targets in zip(axes, self._goals)
        ]
        self._log_weights = np.full(len(self._cells), math.log(start))

    def scale(self, axis: int) -> float:
        value_indices, target_tokens, tokens = self._values[axis], *[
            self._goals[axis][name].to_numpy() for name in ("goal", "tokens")
        ]
        expected_tokens = np.bincount(
            value_indices,
            self._cells["tokens"].to_numpy() * self._probabilities(),
            len(target_tokens),
        )
        capped_target = np.minimum(target_tokens, tokens)
        with np.errstate(divide="ignore", invalid="ignore"):
            self._log_weights += np.where(
                expected_tokens > 0, np.log(target_tokens / expected_tokens), 0
            )[value_indices]
            return np.nansum(
                abs(expected_tokens - capped_target)
                / np.maximum(expected_tokens, capped_target)
            )

    def probabilities(self) -> DataFrame:
        raked = self._cells.append_column(
            "probability", pa.array(self._probabilities())
        )
        return self._spark.createDataFrame(
            raked, "cell array<string>, tokens long, probability double"
        )

    def _probabilities(self) -> np.ndarray:
        return np.exp(np.minimum(self._log_weights, 0))


class _DistributedRaker:
    """Join-based raking for any number of cells. Cells are read-only; a step materializes only one axis's factors."""

    def __init__(
        self, cells: DataFrame, token_targets: DataFrame, axes: range, start: float
    ) -> None:
        self._cells, self._start = cells, math.log(start)
        self._factors = [
            materialize(
                _get_axis_targets(token_targets, axis).withColumn(
                    "log_factor", F.lit(0.0)
                )
            )
            for axis in axes
        ]

    def scale(self, axis: int) -> float:
        """Scale each value of the axis to its target and return the sum of relative errors before scaling."""
        previous_factors = self._factors[axis]
        ratio = F.try_divide("goal", "reached")
        log_ratio = F.when(ratio == 0, -math.inf).otherwise(F.zeroifnull(F.log(ratio)))
        scaled = _reached(self.probabilities(), previous_factors.drop("reached"), axis)
        scaled = scaled.withColumn("log_factor", F.col("log_factor") + log_ratio)
        self._factors[axis], metrics = materialize_with_metrics(
            scaled, missed=F.sum(_relative_error())
        )
        release(previous_factors)
        return metrics["missed"] or 0.0

    def probabilities(self) -> DataFrame:
        """Return the cells with their ``tokens`` and current ``probability``."""
        weighted = self._cells.withColumn("log_weight", F.lit(self._start))
        for axis, factors in enumerate(self._factors):
            joined = _join_axis_values(
                weighted, factors.select("key", "log_factor"), axis
            )
            weighted = joined.selectExpr(
                "cell", "tokens", "log_weight + log_factor AS log_weight"
            )
        return weighted.selectExpr(
            "cell", "tokens", "exp(least(log_weight, 0)) AS probability"
        )
