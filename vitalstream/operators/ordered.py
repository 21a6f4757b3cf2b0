"""Window operations that stay parallel under key skew.

``Window.partitionBy("device_id")`` sorts all rows of a device in a single task, and one shared
token can carry a third of the traffic. `Ordered` detects skewed keys by sampling and
range-partitions their rows into slices of roughly equal size. Windows run within each slice.
Cross-slice aggregates are computed from one summary row per slice and joined back.

Slice boundaries use the full sort key, so slices stay small even if all rows of a key share a
timestamp. The sample only affects partitioning; results are exact and don't depend on it.
"""

import dataclasses
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from vitalstream.operators.barriers import add_optimizer_barrier
from vitalstream.storage.staging import stage

logger = logging.getLogger(__name__)

# Overrides the number of rows per slice, which is otherwise derived from the input size.
SLICE_ROWS_SETTING = "spark.vitalstream.sliceRows"
MIN_SLICE_ROWS = 2_000
MAX_SLICE_ROWS = 1_000_000

# Limits the size of the sample and of the broadcast slice boundaries and summaries.
MAX_SLICES = 50_000

# Target slices per task. Only keys with more than this many slices' worth of rows are sliced.
SLICES_PER_TASK = 8

# Every slice except a key's last contains this many sampled rows, so this is also its minimum size.
SAMPLES_PER_SLICE = 32

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or following rows that can be merged across slices."""

    value: Column
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    follows_order: bool = False
    if_none: int | None = None


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum that defaults to 0 when there are no values."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: coalesce(local + carry, local, carry),
        if_none=0,
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum that is null when there are no values."""
    return RunningAggregate(value, F.max, greatest)


def nearest_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate that returns the nearest non-null value, or null if there is none."""
    return RunningAggregate(
        value, lambda values: last(values, True), coalesce, follows_order=True
    )


@dataclass(frozen=True)
class Ordered:
    """A DataFrame wrapper for skew-aware window operations over rows ordered within each key.

    The key and order columns must be non-null, and the order must be unique within each key.
    """

    _rows: DataFrame
    _key: Sequence[str]
    _order: Sequence[str]
    _in_place: bool
    is_sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        in_place: bool = False,
    ) -> "Ordered":
        """Stage ``df``, which should contain only the required columns, and slice skewed keys.

        Set ``in_place`` to skip staging when ``df`` is read directly from immutable files.
        """
        df = df if in_place else stage(df)
        boundaries, max_boundaries = _compute_slice_boundaries(df, key_cols, order_cols)
        if not max_boundaries:
            return cls(df, key_cols, order_cols, in_place, is_sliced=False)
        logger.info(
            "The largest %s is cut into %d slices",
            "/".join(key_cols),
            max_boundaries + 1,
        )
        with_boundaries = df.join(broadcast(boundaries), list(key_cols), "left")
        return cls(
            _with_slice_id(with_boundaries, order_cols, max_boundaries),
            key_cols,
            order_cols,
            in_place,
            is_sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE_COLUMN)

    def split(self) -> tuple[DataFrame, "Ordered | None"]:
        """Return the rows of non-skewed keys and an `Ordered` for the sliced keys, if any."""
        if not self.is_sliced:
            return self._rows, None
        sliced = dataclasses.replace(
            self, _rows=self._rows.filter(col(_SLICE_COLUMN).isNotNull())
        )
        return (
            self._rows.filter(col(_SLICE_COLUMN).isNull()).drop(_SLICE_COLUMN),
            sliced,
        )

    def with_columns(self, **columns: Column) -> "Ordered":
        """Add columns for a later step to use."""
        return dataclasses.replace(self, _rows=self._rows.withColumns(columns))

    def before(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add aggregates over all preceding rows with the same key."""
        return self._running(aggregates, asc, max_by)

    def after(self, **aggregates: RunningAggregate) -> "Ordered":
        """Add aggregates over all following rows with the same key."""
        return self._running(aggregates, desc, min_by)

    def looking_back(
        self,
        lookback_rows: int,
        transform: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> "Ordered":
        """Add columns with ``transform(df, window)``, which may look back ``lookback_rows`` rows.

        Each slice is temporarily extended with the trailing rows of the previous slice.
        """
        if lookback_rows > SAMPLES_PER_SLICE:
            raise ValueError(f"Can look back at most {SAMPLES_PER_SLICE} rows")
        if not self.is_sliced:
            return dataclasses.replace(
                self, _rows=transform(self._rows, self._window(asc))
            )
        overlap = (
            self._rows.filter(col(_SLICE_COLUMN).isNotNull())
            .withColumn("_borrowed", row_number().over(self._window(desc)))
            .filter(col("_borrowed") <= lookback_rows)
            .withColumn(_SLICE_COLUMN, col(_SLICE_COLUMN) + 1)
        )
        extended = self._rows.unionByName(overlap, allowMissingColumns=True)
        result = (
            transform(extended, self._window(asc))
            .filter("_borrowed IS NULL")
            .drop("_borrowed")
        )
        return dataclasses.replace(self, _rows=result)

    @property
    def _parts(self) -> Sequence[str]:
        return [*self._key, _SLICE_COLUMN] if self.is_sliced else self._key

    def _window(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self._parts).orderBy(*map(direction, self._order))

    def _sorted(self, direction: Callable[[str], Column]) -> DataFrame:
        repartitioned = self._rows.repartition(*self._parts)
        return repartitioned.sortWithinPartitions(
            *self._parts, *map(direction, self._order)
        )

    def _running(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
        last_by: Callable[[Column, Column], Column],
    ) -> "Ordered":
        preceding_window = self._window(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        # Sort first so that values derived from stored columns aren't shuffled and sorted too.
        df = self._sorted(direction) if self._in_place else self._rows
        df = df.withColumns(
            {
                name: agg.fold(agg.value).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        results = {name: col(name) for name in aggregates}
        if self.is_sliced:
            carryover = self._carried_over(aggregates, direction, last_by)
            df = df.join(broadcast(carryover), [*self._key, _SLICE_COLUMN], "left")
            for name, agg in aggregates.items():
                results[name] = agg.join(results[name], col(f"_carried.{name}"))
        for name, agg in aggregates.items():
            results[name] = coalesce(results[name], lit(agg.if_none))
        return dataclasses.replace(self, _rows=df.withColumns(results).drop("_carried"))

    def _carried_over(
        self,
        aggregates: dict[str, RunningAggregate],
        direction: Callable[[str], Column],
        last_by: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Return one row per slice, aggregating the slices that precede it in ``direction``."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if agg.follows_order:
                return last_by(
                    agg.value, when(agg.value.isNotNull(), struct(*self._order))
                )
            return agg.fold(agg.value)

        summaries = (
            self._rows.filter(col(_SLICE_COLUMN).isNotNull())
            .groupBy(*self._key, _SLICE_COLUMN)
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
        )
        slice_window = Window.partitionBy(*self._key).orderBy(direction(_SLICE_COLUMN))
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        agg_exprs = (
            agg.fold(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
        return summaries.select(
            *self._key, _SLICE_COLUMN, struct(*agg_exprs).alias("_carried")
        )


def _rows_per_slice(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    default_size = min(
        max(row_count // (num_tasks * SLICES_PER_TASK), MIN_SLICE_ROWS), MAX_SLICE_ROWS
    )
    target_size = int(spark.conf.get(SLICE_ROWS_SETTING, None) or default_size)
    return max(target_size, row_count // MAX_SLICES, SAMPLES_PER_SLICE)


def _compute_slice_boundaries(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each skewed key's sorted slice boundaries (``_cuts``) and the maximum count per key."""
    row_count = df.count()
    slice_rows = _rows_per_slice(df, row_count)
    if row_count <= slice_rows * SLICES_PER_TASK:
        return None, 0
    sample = df.select(*key_cols, struct(*order_cols).alias("_place")).sample(
        fraction=SAMPLES_PER_SLICE / slice_rows, seed=0
    )
    sample_index = (
        row_number().over(Window.partitionBy(*key_cols).orderBy("_place")) - 1
    )
    boundaries = (
        sample.withColumn("_before", sample_index)
        .filter(f"_before > 0 AND _before % {SAMPLES_PER_SLICE} = 0")
        .groupBy(*key_cols)
        .agg(sort_array(collect_list("_place")).alias("_cuts"))
        .filter(size("_cuts") >= SLICES_PER_TASK)
    )
    # Collect the boundaries to the driver so that every later stage and retry sees the same values.
    collected = boundaries.toArrow()
    if not collected.num_rows:
        return None, 0
    return df.sparkSession.createDataFrame(collected, boundaries.schema), max(
        map(len, collected["_cuts"])
    )


def _with_slice_id(
    df: DataFrame, order_cols: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add the slice ID: the number of ``_cuts`` at or before the row, or null for unsliced keys.

    The binary search is unrolled to keep it in the same codegen stage as the join, so the
    boundaries are not copied into every row.
    """
    initial_id = expr("IF(_cuts IS NULL, NULL, 0)")
    df = df.withColumns({_SLICE_COLUMN: initial_id, "_place": struct(*order_cols)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_id = f"{_SLICE_COLUMN} + {1 << bit}"
        step_sql = f"IF(get(_cuts, {candidate_id} - 1) <= _place, {candidate_id}, {_SLICE_COLUMN})"
        df = df.withColumn(_SLICE_COLUMN, expr(step_sql))
    # Block predicate pushdown: a filter expression would triple in size at each search step.
    return add_optimizer_barrier(df.drop("_cuts", "_place"), [_SLICE_COLUMN])
