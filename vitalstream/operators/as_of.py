"""As-of joins that avoid a per-key Cartesian product of rows and events.

Both sides are unioned and ordered within each key, then matched using running aggregates.

If the events are a subset of the left rows, and those rows are stored or staged, ``events`` can be
a non-null predicate instead. The rows are then read in place without a union, and all of them are
returned. An event is matched with the previous or next event, never with itself.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr, lit, struct, when

from vitalstream.functions.time import add_seconds
from vitalstream.operators.ordered import Ordered, nearest_non_null, running_sum


@dataclass(frozen=True)
class AsOfSide:
    """One side of an as-of join: a DataFrame and the names of its key, time and ID columns.

    All three columns must be non-null. The ID breaks timestamp ties and is unique within a key.
    """

    rows: DataFrame
    key: str
    time: str
    id: str


def join_previous(left: AsOfSide, events: AsOfSide | Column, name: str) -> DataFrame:
    """Add the struct ``name``: the key's last event at or before the row's time, or null."""
    merged = _union_sides(left, events, events_first=True)
    return _select_left_rows(
        merged.before(_match=nearest_non_null(_event_struct(left, events))), left, name
    )


def join_next(left: AsOfSide, events: AsOfSide | Column, name: str) -> DataFrame:
    """Add the struct ``name``: the key's first event at or after the row's time, or null."""
    merged = _union_sides(left, events, events_first=False)
    return _select_left_rows(
        merged.after(_match=nearest_non_null(_event_struct(left, events))), left, name
    )


def unkeyed_side(df: DataFrame, time_col: str, id_col: str) -> AsOfSide:
    """Build an unkeyed side using a constant ``_axis`` key, which is split like any skewed key."""
    return AsOfSide(df.withColumn("_axis", lit(0)), "_axis", time_col, id_col)


def with_lookback_aggregates(
    left: AsOfSide,
    events: AsOfSide,
    lookback_seconds: int,
    sums: Mapping[str, Column],
    first_times: Mapping[str, Column],
) -> DataFrame:
    """Aggregate the key's events over ``[time - lookback_seconds, time)`` for each left row.

    ``sums`` maps output columns to integer expressions to sum, and ``first_times`` maps output
    columns to conditions whose earliest matching time is returned. Each row emits a boundary row at
    both ends of its window, and sums are the difference between the running totals at those rows,
    so long or overlapping windows cost no more than short ones.
    """
    boundary_cols = [left.key, left.time, left.id]
    match_times = {
        name: when(condition, col(events.time))
        for name, condition in first_times.items()
    }
    value_cols = [value.alias(name) for name, value in {**sums, **match_times}.items()]
    boundaries_df = left.rows.select(
        *boundary_cols, struct("*").alias("_row")
    ).unionByName(
        left.rows.select(*boundary_cols).withColumn(
            left.time, add_seconds(left.time, -lookback_seconds)
        ),
        allowMissingColumns=True,
    )
    merged = _union_sides(
        replace(left, rows=boundaries_df),
        replace(
            events,
            rows=events.rows.select(events.key, events.time, events.id, *value_cols),
        ),
        events_first=False,
    )
    merged = merged.before(
        **{name: running_sum(col(f"_event.{name}")) for name in sums}
    )
    merged = merged.after(
        **{name: nearest_non_null(col(f"_event.{name}")) for name in first_times}
    )

    aggregated_df = (
        merged.rows.filter("_event IS NULL")
        .groupBy(left.key, left.id)
        .agg(
            any_value("_row", ignoreNulls=True).alias("_row"),
            *(
                expr(f"sum(IF(_row IS NULL, -{name}, {name})) AS {name}")
                for name in sums
            ),
            *(F.min(name).alias(name) for name in first_times),
        )
    )
    first_time_exprs = (
        f"IF({name} < _row.{left.time}, {name}, NULL) AS {name}" for name in first_times
    )
    return aggregated_df.selectExpr("_row.*", *sums, *first_time_exprs)


def _union_sides(
    left: AsOfSide, events: AsOfSide | Column, events_first: bool
) -> Ordered:
    """Union both sides and order them within each key. Events keep all their non-key columns."""
    order_cols = [left.time, "_goes_second", left.id]
    if isinstance(events, Column):
        combined_df = left.rows.withColumn("_goes_second", events != events_first)
        return Ordered.of(combined_df, [left.key], order_cols, in_place=True)
    events_df = events.rows.select(
        col(events.key).alias(left.key),
        col(events.time).alias(left.time),
        col(events.id).alias(left.id),
        expr(f"struct(* EXCEPT ({events.key}))").alias("_event"),
    )
    combined_df = left.rows.unionByName(events_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "_goes_second", col("_event").isNull() == events_first
    )
    return Ordered.of(combined_df, [left.key], order_cols)


def _event_struct(left: AsOfSide, events: AsOfSide | Column) -> Column:
    """Return a merged row's event struct, or null if the row is not an event."""
    if isinstance(events, Column):
        return when(events, struct(*left.rows.drop(left.key).columns))
    return col("_event")


def _select_left_rows(merged: Ordered, left: AsOfSide, name: str) -> DataFrame:
    df = merged.rows
    if "_event" in df.columns:
        df = df.filter("_event IS NULL")
    return df.selectExpr(*left.rows.columns, f"_match AS {name}")
