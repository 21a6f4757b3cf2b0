"""Optimizer barriers that stop Catalyst from re-evaluating an expensive column at each reference.

Predicate pushdown inlines a projection's expressions into the filter, so a filter on twelve parsed
fields would run the JSON parser twelve times. Filters can't be pushed through a generator, so these
helpers pass values through one that yields exactly one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline


def flatten(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    return df.select("*", inline(array(struct)))


def add_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Force ``columns`` to be evaluated at this point in the plan. They become the last columns."""
    columns_sql = ", ".join(columns)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
