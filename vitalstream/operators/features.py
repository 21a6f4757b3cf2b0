"""Column expressions for building and validating the eleven model features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from vitalstream.functions.text import concat_matching_keys
from vitalstream.schema import CATEGORIES, VITALS, Field


def feature_sql(field: Field) -> str:
    """Build SQL to cast one encoded feature (a category code or a measurement) to double."""
    return f"CAST({field.feature_column} AS DOUBLE)"


def feature_struct(fields: Sequence[Field] = VITALS) -> Column:
    """Return the features of an encoded row as a struct, named by JSON key and in schema order."""
    return expr(f"struct({', '.join(f'{feature_sql(f)} AS {f.key}' for f in fields)})")


def feature_array(fields: Sequence[Field] = VITALS) -> Column:
    """Return the features of an encoded row as an array, in schema order."""
    return expr(f"array({', '.join(feature_sql(field) for field in fields)})")


def explode_features(fields: Sequence[Field] = VITALS) -> Column:
    """Unpivot an encoded row into one ``(feature, value)`` row per field."""
    pairs = (f"struct('{f.key}' AS feature, {feature_sql(f)} AS value)" for f in fields)
    return expr(f"inline(array({', '.join(pairs)}))")


def has_known_labels() -> Column:
    """Return whether all five categorical features have a code in the vocabulary."""
    return expr(
        " AND ".join(f"{field.feature_column} IS NOT NULL" for field in CATEGORIES)
    )


def has_finite_oldpeak() -> Column:
    """Return whether ``oldpeak`` is finite. NaN fails because Spark sorts it above infinity."""
    return expr("oldpeak IS NOT NULL AND abs(oldpeak) < CAST('Infinity' AS FLOAT)")


def has_features() -> Column:
    """Return whether all eleven features of an encoded row are non-null and finite."""
    not_null_sql = " AND ".join(
        f"{field.feature_column} IS NOT NULL" for field in VITALS
    )
    return expr(not_null_sql) & has_finite_oldpeak()


def unknown_keys() -> Column:
    """Return the comma-separated JSON keys of the categorical features that have no code."""
    return concat_matching_keys(
        CATEGORIES, lambda field: f"{field.feature_column} IS NULL"
    )


def unknown_labels() -> Column:
    """Return out-of-vocabulary labels as an array of ``(feature, category)`` in schema order."""
    label_exprs = (
        f"IF({f.feature_column} IS NULL, "
        f"struct('{f.key}' AS feature, {f.column} AS category), NULL)"
        for f in CATEGORIES
    )
    return expr(f"array_compact(array({', '.join(label_exprs)}))")
