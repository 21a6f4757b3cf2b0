"""Label encoding: the allowed labels of each categorical feature and their integer codes."""

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from vitalstream.frames import create_local_df
from vitalstream.functions.text import ascii_lower
from vitalstream.operators.barriers import add_optimizer_barrier
from vitalstream.operators.lookup import CategoryLookup, snapshot
from vitalstream.operators.readings import normalize_categories
from vitalstream.schema import CATEGORIES, LABEL_ALIASES, Field
from vitalstream.sources.tables import CATEGORY_CODES


class Vocabulary:
    """A table of ``(feature, category, code)`` with one row for each feature and label.

    The table is snapshotted so the codes still match the model if the source file changes.
    """

    def __init__(self, codes_df: DataFrame):
        self.table = snapshot(codes_df.select("feature", "category", "code"))
        self._codes = CategoryLookup(self.table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls(CATEGORY_CODES.read_from(spark, path))

    @classmethod
    def in_use(cls, spark: SparkSession, data_dir: str) -> "Vocabulary":
        """Load the vocabulary from a data directory."""
        return cls.load(spark, CATEGORY_CODES.path_in(data_dir))

    @classmethod
    def from_labels(
        cls, spark: SparkSession, labels: Mapping[str, Iterable[str]]
    ) -> "Vocabulary":
        """Encode each JSON key's labels by their index, as in a label encoder's ``classes_``."""
        rows = (
            (feature, str(label), code)
            for feature, feature_labels in labels.items()
            for code, label in enumerate(feature_labels)
        )
        return cls(create_local_df(spark, rows, CATEGORY_CODES.schema))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    def encode(self, df: DataFrame) -> DataFrame:
        """Resolve aliases, then add a ``_code`` column per category; null for an unknown label."""
        encoded_df = self._codes.apply(
            normalize_categories(df),
            key=lambda field: col(field.column),
            target=lambda field: field.feature_column,
        )
        # Duplicated lookup expressions would make the generated method too large for the JVM
        # to compile.
        return add_optimizer_barrier(
            encoded_df, [field.feature_column for field in CATEGORIES]
        )

    def decode(self, alerts_df: DataFrame) -> DataFrame:
        """Replace each category code (a decimal string) with its label, or null if unknown."""
        return self._labels.apply(
            alerts_df,
            key=lambda field: col(field.column),
            target=lambda field: field.column,
        )

    def repair(self, encoded_df: DataFrame) -> DataFrame:
        """Fill in codes for unknown labels that match exactly one known label after normalization.

        Surrounding spaces and ASCII case are ignored, including when matching an alias.
        """

        def normalize_label(field: Field) -> Column:
            normalized = resolved = ascii_lower(trim(field.column))
            for alias, label in LABEL_ALIASES.get(field, {}).items():
                is_alias = normalized == ascii_lower(lit(alias))
                resolved = when(is_alias, ascii_lower(lit(label))).otherwise(resolved)
            return resolved

        matched_df = self._spellings.apply(
            encoded_df, normalize_label, lambda field: f"_{field.column}_guess"
        )
        codes = {
            field.feature_column: coalesce(
                field.feature_column, f"_{field.column}_guess"
            )
            for field in CATEGORIES
        }
        return matched_df.withColumns(codes).select(*encoded_df.columns)

    @cached_property
    def _spellings(self) -> CategoryLookup:
        by_normalized_label = self.table.groupBy("feature", ascii_lower("category"))
        return CategoryLookup(
            by_normalized_label.agg(when(count("*") == 1, F.min("code")))
        )

    @cached_property
    def _labels(self) -> CategoryLookup:
        by_code = self.table.groupBy("feature", col("code").cast("string"))
        return CategoryLookup(by_code.agg(F.min("category")))
