"""Standardise features so that penalties and distances weight them equally."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, Row
from pyspark.sql.functions import expr


@dataclass(frozen=True, eq=False)
class Scaling:
    """Per-feature mean and sample standard deviation (exactly 0 for a constant feature)."""

    mean: np.ndarray
    stddev: np.ndarray

    @staticmethod
    def aggregate(exprs: Sequence[str]) -> Column:
        """Build the mean and stddev aggregate for the SQL ``exprs``, to be read with `from_row`."""
        means = ", ".join(f"coalesce(avg({e}), 0)" for e in exprs)
        stddevs = ", ".join(
            f"IF(min({e}) < max({e}), stddev_samp({e}), 0)" for e in exprs
        )
        return expr(
            f"struct(array({means}) AS mean, array({stddevs}) AS stddev) AS scaling"
        )

    @classmethod
    def from_row(cls, row: Row) -> "Scaling":
        return cls(np.array(row.scaling.mean), np.array(row.scaling.stddev))

    @property
    def factor(self) -> np.ndarray:
        """The scale factor for centred values: ``1 / stddev``, or 0 to ignore constant features."""
        return np.divide(
            1, self.stddev, out=np.zeros_like(self.stddev), where=self.stddev > 0
        )

    def standardise(self, exprs: Sequence[str]) -> Column:
        """Standardise the SQL ``exprs`` and return them as an array column."""
        scaled = (
            f"({e} - {m}D) * {f}D" for e, m, f in zip(exprs, self.mean, self.factor)
        )
        return expr(f"array({', '.join(scaled)})")
