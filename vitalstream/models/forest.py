"""A forest of decision trees, loaded from a table of nodes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from vitalstream.frames import collect_bounded
from vitalstream.schema import VITALS
from vitalstream.sources.tables import FOREST_NODES

# Every task holds the whole forest in memory, at 40 bytes per node.
MAX_NODES = 2_000_000

# The forest predicts class 1 when its probability exceeds this threshold.
MAJORITY_THRESHOLD = 0.5


@dataclass(frozen=True, eq=False)
class Forest:
    """Decision trees stored as arrays indexed by node. A leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        table = FOREST_NODES.read_from(spark, path)
        rows = collect_bounded(table, MAX_NODES, "forest nodes")
        if not rows:
            raise ValueError(f"The forest at {path} has no trees")
        nodes = (
            pd.DataFrame(rows, columns=table.columns).set_index("node_id").sort_index()
        )
        feature_names = pd.Index([field.key for field in VITALS])
        return cls(
            roots=nodes.index.get_indexer(np.unique(nodes["root_id"])),
            feature=feature_names.get_indexer(nodes["feature"]).clip(min=0),
            threshold=nodes["threshold"].to_numpy(),
            left=nodes.index.get_indexer(nodes["left_id"]),
            right=nodes.index.get_indexer(nodes["right_id"]),
            positive_share=nodes["positive_share"].to_numpy(),
        )

    def predict_proba(self, features: pd.DataFrame) -> np.ndarray:
        """Return each row's class 0 and class 1 probabilities, averaged over the trees."""
        values = features.to_numpy(dtype=float)
        proba_sum = sum(
            self.positive_share[self._leaves(root, values)] for root in self.roots
        )
        positive_proba = proba_sum / len(self.roots)
        return np.column_stack([1 - positive_proba, positive_proba])

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return (self.predict_proba(features)[:, 1] > MAJORITY_THRESHOLD).astype(int)

    def _leaves(self, root: int, values: np.ndarray) -> np.ndarray:
        """Traverse one tree level by level for all rows at once and return their leaf indices."""
        row_indices = np.arange(len(values))
        current_nodes = np.full(len(values), root)
        while True:
            goes_left = (
                values[row_indices, self.feature[current_nodes]]
                <= self.threshold[current_nodes]
            )
            next_nodes = np.where(
                goes_left, self.left[current_nodes], self.right[current_nodes]
            )
            if np.array_equal(next_nodes, current_nodes):
                return current_nodes
            current_nodes = next_nodes
