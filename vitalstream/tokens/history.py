"""An incrementally loaded history table of push token validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from vitalstream.frames import column_names
from vitalstream.operators.ordered import Ordered, nearest_non_null
from vitalstream.sources.replay import filter_id_range, increment_upper_bounds
from vitalstream.sources.tables import TOKEN_CHANGES
from vitalstream.storage.staging import create_scratch_folder, staging_scope
from vitalstream.storage.versioned_table import VersionedTable
from vitalstream.tokens.events import CHANGE_ORDER, EVENT_SCHEMA, build_token_events

HISTORY_SCHEMA = f"{EVENT_SCHEMA}, period STRUCT<valid_to: TIMESTAMP, replaced_by: STRING>, load_no BIGINT"


def mark_validity_periods(events: DataFrame) -> DataFrame:
    """Add ``period`` (end time and replacement) to each event that issues an inactive token."""
    retirement = when(~col("is_issued"), struct("changed_at", "replaced_by"))
    ordered = (
        Ordered.of(events, ["token"], CHANGE_ORDER)
        .before(was_live=nearest_non_null(col("is_issued")))
        .after(ending=nearest_non_null(retirement))
    )
    period_sql = "struct(ending.changed_at AS valid_to, ending.replaced_by)"
    return ordered.rows.selectExpr(
        *events.columns,
        f"IF(is_issued AND NOT was_live <=> true, {period_sql}, NULL) AS period",
    )


def _keep_latest_load(history: DataFrame) -> DataFrame:
    return history.groupBy(column_names(EVENT_SCHEMA)).agg(
        max_by("period", "load_no").alias("period"), F.max("load_no").alias("load_no")
    )


class TokenHistory:
    """A table of all token events. Events that open a validity period also record how it ends.

    A late-arriving change can fall anywhere in a token's history, so each load recomputes all
    periods of the tokens it references and leaves other tokens unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(
            spark, path, HISTORY_SCHEMA, combine=_keep_latest_load
        )

    def load(self, changes: DataFrame, max_change_id: int) -> None:
        """Merge in the changes up to ``max_change_id`` that aren't loaded yet."""
        if self._table.has_reached(max_change_id):
            return
        new_events = build_token_events(
            filter_id_range(changes, "change_id", self._table.position, max_change_id)
        )
        with staging_scope(self._spark):
            existing = self._table.read(keys=new_events.select("token")).select(
                *new_events.columns
            )
            updated = mark_validity_periods(existing.unionByName(new_events))
            load_no = lit(max_change_id).cast("bigint")
            self._table.merge(updated.withColumn("load_no", load_no), max_change_id)

    def read(self) -> DataFrame:
        """Return one row per period. ``valid_to`` and ``replaced_by`` are null for open periods."""
        return (
            self._table.read()
            .filter("period IS NOT NULL")
            .selectExpr(
                "token",
                "change_id AS opened_by",
                "changed_at AS valid_from",
                "period.*",
            )
        )


def token_history_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Load the changes incrementally, skipping any already in ``output``, and return the history."""
    changes = TOKEN_CHANGES.read(spark, data_dir)
    history = TokenHistory(
        spark, f"{output or create_scratch_folder(spark)}/token_history"
    )
    for max_change_id in increment_upper_bounds(changes, "change_id", increments):
        history.load(changes, max_change_id)
    return history.read()
