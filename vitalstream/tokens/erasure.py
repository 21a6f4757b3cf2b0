"""Erase the data of phones that left the service, across every token they ever used."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    greatest,
    max_by,
    posexplode,
    struct,
    when,
)

from vitalstream.frames import column_names
from vitalstream.functions.text import try_decode_utf8
from vitalstream.operators.readings import parse_readings
from vitalstream.schema import DEVICE
from vitalstream.sources.tables import (
    ALERT_REQUESTS,
    DEVICE_MESSAGES,
    HEARTBEAT_RECORDS,
    PHONE_MESSAGES,
    TOKEN_CHANGES,
    Table,
)
from vitalstream.storage.files import Location
from vitalstream.storage.staging import create_scratch_folder, stage, staging_scope
from vitalstream.tokens.events import CHANGE_ORDER, build_token_events
from vitalstream.tokens.families import build_token_families

RECEIPT_SCHEMA = "row_id BIGINT, copies BIGINT, table_name STRING"


class _TokenTable(NamedTuple):
    """A table with tokens in a ``reading`` payload column, a plain ``value`` column, or both."""

    table: Table
    reading: str | None = None
    value: str | None = None

    @property
    def id(self) -> str:
        return column_names(self.table.schema)[0]

    def carrying(self, rows: DataFrame, tokens: DataFrame) -> DataFrame:
        """Explode each row's tokens into its id and an ``is_hit`` flag for a match in ``tokens``.

        ``tokens`` must be distinct. A row has at most two tokens. Exactly one is marked
        ``is_first``, and it is emitted even if it is null.
        """
        token_columns = [try_decode_utf8(self.value)] if self.value else []
        if self.reading:
            rows = parse_readings(rows, [DEVICE], self.reading)
            token_columns.insert(0, col(DEVICE.column))
        return (
            rows.select(
                self.id, posexplode(array(*token_columns)).alias("place", "token")
            )
            .filter("place = 0 OR token IS NOT NULL")
            .join(tokens.selectExpr("token AS hit"), col("token") == col("hit"), "left")
            .selectExpr(self.id, "place = 0 AS is_first", "hit IS NOT NULL AS is_hit")
        )


_TOKEN_TABLES = (
    _TokenTable(HEARTBEAT_RECORDS, reading="record_value", value="record_key"),
    _TokenTable(DEVICE_MESSAGES, reading="payload"),
    _TokenTable(ALERT_REQUESTS, reading="request_body"),
    _TokenTable(PHONE_MESSAGES, value="device_id"),
)


def find_withdrawn_tokens(changes: DataFrame) -> DataFrame:
    """Return the tokens of families that have no active token after all changes are applied."""
    is_active = max_by("is_issued", struct(*CHANGE_ORDER)).alias("is_live")
    token_states = build_token_events(changes).groupBy("token").agg(is_active)
    members = stage(build_token_families(changes).join(token_states, "token"))
    active_families = members.filter("is_live").select("family_id")
    return members.join(active_families, "family_id", "left_anti").select("token")


def erase_withdrawn_phones(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the four traffic tables to ``output`` without withdrawn phones and return the receipt.

    The receipt lists the table, id and copy count of each erased row, but no tokens or vitals.
    Each table is published only after it is read back and validated, and published output is never
    rewritten, so runs are idempotent and resumable. The source tables are not modified: their
    owner is responsible for replacing them with the cleaned copies.
    """
    folder = Location(spark, output or create_scratch_folder(spark))
    with staging_scope(spark):
        tokens = stage(find_withdrawn_tokens(TOKEN_CHANGES.read(spark, data_dir)))
        for source in _TOKEN_TABLES:
            if not (folder / f"{source.table.name}.parquet").exists():
                _erase_tokens(
                    source, source.table.read(spark, data_dir), tokens, folder
                )
    receipt = spark.read.schema(RECEIPT_SCHEMA).parquet((folder / "receipt").path)
    return receipt.select("table_name", "row_id", "copies")


def _erase_tokens(
    source: _TokenTable, rows: DataFrame, tokens: DataFrame, folder: Location
) -> None:
    # Rows that share an id are expected to be exact duplicates, so delete by id.
    match_counts = stage(_count_matches_by_id(source.carrying(rows, tokens), source.id))
    erased = match_counts.filter("copies > 0").select(source.id, "copies")

    target = folder / f"{source.table.name}.parquet"
    # Spark can't read a hidden folder directly, but it can read a subfolder of one.
    draft = target.draft()
    rows.join(erased, source.id, "left_anti").write.parquet((draft / "rows").path)
    written = source.table.read_from(rows.sparkSession, (draft / "rows").path)
    remaining_matches, row_count_diff = _compare(
        match_counts, source.carrying(written, tokens)
    )
    if remaining_matches:
        raise RuntimeError(
            f"The copy of {source.table.name} still holds withdrawn tokens"
        )
    if row_count_diff:
        # Distinct rows shared an id and were deleted together, so recount them for the receipt.
        erased = rows.join(erased, source.id, "left_semi").groupBy(source.id).count()

    _publish_receipt(erased, folder / f"receipt/table_name={source.table.name}")
    target.publish(draft / "rows")
    draft.remove()


def _count_matches_by_id(match_flags: DataFrame, id_column: str) -> DataFrame:
    """Count rows per matched id, grouping the rest under a null id. ``rows`` sums to the total.

    ``copies`` is the id's row count if its rows are exact duplicates, and a lower bound otherwise.
    """
    first_token_count = count_if("is_first")
    second_token_count = count_if(~col("is_first"))
    by_id = match_flags.groupBy(when(col("is_hit"), col(id_column)).alias(id_column))
    counts = by_id.agg(
        first_token_count.alias("rows"),
        greatest(first_token_count, second_token_count).alias("copies"),
    )
    return counts.withColumn("copies", expr(f"IF({id_column} IS NULL, 0, copies)"))


def _compare(match_counts: DataFrame, output_flags: DataFrame) -> Row:
    """Return the number of matches left in the output and its expected minus actual row count."""
    expected = match_counts.selectExpr("false AS is_hit", "rows - copies AS lacking")
    actual = output_flags.selectExpr("is_hit", "IF(is_first, -1, 0) AS lacking")
    return (
        expected.unionByName(actual).agg(count_if("is_hit"), F.sum("lacking")).first()
    )


def _publish_receipt(counts: DataFrame, receipt: Location) -> None:
    if not receipt.exists():
        draft = receipt.draft()
        counts.toDF("row_id", "copies").write.parquet(draft.path)
        receipt.publish(draft)
