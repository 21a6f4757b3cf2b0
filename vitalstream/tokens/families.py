"""Resolve rotated push tokens to a single identity per phone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, struct

from vitalstream.operators.graph import connected_components
from vitalstream.sources.tables import TOKEN_CHANGES
from vitalstream.storage.staging import stage
from vitalstream.tokens.events import CHANGE_ORDER


def build_token_families(changes: DataFrame) -> DataFrame:
    """Return one row per token with its family: its connected component in the graph of changes.

    ``family_id`` is the family's smallest token. ``current_token`` is the new token of the latest
    change to any member, or null if that change was a withdrawal.
    """
    edges = changes.filter("old_token <> new_token").selectExpr(
        "old_token AS a", "new_token AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "token")
    members = stage(
        changes.withColumn("token", explode(array("old_token", "new_token")))
        .filter("token IS NOT NULL")
        .groupBy("token")
        .agg(F.max(struct(*CHANGE_ORDER, "new_token")).alias("last_change"))
        .join(components, "token", "left")
        .withColumn("component", coalesce("component", "token"))
    )
    families = members.groupBy("component").agg(
        F.min("token").alias("family_id"),
        count("*").alias("family_size"),
        F.max("last_change")["new_token"].alias("current_token"),
    )
    # Stage both sides: Spark's skew join splits a huge family only if neither is an aggregation.
    return (
        members.select("token", "component")
        .join(stage(families), "component")
        .drop("component")
    )


def token_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all known push tokens into families and identify each family's current token."""
    return build_token_families(TOKEN_CHANGES.read(spark, data_dir))
