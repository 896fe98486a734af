"""Alerts on price moves between tiers, from a stream of price replies.

Each micro-batch writes its alerts and the last usable reply into folders of its own and starts
from the reply that the batch before it left.  A batch replayed after a stop finds the same
reply and replaces the same folders, so no alert is lost or repeated, however the feed is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import prices
from larder.operators.rows import dense_ordinal
from larder.plans.api import PRICE_TIER_SQL
from larder.session import cut_lineage
from larder.streaming.feeds import LOG_PARTITION, _run, _source
from larder.tables import API_RESPONSES

REPLY = "response_id bigint, requested_at timestamp_ntz, usd double, tier string"
ALERT = "response_id bigint, requested_at timestamp_ntz, usd double, previous_tier string, tier string"

TIER_ALERTS_SQL = f"""
SELECT response_id, requested_at, usd, previous_tier, tier FROM (
  SELECT *, lag(tier) OVER (ORDER BY requested_at NULLS FIRST, response_id) AS previous_tier
  FROM ({PRICE_TIER_SQL}) WHERE tier IS NOT NULL)
WHERE tier <> previous_tier"""


def usable_replies(replies: DataFrame, asset: str) -> DataFrame:
    """The replies on ``asset`` that hold a usable price, with its tier.

    Reading the bodies is most of the work, so they are spread over all tasks, however few files
    they came in, and prices are stored before any condition on them would read a body again.
    """
    tasks = 3 * replies.sparkSession.sparkContext.defaultParallelism
    spread = replies.where(F.col("asset") == asset).repartition(tasks, "response_id", "requested_at")
    priced = cut_lineage(prices.asset_prices(spread, asset))
    return priced.withColumn("tier", prices.tier(F.col("usd"))).where("tier is not null")


def in_sequence(replies: DataFrame, before: DataFrame) -> DataFrame:
    """Usable replies numbered in the order of their requests, after the one ``before`` them.

    Neighbours are found by number, so a long batch is not gathered in one task.
    """
    rows = before.withColumn("is_new", F.lit(False)).unionByName(replies.withColumn("is_new", F.lit(True)))
    return dense_ordinal(rows, ["is_new", "requested_at", "response_id"], "place")


def tier_changes(sequence: DataFrame) -> DataFrame:
    """The new replies of a sequence whose tier differs from that of the reply just before."""
    before = sequence.select((F.col("place") + 1).alias("place"), F.col("tier").alias("previous_tier"))
    changed = sequence.join(before, "place").where(F.col("is_new") & (F.col("tier") != F.col("previous_tier")))
    return changed.select("response_id", "requested_at", "usd", "previous_tier", "tier")


def tier_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int | None = None,
                asset: str = "bitcoin", available_now: bool = True):
    """Write an alert for every usable reply on ``asset`` whose price tier differs from the one before.

    ``source`` is a folder of replies that arrive in the order of their requests.  Replies
    without a usable price neither raise an alert nor reset the tier.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tiers = usable_replies(batch, asset)
        last = (session.read.schema(REPLY).parquet(f"{target}/last/{LOG_PARTITION}={batch_id - 1}") if batch_id
                else session.createDataFrame([], REPLY))
        sequence = in_sequence(tiers, last)
        tier_changes(sequence).write.mode("overwrite").parquet(f"{target}/alerts/{LOG_PARTITION}={batch_id}")
        newest = sequence.groupBy().agg(F.max_by(F.struct("response_id", "requested_at", "usd", "tier"), "place").alias("r"))
        newest.where("r is not null").select("r.*").write.mode("overwrite").parquet(
            f"{target}/last/{LOG_PARTITION}={batch_id}")

    stream = _source(spark, source, API_RESPONSES, files_per_trigger)
    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def read_alerts(spark: SparkSession, target: str) -> DataFrame:
    """All alerts so far."""
    return spark.read.schema(f"{ALERT}, {LOG_PARTITION} bigint").parquet(f"{target}/alerts").drop(LOG_PARTITION)
