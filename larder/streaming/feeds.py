"""Restartable Structured Streaming jobs over landing feeds.

Every job reads a folder of landing files with a declared schema, keeps its
progress in a checkpoint folder and writes with exactly-once effect:

* the document feed uses the file sink, whose commit log makes a replayed
  micro-batch a no-op;
* the other jobs use ``foreachBatch`` and write each micro-batch into its own
  ``batch=<id>`` folder of an append-only log, replacing that folder on a
  replay, so a stop and restart neither loses nor doubles rows.  Readers
  resolve the log into the current table (first landing per order, distinct
  orders per hour);
* the status feed also keeps a table with one row per order current (see
  ``larder.streaming.keyed``), so that no reader goes through all events.

No job uses a watermark, so nothing is ever too late and one event with a wrong
future time harms no other.  Copies are recognised in the log itself: it is
partitioned by the day of the event, and a micro-batch is compared only with
the days that it holds.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import temporal
from larder.operators import landing as landing_ops
from larder.operators import orders as order_ops
from larder.operators import status as st
from larder.operators.rows import first_per_key_agg, keep_first
from larder.streaming import keyed
from larder.tables import FOOD_ORDERS, LANDING_RECORDS, ORDER_STATUS, USER_DOCS, columns_of

LOG_PARTITION = "batch"
LOG_DAY = "log_day"


def _source(spark: SparkSession, source: str, schema: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def _log_new(stream: DataFrame, log_path: str, schema: str, keys: list[str], day: str, checkpoint: str,
             available_now: bool, prepare: Callable[[DataFrame], DataFrame], landed: str | None = None,
             then: Callable[[DataFrame, int], None] | None = None):
    """Log the rows of each micro-batch that no earlier micro-batch has logged.

    ``prepare`` leaves one row per ``keys``.  A row is known when an earlier batch holds its
    keys on the same day of the column ``day``, landed no later if ``landed`` names a time.  Only
    days that occur in the micro-batch are read.  Earlier batches never change, so a replayed
    batch writes the same rows again, in the same folder.  ``then`` gets the logged rows and the
    number of the batch.
    """
    match = keys + ([landed] if landed else [])

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).withColumn(LOG_DAY, F.to_date(day)).persist()
        try:
            days = rows.agg(F.collect_set(LOG_DAY)).first()[0]
            known = logged_on(batch.sparkSession, log_path, schema, days) \
                .where(F.col(LOG_PARTITION) < batch_id).select(LOG_DAY, *match)
            same = [rows[c] == known[c] for c in [LOG_DAY, *keys]]
            if landed:
                same.append(known[landed] <= rows[landed])
            (rows.join(known, same, "left_anti").hint("rebalance", F.col(LOG_DAY))
             .write.mode("overwrite").partitionBy(LOG_DAY).parquet(f"{log_path}/{LOG_PARTITION}={batch_id}"))
            if then:
                then(_read_log(batch.sparkSession, log_path, schema).where(F.col(LOG_PARTITION) == batch_id), batch_id)
        finally:
            rows.unpersist()

    return _run(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def logged_on(spark: SparkSession, log_path: str, schema: str, days: list[datetime.date]) -> DataFrame:
    """The rows of a log whose event day is one of ``days``; other days' files stay unread."""
    return _read_log(spark, log_path, f"{schema}, {LOG_DAY} date").where(F.col(LOG_DAY).isin(days))


def _read_log(spark: SparkSession, log_path: str, schema: str) -> DataFrame:
    """The log's rows (all committed batches), with the batch id column."""
    try:
        return spark.read.schema(f"{schema}, {LOG_PARTITION} bigint").parquet(log_path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], f"{schema}, {LOG_PARTITION} bigint")
        raise


# Document feed ---------------------------------------------------------------

def document_feed(spark: SparkSession, source: str, target: str, checkpoint: str,
                  files_per_trigger: int | None = None, available_now: bool = True):
    """Append every user document of the feed to ``target`` exactly once."""
    stream = _source(spark, source, USER_DOCS, files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", target)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _run(writer, available_now)


def read_documents(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(USER_DOCS).parquet(target)


# Order feed: first landing per order -------------------------------------------

def order_feed_dedup(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                     files_per_trigger: int | None = None, available_now: bool = True):
    """Log each order once, at its first landing, however late a redelivery comes."""
    stream = _source(spark, source, FOOD_ORDERS, files_per_trigger)
    return _log_new(stream, log_path, FOOD_ORDERS, ["order_id"], "order_date", checkpoint, available_now,
                    order_ops.order_dedup, landed="dt_current_timestamp")


def read_first_orders(spark: SparkSession, log_path: str) -> DataFrame:
    """The sink as a table: one row per order, its first landing."""
    return order_ops.order_dedup(_read_log(spark, log_path, FOOD_ORDERS))


# Status feed: current status per order -------------------------------------------

STATUS_EVENTS = "order_id string, status string, timestamp timestamp_ntz"


def order_status_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                        files_per_trigger: int | None = None, available_now: bool = True):
    """Keep every order's current status, number of events and delivery time in ``target``.

    Status names are canonicalised; events without a time or a known status are dropped.  The
    folder ``events`` logs each event once, ``orders`` is the table with one row per order.
    """
    def update(new_events: DataFrame, batch_id: int) -> None:
        keyed.add_batch(st.event_progress(new_events), batch_id, f"{target}/orders", st.PROGRESS, st.merge_progress)

    def events(batch: DataFrame) -> DataFrame:
        return st.clean(batch).select("order_id", "status", "timestamp")

    stream = _source(spark, source, ORDER_STATUS, files_per_trigger)
    return _log_new(stream, f"{target}/events", STATUS_EVENTS, ["order_id", "status", "timestamp"], "timestamp",
                    checkpoint, available_now, events, then=update)


def _order_progress(spark: SparkSession, target: str) -> DataFrame:
    return keyed.read_table(spark, f"{target}/orders", st.PROGRESS, st.merge_progress)


def read_current_status(spark: SparkSession, target: str) -> DataFrame:
    """Current status per order over all events so far."""
    return st.latest_status(_order_progress(spark, target))


# Orders followed to the door ------------------------------------------------------

def read_deliveries(spark: SparkSession, order_log: str, status_target: str) -> DataFrame:
    """Delivery time of each order, from what the order and the status stream keep.

    The first landing of an order meets its earliest Delivered event, whichever came first.
    ``minutes`` is the time since the order was placed.  Orders without such an event, and
    events of unknown orders, give no row.
    """
    delivered = _order_progress(spark, status_target).where("delivered_at is not null").select("order_id", "delivered_at")
    return (read_first_orders(spark, order_log).join(delivered, "order_id")
            .select("order_id", "restaurant_cnpj", "driver_license_number", "order_date", "delivered_at",
                    temporal.minutes_between(F.col("order_date"), F.col("delivered_at")).alias("minutes")))


# Hourly distinct orders ---------------------------------------------------------

ORDER_TIMES = "order_id string, order_date timestamp_ntz, dt_current_timestamp timestamp_ntz"


def hourly_orders_stream(spark: SparkSession, source: str, log_path: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True):
    """Log the order time of each order once, to count orders per hour."""
    def first(batch: DataFrame) -> DataFrame:
        return keep_first(batch, ["order_id"], ["dt_current_timestamp"])

    stream = _source(spark, source, FOOD_ORDERS, files_per_trigger).select(*columns_of(ORDER_TIMES))
    return _log_new(stream, log_path, ORDER_TIMES, ["order_id"], "order_date", checkpoint, available_now,
                    first, landed="dt_current_timestamp")


def read_hourly_orders(spark: SparkSession, log_path: str) -> DataFrame:
    """Orders per hour window of their order time; an order counts once, as it first landed."""
    hour = F.timestamp_add("HOUR", F.hour("order_date"), F.to_date("order_date").cast("timestamp_ntz"))
    first = first_per_key_agg(_read_log(spark, log_path, ORDER_TIMES), "order_id",
                              ["dt_current_timestamp"], ["order_date"])
    return (first.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("orders"))
            .select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                    "orders"))


# Landing lines into typed bronze tables ---------------------------------------------

def landing_ingest(spark: SparkSession, source: str, bronze: str, checkpoint: str,
                   files_per_trigger: int | None = None, available_now: bool = True):
    """Parse landing lines per entity into typed bronze tables, quarantining
    unreadable lines; a line repeated in a file is written once.

    A source file is always read whole within one micro-batch, so repeated
    lines of a file meet in the same batch, where one aggregation keeps each
    distinct line once and classifies it.  Each micro-batch is then split per
    (system, entity) and written
    to ``<bronze>/<system>_<entity>/batch=<id>`` and
    ``<bronze>/_quarantine/<system>_<entity>/batch=<id>``, replaced on replay.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = landing_ops.classify(batch).persist()
        try:
            for system, entity in landing_ops.ENTITY_SCHEMAS:
                name = f"{system}_{entity}"
                typed = landing_ops.typed_from_classified(classified, system, entity)
                bad = classified.filter((F.col("system") == system) & (F.col("entity") == entity)
                                        & F.col("reason").isNotNull()) \
                    .select("file_name", "line_no", "system", "entity", "record", "reason")
                typed.write.mode("overwrite").parquet(f"{bronze}/{name}/{LOG_PARTITION}={batch_id}")
                bad.write.mode("overwrite").parquet(f"{bronze}/_quarantine/{name}/{LOG_PARTITION}={batch_id}")
        finally:
            classified.unpersist()

    stream = _source(spark, source, LANDING_RECORDS, files_per_trigger)
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def landing_counts(spark: SparkSession, bronze: str) -> DataFrame:
    """Per system and entity: distinct lines loaded into bronze and quarantined."""
    parts = []
    for system, entity in landing_ops.ENTITY_SCHEMAS:
        name = f"{system}_{entity}"
        for kind, path in (("loaded", f"{bronze}/{name}"), ("rejected", f"{bronze}/_quarantine/{name}")):
            parts.append(_read_log(spark, path, "file_name string, line_no int")
                         .select(F.lit(system).alias("system"), F.lit(entity).alias("entity"),
                                 F.lit(kind).alias("kind"), "file_name", "line_no"))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return (lines.distinct().groupBy("system", "entity")
            .agg(F.count(F.when(F.col("kind") == "loaded", 1)).alias("loaded"),
                 F.count(F.when(F.col("kind") == "rejected", 1)).alias("rejected")))
