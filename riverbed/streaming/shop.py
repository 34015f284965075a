"""Shop jobs over three topics that stream together: orders, and the users and items that they refer to.

What a micro-batch changes is kept in logs of keyed state (``StateLog``), so later ones find it, also after
a restart. Outputs are folders named by batch id: a batch replayed after a failure replaces its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.plans.shop import enrich_at_arrival, goods_records, orders, shopper_records, spend_lines
from riverbed.streaming.jobs import _batch_dir, _start
from riverbed.streaming.state import StateLog


def _tagged(users: DataFrame, items: DataFrame, purchases: DataFrame) -> DataFrame:
    return (users.withColumn("topic", F.lit("users"))
            .unionByName(items.withColumn("topic", F.lit("items")))
            .unionByName(purchases.withColumn("topic", F.lit("orders"))))


def latest(records: DataFrame, key: str) -> DataFrame:
    """The record with the highest offset per key."""
    return (records.groupBy(key).agg(F.max_by(F.struct(*records.columns), "rec_offset").alias("_last"))
            .select("_last.*"))


# ------------------------------------------------------------------ enrichment

def purchases_at_arrival(spark: SparkSession, users: DataFrame, items: DataFrame, purchases: DataFrame,
                         state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Enrich each order once, with its shopper and item as they stood at its record time.

    Users and items keep changing while orders stream in. An order sees the changes read up to its own
    micro-batch; later ones never alter it. Rows go to ``enriched/`` below ``state_path``.
    """
    logs = {name: StateLog(spark, os.path.join(state_path, name), DataFrame.distinct) for name in ("users", "items")}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        placed = orders(batch.where("topic = 'orders'")).drop("transaction_time").persist()
        try:
            changes = {"users": logs["users"].add(batch_id, shopper_records(batch.where("topic = 'users'"))),
                       "items": logs["items"].add(batch_id, goods_records(batch.where("topic = 'items'")))}
            # The enrichment reads the orders in several places at once; they are parsed here, before it begins.
            placed.count()
            batch.unpersist()

            def known(name: str, key: str) -> DataFrame:
                return logs[name].known(batch_id, changes[name]).join(placed.select(key).distinct(), key, "left_semi")

            (enrich_at_arrival(placed, known("users", "user_name"), known("items", "item_name"))
             .write.mode("overwrite").parquet(_batch_dir(os.path.join(state_path, "enriched"), batch_id)))
        finally:
            placed.unpersist()
            batch.unpersist()

    return _start(_tagged(users, items, purchases).writeStream.foreachBatch(write), checkpoint, trigger)


def enriched_purchases(spark: SparkSession, state_path: str) -> DataFrame:
    """All orders enriched so far."""
    return spark.read.parquet(os.path.join(state_path, "enriched")).drop("batch")


# ------------------------------------------------------------------ totals

def local_spend_changelog(spark: SparkSession, users: DataFrame, items: DataFrame, purchases: DataFrame,
                          state_path: str, checkpoint: str, trigger: dict | None = None,
                          merge_every: int = 50) -> StreamingQuery:
    """Spend per gender over three topic streams, published as a changelog of totals.

    All orders are valued at the current users and items. When one of those changes, what its orders
    added to the totals is taken back at its old values and added at the new ones; all other orders stay
    untouched. A micro-batch therefore writes only what it changed, and shuffles only orders of changed users
    and items. Every changed total is published as text, a vanished one as null.
    """
    def keyed_sum(*keys: str):
        return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c)
                                                      for c in rows.columns if c not in keys])

    def log(name: str, merge) -> StateLog:
        return StateLog(spark, os.path.join(state_path, name), merge, merge_every)

    profiles = log("users", lambda rows: latest(rows, "user_name"))
    catalog = log("items", lambda rows: latest(rows, "item_name"))
    ordered = log("orders", keyed_sum("user_name", "item_name"))
    totals = log("totals", keyed_sum("gender"))

    def spent(pairs: DataFrame, user_rows: DataFrame, item_rows: DataFrame, sign: int) -> DataFrame:
        lines = spend_lines(pairs, latest(user_rows, "user_name").where("present"), latest(item_rows, "item_name").where("present"))
        return lines.select("gender", (F.col("amount") * sign).cast("decimal(38,2)").alias("amount"),
                            (F.col("orders") * sign).alias("orders"))

    def publish(batch_id: int, changed: DataFrame) -> None:
        changed = totals.add(batch_id, keyed_sum("gender")(changed).where("amount <> 0 or orders <> 0"))
        now = keyed_sum("gender")(totals.known(batch_id, changed).join(changed.select("gender"), "gender", "left_semi"))
        value = F.when(F.col("orders") > 0, F.col("amount").cast("string"))
        (now.select(F.col("gender").alias("key"), value.alias("value"))
         .write.mode("overwrite").parquet(_batch_dir(os.path.join(state_path, "changelog"), batch_id)))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            user_changes = profiles.add(batch_id, latest(shopper_records(batch.where("topic = 'users'")), "user_name"))
            item_changes = catalog.add(batch_id, latest(goods_records(batch.where("topic = 'items'")), "item_name"))
            placed = (orders(batch.where("topic = 'orders'")).where("user_name is not null and item_name is not null")
                      .groupBy("user_name", "item_name")
                      .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"), F.count("*").alias("orders")))
            new_orders = ordered.add(batch_id, placed)
        finally:
            batch.unpersist()
        if not batch_id:
            publish(batch_id, spent(new_orders, user_changes, item_changes, 1))
            return
        marks = [rows.select(key).distinct().withColumn(f"_{key}", F.lit(True))
                 for rows, key in ((user_changes, "user_name"), (item_changes, "item_name"))]
        found = keyed_sum("user_name", "item_name")(
            ordered.before(batch_id).join(marks[0], "user_name", "left").join(marks[1], "item_name", "left")
            .where("_user_name or _item_name").drop("_user_name", "_item_name"))
        # Written, so that the passes below over these few orders don't each go through all orders again.
        moved_path = _batch_dir(os.path.join(state_path, "moved"), batch_id)
        found.write.mode("overwrite").parquet(moved_path)
        moved = spark.read.schema(found.schema).parquet(moved_path)
        pairs = moved.unionByName(new_orders)
        users, items = pairs.select("user_name"), pairs.select("item_name")
        old = spent(moved, profiles.before(batch_id, users), catalog.before(batch_id, items), -1)
        new = spent(pairs, profiles.known(batch_id, user_changes, users), catalog.known(batch_id, item_changes, items), 1)
        publish(batch_id, old.unionByName(new))

    return _start(_tagged(users, items, purchases).writeStream.foreachBatch(write), checkpoint, trigger)


def spend_totals(spark: SparkSession, state_path: str) -> DataFrame:
    """Latest published total per gender."""
    log = spark.read.parquet(os.path.join(state_path, "changelog"))
    return (log.groupBy("key").agg(F.max_by(F.struct("value"), "batch").alias("latest"))
            .where(F.col("latest.value").isNotNull())
            .select(F.col("key").alias("gender"), F.col("latest.value").cast("decimal(38,2)").alias("amount")))
