"""Shop jobs over the users, items and orders topics.

Users and items are changelog topics keyed by name: the latest record per key
is the current row and a null or empty value deletes it. Orders are an event
topic keyed by shopper name; a payload sent again under a later offset is a
new order. Money is exact: prices are decimal cents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.hashing import key_partition
from riverbed.functions.json import (holds_object, int_text, is_variant_string, json_member, json_text_map,
                                     json_value, keep_where, variant_as_string)
from riverbed.functions.text import not_blank
from riverbed.functions.times import epoch_or_text_time
from riverbed.operators.asof import as_of
from riverbed.operators.ordered import text_rank
from riverbed.session import use_utc
from riverbed.sources.tables import read_table
from riverbed.sources.topics import changelog_records, changelog_table

PRICE = "decimal(18,2)"

# Fixed event times for the table topics, chosen so both tables load before any order.
USERS_EVENT_TIME = "2015-12-11 01:00:10"
ITEMS_EVENT_TIME = "2015-12-11 00:00:10"
# Event time of an order whose own time is missing or unreadable.
ORDERS_FALLBACK_TIME = "2015-11-10 00:00:10"

# Items bought together: shoppers held as bits, orders for one block of items, orders that give the cuts between names.
REGULARS = 8
BLOCK_ORDERS = 200_000
SAMPLED_ORDERS = 4000


# ---------------------------------------------------------------- frames

def shoppers(users_log: DataFrame) -> DataFrame:
    """Current shopper per name: user_name, address, gender, age, last_offset, updated_at."""
    f = F.col("fields")
    return changelog_table(users_log).select(
        F.col("rec_key").alias("user_name"),
        f["address"].alias("address"),
        f["gender"].alias("gender"),
        int_text(f["age"]).alias("age"),
        "last_offset", "updated_at")


def goods(items_log: DataFrame) -> DataFrame:
    """Current item per name: item_name, address, kind, price (cents), last_offset, updated_at."""
    f = F.col("fields")
    return changelog_table(items_log).select(
        F.col("rec_key").alias("item_name"),
        f["address"].alias("address"),
        f["type"].alias("kind"),
        f["price"].try_cast(PRICE).alias("price"),
        "last_offset", "updated_at")


def orders(orders_log: DataFrame) -> DataFrame:
    """Orders whose value is a JSON object, replays included."""
    parsed = F.struct(json_text_map(F.col("rec_value")).alias("fields"))
    logged = keep_where(orders_log, parsed, lambda p: p["fields"].isNotNull())
    f = F.col("fields")
    return logged.select(
        "rec_offset",
        F.col("rec_key").alias("user_name"),
        f["itemName"].alias("item_name"),
        int_text(f["quantity"]).alias("quantity"),
        epoch_or_text_time(f["transactionDate"]).alias("transaction_time"),
        "rec_time")


def local_spend(orders_df: DataFrame, shoppers_df: DataFrame, goods_df: DataFrame) -> DataFrame:
    """Sum of price x quantity per gender over orders whose shopper lives where the item comes from.

    Orders are first summed per (shopper, item): the price belongs to the item,
    so price x sum(quantity) equals the sum of the line amounts. This pre-aggregate
    runs map-side, so a shopper with a huge share of orders reaches the joins as
    one row per item instead of one row per order. The item join is on
    (item name, address), which applies the address rule inside the join.
    """
    per_pair = (orders_df
                .where(F.col("user_name").isNotNull() & F.col("item_name").isNotNull())
                .groupBy("user_name", "item_name")
                .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("quantity")))
    return (spend_lines(per_pair, shoppers_df, goods_df)
            .groupBy("gender")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("amount")))


def spend_lines(quantities: DataFrame, shoppers_df: DataFrame, goods_df: DataFrame) -> DataFrame:
    """Rows of (user_name, item_name, quantity, ...) that count as local spend, with ``gender`` and ``amount``."""
    users = (shoppers_df.where(not_blank(F.col("address")))
             .select("user_name", F.col("address").alias("address"), "gender"))
    items = goods_df.select("item_name", "address", "price")
    amount = F.coalesce(F.col("price"), F.lit(0).cast(PRICE)) * F.col("quantity")
    return (quantities.join(users, "user_name").join(items, ["item_name", "address"])
            .where(F.col("gender").isNotNull()).withColumn("amount", amount))


def enrich_purchases(orders_df: DataFrame, shoppers_df: DataFrame, goods_df: DataFrame) -> DataFrame:
    """Every order with its shopper's and item's current rows, and the line amount."""
    users = shoppers_df.select("user_name", F.col("address").alias("user_address"), "gender", "age")
    items = goods_df.select("item_name", F.col("address").alias("item_address"), "kind", "price")
    joined = orders_df.join(users, "user_name", "left").join(items, "item_name", "left")
    return joined.select(
        "rec_offset", "user_name", "item_name", "quantity", "transaction_time",
        "user_address", "gender", "age", "item_address", "kind", "price",
        (F.col("price") * F.col("quantity")).cast("decimal(29,2)").alias("amount"))


def shopper_records(users_log: DataFrame) -> DataFrame:
    """Every state a shopper's profile was given: user_name, rec_offset, rec_time, present, address, gender, age."""
    f = F.col("fields")
    return changelog_records(users_log).select(
        F.col("rec_key").alias("user_name"), "rec_offset", "rec_time", f.isNotNull().alias("present"),
        f["address"].alias("address"), f["gender"].alias("gender"), int_text(f["age"]).alias("age"))


def goods_records(items_log: DataFrame) -> DataFrame:
    """Every state an item was given: item_name, rec_offset, rec_time, present, address, price."""
    f = F.col("fields")
    return changelog_records(items_log).select(
        F.col("rec_key").alias("item_name"), "rec_offset", "rec_time", f.isNotNull().alias("present"),
        f["address"].alias("address"), f["price"].try_cast(PRICE).alias("price"))


def enrich_at_arrival(orders_df: DataFrame, user_records: DataFrame, item_records: DataFrame) -> DataFrame:
    """Every order with its shopper's and item's rows as they stood at its record time, and the line amount."""
    found = as_of(orders_df, user_records, "user_name", "rec_time", "rec_offset", "shopper")
    found = as_of(found, item_records, "item_name", "rec_time", "rec_offset", "item")
    user = F.when(F.col("shopper.present"), F.col("shopper"))
    item = F.when(F.col("item.present"), F.col("item"))
    return found.select(
        "rec_offset", "user_name", "item_name", "quantity",
        user["rec_offset"].alias("shopper_offset"), user["address"].alias("user_address"), user["gender"].alias("gender"),
        user["age"].alias("age"), item["rec_offset"].alias("item_offset"), item["address"].alias("item_address"),
        item["price"].alias("price"), (item["price"] * F.col("quantity")).cast("decimal(29,2)").alias("amount"))


def rekey_by_item(orders_log: DataFrame, num_partitions: int = 4) -> DataFrame:
    """Orders re-keyed by item name with the producers' partition of that name."""
    parsed = orders_log.withColumn("_v", json_value(F.col("rec_value")))
    parts = F.struct(holds_object(F.col("_v"), F.col("rec_value")).alias("_obj"),
                     json_member(F.col("_v"), "itemName").alias("_item"))
    keyed = keep_where(parsed, parts, lambda p: p["_obj"] & is_variant_string(p["_item"]))
    name = variant_as_string(F.col("_item"))
    return keyed.select("rec_offset", name.alias("item_name"),
                        key_partition(name, num_partitions).alias("partition"),
                        F.col("rec_value").alias("value"))


def assign_partitions(log: DataFrame, num_partitions: int = 4) -> DataFrame:
    return log.select("rec_offset", "rec_key", key_partition(F.col("rec_key"), num_partitions).alias("partition"))


def merged_profiles(users_log: DataFrame) -> DataFrame:
    """Profiles built by applying each record as a partial patch, in offset order.

    A null or empty value deletes the profile and a later patch starts from an
    empty one. Instead of replaying records one by one per key, each field takes
    its value from the latest patch that carries it after the key's last delete:
    two partial aggregates (per key and per key-field) and a join of their small
    results. No key's history is ever gathered into one task.
    """
    recs = changelog_records(users_log)
    per_key = recs.groupBy("rec_key").agg(
        F.max(F.when(F.col("fields").isNull(), F.col("rec_offset"))).alias("deleted_at"),
        F.max(F.when(F.col("fields").isNotNull(), F.col("rec_offset"))).alias("patched_at"))
    alive = per_key.where(F.col("patched_at") > F.coalesce("deleted_at", F.lit(-1).cast("bigint")))
    per_field = (recs.where(F.col("fields").isNotNull())
                 .select("rec_key", "rec_offset", F.explode("fields").alias("field", "value"))
                 .groupBy("rec_key", "field")
                 .agg(F.max_by("value", "rec_offset").alias("value"),
                      F.max("rec_offset").alias("set_at")))
    live_fields = (per_field.join(alive.select("rec_key", "deleted_at"), "rec_key")
                   .where(F.col("set_at") > F.coalesce("deleted_at", F.lit(-1).cast("bigint"))))
    core = ["name", "address", "gender", "age"]
    folded = live_fields.groupBy("rec_key").agg(
        F.max(F.when(F.col("field") == "address", F.col("value"))).alias("address"),
        F.max(F.when(F.col("field") == "gender", F.col("value"))).alias("gender"),
        F.max(F.when(F.col("field") == "age", F.col("value"))).alias("age"),
        F.collect_list(F.when(~F.col("field").isin(core), F.struct("field", "value"))).alias("extra"))
    return (alive.select("rec_key").join(folded, "rec_key", "left")
            .select(F.col("rec_key").alias("user_name"), "address", "gender",
                    int_text(F.col("age")).alias("age"),
                    F.map_from_entries(F.coalesce(
                        "extra", F.array().cast("array<struct<field:string,value:string>>"))).alias("extra")))


def record_event_times(users_log: DataFrame, items_log: DataFrame, orders_log: DataFrame) -> DataFrame:
    """Event time of every shop record, for event-time processing of the three topics."""
    users = users_log.select(F.lit("users").alias("topic"), "rec_offset",
                             F.to_timestamp(F.lit(USERS_EVENT_TIME)).alias("event_time"))
    items = items_log.select(F.lit("items").alias("topic"), "rec_offset",
                             F.to_timestamp(F.lit(ITEMS_EVENT_TIME)).alias("event_time"))
    td = json_text_map(F.col("rec_value"))["transactionDate"]
    ords = orders_log.select(F.lit("orders").alias("topic"), "rec_offset",
                             F.coalesce(epoch_or_text_time(td),
                                        F.to_timestamp(F.lit(ORDERS_FALLBACK_TIME))).alias("event_time"))
    return users.unionByName(items).unionByName(ords)


def arrival_delays(orders_log: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """Per order with a readable time: how long after its transaction it reached the
    topic, and whether that exceeds the lateness threshold."""
    delay = (F.unix_micros("rec_time") - F.unix_micros("transaction_time")) / 1_000_000
    return (orders(orders_log).where(F.col("transaction_time").isNotNull())
            .select("rec_offset", "user_name", "transaction_time", "rec_time",
                    delay.cast("double").alias("delay_seconds"),
                    (delay > late_after_seconds).alias("late")))


def price_periods(items_log: DataFrame) -> DataFrame:
    """When each item had which price: item_name, price, since, until (null for the current one).

    The record time opens a period; of records with equal times the last one counts.
    A deleted item has a null price.
    """
    at_time = (changelog_records(items_log).groupBy(F.col("rec_key").alias("item_name"), F.col("rec_time").alias("since"))
               .agg(F.max_by(F.col("fields")["price"].try_cast(PRICE), "rec_offset").alias("price")))
    return at_time.withColumn("until", F.lead("since").over(Window.partitionBy("item_name").orderBy("since")))


def daily_revenue(orders_log: DataFrame, items_log: DataFrame) -> DataFrame:
    """Sales per item and day, each order at the price its item had when it was placed.

    A payload sent again is the same order. Orders are summed per (item, time) before the
    join, which keeps a very popular item small; each meets the few price periods of its item.
    """
    parsed = orders_log.select("rec_value").distinct().withColumn("_v", json_value(F.col("rec_value")))
    parts = F.struct(holds_object(F.col("_v"), F.col("rec_value")).alias("_obj"),
                     json_member(F.col("_v"), "itemName").alias("_item"),
                     epoch_or_text_time(variant_as_string(json_member(F.col("_v"), "transactionDate"))).alias("sold_at"),
                     int_text(variant_as_string(json_member(F.col("_v"), "quantity")), "bigint").alias("quantity"))
    sold = (keep_where(parsed, parts, lambda p: p["_obj"] & is_variant_string(p["_item"]) & p["sold_at"].isNotNull())
            .groupBy(variant_as_string(F.col("_item")).alias("item_name"), "sold_at")
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity")))
    periods = price_periods(items_log).withColumnRenamed("item_name", "priced_item")
    priced = sold.join(periods, (F.col("item_name") == F.col("priced_item")) & (F.col("sold_at") >= F.col("since"))
                       & (F.col("until").isNull() | (F.col("sold_at") < F.col("until"))), "left")
    revenue = F.coalesce(F.col("price") * F.col("quantity").cast("decimal(19,0)"), F.lit(0))
    return (priced.groupBy(F.to_date("sold_at").alias("sale_date"), "item_name")
            .agg(F.sum("orders").alias("orders"), F.sum("quantity").alias("quantity"),
                 F.sum(revenue).cast("decimal(38,2)").alias("revenue"),
                 F.sum(F.when(F.col("price").isNull(), F.col("orders")).otherwise(0)).alias("unpriced")))


def profile_history(users_log: DataFrame) -> DataFrame:
    """Every period in which a shopper's profile stayed the same: user_name, address, gender, age, valid_from, valid_to.

    Repeated states are first dropped within each shopper and day, so a shopper who is updated very
    often brings only changes, and one row a day, to the comparison over the whole time.
    """
    profile = F.when(F.col("present"), F.struct("address", "gender", "age"))
    states = (shopper_records(users_log).groupBy("user_name", F.col("rec_time").alias("valid_from"))
              .agg(F.max_by(profile, "rec_offset").alias("profile")).withColumn("_day", F.to_date("valid_from")))
    in_day = Window.partitionBy("user_name", "_day").orderBy("valid_from")
    in_all = Window.partitionBy("user_name").orderBy("valid_from")
    changes = (states.withColumn("_first", F.row_number().over(in_day) == 1)
               .withColumn("_before", F.lag("profile").over(in_day))
               .where(F.col("_first") | ~F.col("profile").eqNullSafe(F.col("_before")))
               .withColumn("_before", F.lag("profile").over(in_all))
               .where(~F.col("profile").eqNullSafe(F.col("_before"))))
    return (changes.withColumn("valid_to", F.lead("valid_from").over(in_all)).where(F.col("profile").isNotNull())
            .select("user_name", "profile.*", "valid_from", "valid_to"))


def bought_together(orders_log: DataFrame, k: int = 10, many_orders: int = 1000) -> DataFrame:
    """For each item the ``k`` others that most of its buyers have bought too, two buyers at least.

    Items with a single buyer have no partner and go first. Items are numbered in order of their names and
    dealt into blocks; each block gets the baskets that touch it once and counts its pairs there, so pairs
    never leave their task. The few shoppers with the most orders, above ``many_orders``, may have bought nearly
    everything: their items are not paired. Each item holds a bit for each of them instead (``regulars``).
    """
    known = orders_log.where(F.col("rec_key").isNotNull())
    regulars = [r["rec_key"] for r in known.groupBy("rec_key").count().where(F.col("count") > many_orders)
                .orderBy(F.desc("count"), "rec_key").limit(REGULARS).collect()]
    blocks = max(1, math.ceil(known.count() / BLOCK_ORDERS))
    bit = F.lit(0)
    for i, shopper in enumerate(regulars):
        bit = F.when(F.col("shopper") == shopper, 1 << i).otherwise(bit)

    # The bit is an aggregate, so filters on it stay above the shuffle and all uses share it.
    bought = _bought(known).groupBy("shopper", "item_name").agg(F.max(bit).alias("bit"))
    shared = (bought.groupBy("item_name").agg(F.count(F.lit(1)).alias("buyers"), F.bit_or("bit").alias("regulars"))
              .where("buyers > 1").drop("buyers"))
    some_names = _bought(known.orderBy(F.xxhash64("rec_value")).limit(SAMPLED_ORDERS)).select("item_name")
    items = text_rank(shared, "item_name", "item", some_names).withColumn("item", F.col("item").cast("int"))

    baskets = (bought.where("bit = 0").drop("bit").join(items, "item_name").repartition("shopper")
               .groupBy("shopper", "regulars").agg(F.collect_list("item").alias("items"))
               .groupBy("shopper").agg(F.collect_list(F.struct("regulars", "items")).alias("basket")))
    touched = F.array_distinct(F.transform(F.flatten("basket.items"), lambda item: item % blocks))
    pairs = (baskets.select("basket", F.explode(touched).alias("block")).repartition(4 * blocks, "block")
             .select("block", "basket", F.explode("basket").alias("_own"))
             .select("block", "basket", F.col("_own.regulars").alias("regulars"),
                     F.explode(F.filter("_own.items", lambda item: item % blocks == F.col("block"))).alias("item"))
             .select("block", "item", "regulars", F.explode("basket").alias("_others"))
             .select("block", "item", _in_both("regulars", "_others.regulars").alias("by_regulars"),
                     F.explode("_others.items").alias("other")).where("item <> other")
             .groupBy("block", "item", "other")
             .agg((F.count(F.lit(1)) + F.max("by_regulars")).alias("shoppers")).where("shoppers > 1"))
    best = _best(pairs, k, "block", "item").select("item", "rank", "other", "shoppers")
    if len(regulars) > 1:
        both = best.drop("rank").union(_shared_by_regulars(items, k))
        best = _best(both.groupBy("item", "other").agg(F.max("shoppers").alias("shoppers")), k, "item")
    others = items.select(F.col("item").alias("other"), F.col("item_name").alias("other_item"))
    return (best.join(items.select("item", "item_name"), "item").join(others, "other")
            .select("item_name", "rank", "other_item", "shoppers"))


def _bought(orders_log: DataFrame) -> DataFrame:
    """(shopper, item_name) of every order that names an item."""
    parsed = orders_log.withColumn("_v", json_value(F.col("rec_value")))
    parts = F.struct(holds_object(F.col("_v"), F.col("rec_value")).alias("_obj"),
                     json_member(F.col("_v"), "itemName").alias("_item"))
    return (keep_where(parsed, parts, lambda p: p["_obj"] & is_variant_string(p["_item"]))
            .select(F.col("rec_key").alias("shopper"), variant_as_string(F.col("_item")).alias("item_name")))


def _in_both(left: str, right: str) -> Column:
    """How many bits two masks share."""
    return F.bit_count(F.col(left).bitwiseAND(F.col(right)))


def _best(pairs: DataFrame, k: int, *keys: str) -> DataFrame:
    """The ``k`` pairs of each key with the most shoppers, ties to the smaller item."""
    order = Window.partitionBy(*keys).orderBy(F.desc("shoppers"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _shared_by_regulars(items: DataFrame, k: int) -> DataFrame:
    """(item, other, shoppers): pairs that two regulars or more have bought, counting only them.

    Items of the same regulars are alike here. So the first ``k`` + 1 of each such group (one may be the item
    itself) are all that can be among the ``k`` best of an item, and there are at most 2 ** REGULARS groups.
    """
    wanted = items.where(F.bit_count("regulars") > 1)
    in_group = Window.partitionBy("regulars").orderBy("item")
    first = (wanted.withColumn("_place", F.row_number().over(in_group)).where(F.col("_place") <= k + 1)
             .select(F.col("regulars").alias("_others"), F.col("item").alias("other")))
    groups = wanted.select("regulars").distinct()
    offers = _best(groups.join(F.broadcast(first), _in_both("regulars", "_others") > 1)
                   .withColumn("shoppers", _in_both("regulars", "_others").cast("bigint")), k + 1, "regulars")
    return (wanted.join(F.broadcast(offers), "regulars").where("item <> other").select("item", "other", "shoppers"))


# ---------------------------------------------------------------- jobs

def _logs(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return (read_table(spark, data_dir, "purchase_log"),
            read_table(spark, data_dir, "shopper_log"),
            read_table(spark, data_dir, "goods_log"))


def local_spend_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per shopper gender on items from the shopper's own address."""
    orders_log, users_log, items_log = _logs(spark, data_dir)
    return local_spend(orders(orders_log), shoppers(users_log), goods(items_log))


def purchase_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with shopper profile, item details and line amount."""
    orders_log, users_log, items_log = _logs(spark, data_dir)
    return enrich_purchases(orders(orders_log), shoppers(users_log), goods(items_log))


def purchase_rekey_partition(spark: SparkSession, data_dir: str, num_partitions: int = 4) -> DataFrame:
    """Orders re-keyed by item name, with the partition the items topic uses."""
    use_utc(spark)
    return rekey_by_item(read_table(spark, data_dir, "purchase_log"), num_partitions)


def keyed_partition_assign(spark: SparkSession, data_dir: str, num_partitions: int = 4) -> DataFrame:
    """Partition of every shopper record by the producers' key hash."""
    use_utc(spark)
    return assign_partitions(read_table(spark, data_dir, "shopper_log"), num_partitions)


def shopper_changelog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users topic as a table: latest profile per name, deletes applied."""
    use_utc(spark)
    return shoppers(read_table(spark, data_dir, "shopper_log"))


def goods_changelog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The items topic as a table: latest item per name, deletes applied."""
    use_utc(spark)
    return goods(read_table(spark, data_dir, "goods_log"))


def shopper_profile_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shopper profiles with updates applied as partial patches."""
    use_utc(spark)
    return merged_profiles(read_table(spark, data_dir, "shopper_log"))


def order_arrival_delay(spark: SparkSession, data_dir: str, late_after_seconds: int = 600) -> DataFrame:
    """Delay between each order's transaction time and its arrival on the topic,
    flagging orders later than ten minutes: late orders fall into closed windows."""
    use_utc(spark)
    return arrival_delays(read_table(spark, data_dir, "purchase_log"), late_after_seconds)


def purchase_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every record of the three shop topics."""
    orders_log, users_log, items_log = _logs(spark, data_dir)
    return record_event_times(users_log, items_log, orders_log)


def item_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per item at the prices of the day; later price changes never alter them."""
    orders_log, _, items_log = _logs(spark, data_dir)
    return daily_revenue(orders_log, items_log)


def shopper_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users topic as a history table: every state of a profile, with the time it held."""
    use_utc(spark)
    return profile_history(read_table(spark, data_dir, "shopper_log"))


def items_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Recommendations: the items that most buyers of an item have bought as well."""
    use_utc(spark)
    return bought_together(read_table(spark, data_dir, "purchase_log"), k)


# ---------------------------------------------------------------- the results stated in SQL (DuckDB)

def _current_sql(table: str) -> str:
    """Latest eligible record per key of a changelog topic, deletes removed."""
    return f"""
    SELECT rec_key, rec_value, rec_offset, rec_time FROM (
      SELECT rec_key, rec_value, rec_offset, rec_time,
             row_number() OVER (PARTITION BY rec_key ORDER BY rec_offset DESC) AS rn
      FROM {table}
      WHERE rec_key IS NOT NULL
        AND (rec_value IS NULL OR rec_value = ''
             OR (json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'))
    ) WHERE rn = 1 AND rec_value IS NOT NULL AND rec_value <> ''"""


def _int_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


_TIME_SQL = """CASE WHEN regexp_full_match({e}, '[0-9]+') THEN epoch_ms(TRY_CAST({e} AS BIGINT))
                    ELSE try_strptime({e}, '%Y-%m-%d %H:%M:%S') END"""

_SHOP_CTES = f"""
WITH users AS (
  SELECT rec_key AS user_name, rec_value->>'address' AS address, rec_value->>'gender' AS gender,
         {_int_sql("rec_value->>'age'")} AS age, rec_offset AS last_offset, rec_time AS updated_at
  FROM ({_current_sql("shopper_log")})
), items AS (
  SELECT rec_key AS item_name, rec_value->>'address' AS address, rec_value->>'type' AS kind,
         TRY_CAST(rec_value->>'price' AS DECIMAL(18,2)) AS price, rec_offset AS last_offset, rec_time AS updated_at
  FROM ({_current_sql("goods_log")})
), orders AS (
  SELECT rec_offset, rec_key AS user_name, rec_value->>'itemName' AS item_name,
         {_int_sql("rec_value->>'quantity'")} AS quantity,
         {_TIME_SQL.format(e="(rec_value->>'transactionDate')")} AS transaction_time
  FROM purchase_log
  WHERE json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'
)"""

LOCAL_SPEND_BY_GENDER_SQL = _SHOP_CTES + """
SELECT u.gender, CAST(SUM(COALESCE(i.price, 0) * COALESCE(o.quantity, 0)) AS DECIMAL(38,2)) AS amount
FROM orders o
JOIN users u ON o.user_name = u.user_name
JOIN items i ON o.item_name = i.item_name AND u.address = i.address
WHERE o.user_name IS NOT NULL AND regexp_matches(u.address, '\\S') AND u.gender IS NOT NULL
GROUP BY u.gender
"""

PURCHASE_ENRICHMENT_SQL = _SHOP_CTES + """
SELECT o.rec_offset, o.user_name, o.item_name, o.quantity, o.transaction_time,
       u.address AS user_address, u.gender, u.age, i.address AS item_address, i.kind, i.price,
       CAST(i.price * o.quantity AS DECIMAL(29,2)) AS amount
FROM orders o
LEFT JOIN users u ON o.user_name = u.user_name
LEFT JOIN items i ON o.item_name = i.item_name
"""

SHOPPER_SNAPSHOT_SQL = _SHOP_CTES + "SELECT * FROM users"

GOODS_SNAPSHOT_SQL = _SHOP_CTES + "SELECT * FROM items"

RECORD_EVENT_TIMES_SQL = f"""
SELECT 'users' AS topic, rec_offset, TIMESTAMP '{USERS_EVENT_TIME}' AS event_time FROM shopper_log
UNION ALL
SELECT 'items', rec_offset, TIMESTAMP '{ITEMS_EVENT_TIME}' FROM goods_log
UNION ALL
SELECT 'orders', rec_offset,
       COALESCE(CASE WHEN json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'
                     THEN {_TIME_SQL.format(e="(rec_value->>'transactionDate')")} END,
                TIMESTAMP '{ORDERS_FALLBACK_TIME}')
FROM purchase_log
"""

ORDER_ARRIVAL_DELAY_SQL = _SHOP_CTES + """
SELECT o.rec_offset, o.user_name, o.transaction_time, p.rec_time,
       (epoch_us(p.rec_time) - epoch_us(o.transaction_time)) / 1000000.0 AS delay_seconds,
       (epoch_us(p.rec_time) - epoch_us(o.transaction_time)) / 1000000.0 > 600 AS late
FROM orders o JOIN purchase_log p USING (rec_offset)
WHERE o.transaction_time IS NOT NULL
"""


def _java_hash_sql(expr: str) -> str:
    """String.hashCode of ``expr`` as an unsigned 32-bit value, over UTF-16 code units
    (a code point above U+FFFF counts as its surrogate pair)."""
    return f"""list_reduce(
    list_transform(list_filter(string_split({expr}, ''), lambda c: c <> ''), lambda c: unicode(c)),
    lambda acc, u: CASE WHEN u > 65535
        THEN ((acc * 31 + (55296 + ((u - 65536) // 1024))) % 4294967296 * 31
              + (56320 + ((u - 65536) % 1024))) % 4294967296
        ELSE (acc * 31 + u) % 4294967296 END,
    0::BIGINT)"""


KEYED_PARTITIONS_SQL = f"""
SELECT rec_offset, rec_key,
       CAST(COALESCE(({_java_hash_sql("rec_key")}) % 2147483648 % 4, 0) AS INTEGER) AS partition
FROM shopper_log
"""

REKEY_BY_ITEM_SQL = f"""
SELECT rec_offset, rec_value->>'itemName' AS item_name,
       CAST(({_java_hash_sql("(rec_value->>'itemName')")}) % 2147483648 % 4 AS INTEGER) AS partition,
       rec_value AS value
FROM purchase_log
WHERE json_valid(rec_value) AND json_type(rec_value) = 'OBJECT' AND json_type(rec_value, '$.itemName') = 'VARCHAR'
"""

MERGED_PROFILES_SQL = f"""
WITH recs AS (
  SELECT rec_key, rec_offset, rec_value, (rec_value IS NULL OR rec_value = '') AS is_del
  FROM shopper_log
  WHERE rec_key IS NOT NULL
    AND (rec_value IS NULL OR rec_value = '' OR (json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'))
), per_key AS (
  SELECT rec_key, max(CASE WHEN is_del THEN rec_offset END) AS deleted_at,
         max(CASE WHEN NOT is_del THEN rec_offset END) AS patched_at
  FROM recs GROUP BY rec_key
), alive AS (
  SELECT rec_key, deleted_at FROM per_key WHERE patched_at > COALESCE(deleted_at, -1)
), entries AS (
  SELECT r.rec_key, r.rec_offset, r.rec_value, unnest(json_keys(r.rec_value)) AS field
  FROM recs r JOIN alive a USING (rec_key)
  WHERE NOT r.is_del AND r.rec_offset > COALESCE(a.deleted_at, -1)
), latest AS (
  SELECT rec_key, field,
         json_extract_string(rec_value, '$."' || field || '"') AS value
  FROM entries
  QUALIFY row_number() OVER (PARTITION BY rec_key, field ORDER BY rec_offset DESC) = 1
)
SELECT a.rec_key AS user_name,
       max(CASE WHEN l.field = 'address' THEN l.value END) AS address,
       max(CASE WHEN l.field = 'gender' THEN l.value END) AS gender,
       {_int_sql("max(CASE WHEN l.field = 'age' THEN l.value END)")} AS age,
       COALESCE(map_from_entries(list(struct_pack(k := l.field, v := l.value))
                FILTER (WHERE l.field NOT IN ('name', 'address', 'gender', 'age'))), MAP {{}}) AS extra
FROM alive a LEFT JOIN latest l USING (rec_key)
GROUP BY a.rec_key
"""

ITEM_DAILY_REVENUE_SQL = f"""
WITH sold AS (
  SELECT DISTINCT rec_value FROM purchase_log
  WHERE json_valid(rec_value) AND json_type(rec_value) = 'OBJECT' AND json_type(rec_value, '$.itemName') = 'VARCHAR'
), o AS (
  SELECT row_number() OVER () AS n, rec_value->>'itemName' AS item_name,
         {_TIME_SQL.format(e="(rec_value->>'transactionDate')")} AS sold_at,
         {_int_sql("rec_value->>'quantity'")} AS quantity
  FROM sold
), g AS (
  SELECT rec_key, rec_time, rec_offset, TRY_CAST(rec_value->>'price' AS DECIMAL(18,2)) AS price FROM (
    SELECT rec_key, rec_time, rec_offset, NULLIF(rec_value, '') AS rec_value FROM goods_log
    WHERE rec_value IS NULL OR rec_value = '' OR (json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'))
), p AS (
  SELECT n, arg_max(struct_pack(price := price), (rec_time, rec_offset)).price AS price
  FROM o JOIN g ON rec_key = item_name AND rec_time::TIMESTAMP <= sold_at GROUP BY n
)
SELECT CAST(sold_at AS DATE) AS sale_date, item_name, count(*) AS orders,
       CAST(sum(COALESCE(quantity, 0)) AS BIGINT) AS quantity,
       CAST(sum(COALESCE(price * quantity, 0)) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE price IS NULL) AS unpriced
FROM o LEFT JOIN p USING (n) WHERE sold_at IS NOT NULL GROUP BY ALL
"""

PROFILE_HISTORY_SQL = f"""
WITH r AS (
  SELECT rec_key, rec_time, rec_offset, NULLIF(rec_value, '') AS value FROM shopper_log
  WHERE rec_key IS NOT NULL AND (rec_value IS NULL OR rec_value = '' OR (json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'))
  QUALIFY row_number() OVER (PARTITION BY rec_key, rec_time ORDER BY rec_offset DESC) = 1
), s AS (
  SELECT rec_key, rec_time, value IS NOT NULL AS present, value->>'address' AS address, value->>'gender' AS gender,
         {_int_sql("(value->>'age')")} AS age FROM r
), c AS (
  SELECT * FROM s WINDOW w AS (PARTITION BY rec_key ORDER BY rec_time) QUALIFY (present, address, gender, age)
    IS DISTINCT FROM (COALESCE(lag(present) OVER w, false), lag(address) OVER w, lag(gender) OVER w, lag(age) OVER w)
), p AS (SELECT *, lead(rec_time) OVER (PARTITION BY rec_key ORDER BY rec_time) AS valid_to FROM c)
SELECT rec_key AS user_name, address, gender, age, rec_time AS valid_from, valid_to FROM p WHERE present
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT rec_key AS shopper, rec_value->>'itemName' AS item_name FROM purchase_log
           WHERE rec_key IS NOT NULL AND json_valid(rec_value) AND json_type(rec_value) = 'OBJECT'
             AND json_type(rec_value, '$.itemName') = 'VARCHAR'),
p AS (SELECT x.item_name, y.item_name AS other_item, count(*) AS shoppers
      FROM b x JOIN b y ON x.shopper = y.shopper AND x.item_name <> y.item_name GROUP BY ALL HAVING count(*) > 1)
SELECT item_name, row_number() OVER (PARTITION BY item_name ORDER BY shoppers DESC, other_item) AS rank, other_item, shoppers
FROM p QUALIFY rank <= 10
"""
