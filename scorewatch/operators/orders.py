"""Order service analytics: entity lookups, validation, pricing and gapless order ids.

Lookups are equi-joins against the user and product tables; Spark's adaptive
execution broadcasts a side only when its measured size is under the
broadcast threshold, and splits a hot user's partition when one user sends a
large share of the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.ranking import rank_rows


def lookup_by_key(keys: DataFrame, table: DataFrame, key: str = "id") -> DataFrame:
    """Each distinct key of `keys` with `found` and the table's columns (null when not found).

    Works for any keyed table (users, products, orders, tasks); the table's
    key is expected to be unique.  `left_semi` and `left_anti` joins on the
    same key give the found and missing keys alone.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    found = table.withColumnRenamed(key, "_key").withColumn("_found", F.lit(True))
    joined = wanted.join(found, wanted[key] == found["_key"], "left")
    return joined.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_key", "_found")


def entity_lookup(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """One row per distinct user id and product id named by the requests, with what the lookup finds."""
    user_ids = requests.select(F.col("user_id").alias("id"))
    product_ids = requests.select(F.col("product_id").alias("id"))
    user_rows = lookup_by_key(user_ids, users.select("id", "name", "email")).select(
        F.lit("user").alias("kind"),
        "id",
        "found",
        "name",
        "email",
        F.lit(None).cast("decimal(18,2)").alias("price_usd"),
        F.lit(None).cast("boolean").alias("in_stock"),
    )
    product_rows = lookup_by_key(product_ids, products.select("id", "name", "price_usd", "in_stock")).select(
        F.lit("product").alias("kind"),
        "id",
        "found",
        "name",
        F.lit(None).cast("string").alias("email"),
        "price_usd",
        "in_stock",
    )
    return user_rows.unionByName(product_rows)


def validate_orders(requests: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Add `accepted` and `reason`: unknown user, then unknown product, then out of stock; first failure wins.

    Quantities are not checked; the product's price and stock flag are kept
    for pricing.
    """
    u = users.select(F.col("id").alias("_uid")).distinct()
    p = products.select(F.col("id").alias("_pid"), F.col("price_usd").alias("_price"), F.col("in_stock").alias("_stock"))
    joined = requests.join(u, requests["user_id"] == u["_uid"], "left").join(p, requests["product_id"] == p["_pid"], "left")
    reason = (
        F.when(F.col("_uid").isNull(), F.format_string("user %d does not exist", F.col("user_id")))
        .when(F.col("_pid").isNull(), F.format_string("product %d does not exist", F.col("product_id")))
        .when(~F.coalesce(F.col("_stock"), F.lit(False)), F.format_string("product %d is out of stock", F.col("product_id")))
    )
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("_uid", "_pid", "_stock")


def price_orders(validated: DataFrame) -> DataFrame:
    """Accepted requests with quantity (1 when not given), unit price and total = price * quantity, exact in decimal."""
    qty = F.coalesce(F.col("quantity"), F.lit(1)).cast("int")
    total = (F.col("_price") * qty.cast("decimal(10,0)")).cast("decimal(18,2)")
    return validated.where(F.col("accepted")).select(
        "seq",
        "user_id",
        "product_id",
        qty.alias("quantity"),
        F.col("_price").cast("decimal(18,2)").alias("unit_price_usd"),
        total.alias("total_usd"),
        *[c for c in ("requested_at",) if c in validated.columns],
    )


def sales_report(validated: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units, revenue and buyers per UTC day and product, and what was asked for while it was out of stock.

    Requests refused because the user or product is unknown count nowhere.  A missing quantity is 1; others count as
    they are, so returns (negative quantities) lower the revenue.
    """
    sold, refused = F.col("accepted"), ~F.col("accepted")
    quantity = F.coalesce("quantity", F.lit(1))
    money = (F.col("_price") * quantity.cast("decimal(10,0)")).cast("decimal(18,2)")

    def total(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    counted = validated.where(sold | F.col("reason").endswith("is out of stock"))
    days = counted.groupBy(F.to_date("requested_at").alias("day"), "product_id").agg(
        F.count_if(sold).alias("orders"),
        total(sold, quantity).cast("long").alias("units"),
        total(sold, money).cast("decimal(28,2)").alias("revenue_usd"),
        F.count_distinct(F.when(sold, F.col("user_id"))).alias("buyers"),
        F.count_if(refused).alias("refused_orders"),
        total(refused, money).cast("decimal(28,2)").alias("lost_usd"),
    )
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return days.join(names, "product_id").select(
        "day", "product_id", "product_name", "orders", "units", "revenue_usd", "buyers", "refused_orders", "lost_usd")


def assign_ids(accepted: DataFrame, start_after: int = 0, order_col: str = "seq", out: str = "order_id") -> DataFrame:
    """Gapless ids start_after + 1, start_after + 2, ... in `order_col` order, computed without a single-task window."""
    ranked = rank_rows(accepted, [order_col], [], "_rank")
    return ranked.withColumn(out, F.col("_rank") + F.lit(start_after)).drop("_rank")
