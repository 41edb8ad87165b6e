"""Buyers behind several visitor ids, who share orders directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpath.operators.timeline import USER
from clickpath.plans.storage import write_table


def ordering_visitors(purchases: DataFrame) -> DataFrame:
    """Distinct visitor and order pairs; ``transaction_id`` is NULL for rows that name no order.

    ``purchases`` is :func:`clickpath.operators.orders.purchase_rows`.
    """
    order = F.when(F.col("names_order"), F.col("transaction_id"))
    return purchases.where(F.col(USER).isNotNull()).select(USER, order.alias("transaction_id")).distinct()


def buyer_of_each_visitor(pairs: DataFrame, run_dir: str) -> DataFrame:
    """The least visitor id that each visitor reaches through shared orders, as ``buyer_id``.

    Each round hands the least id known among an order's visitors to all of them,
    and then follows that id to the one it knows itself, so that long chains
    shorten geometrically.  Rounds go on until nothing changes.  Only orders with
    several visitors take part, and every round is stored, so a lost executor
    costs no more than one.
    """
    orders = pairs.where("transaction_id IS NOT NULL").groupBy("transaction_id")
    shared = orders.agg(F.min(USER).alias("least"), F.max(USER).alias("greatest")).where("least < greatest")
    links = write_table(pairs.join(shared, "transaction_id").select(USER, "transaction_id"), f"{run_dir}/links")
    known = write_table(links.select(USER, F.col(USER).alias("buyer_id")).distinct(), f"{run_dir}/round-0")
    rounds, changed = 0, links.limit(1).count()
    while changed:
        rounds += 1
        of_order = links.join(known, USER).groupBy("transaction_id").agg(F.min("buyer_id").alias("buyer_id"))
        nearer = write_table(
            links.join(of_order, "transaction_id").groupBy(USER).agg(F.min("buyer_id").alias("near")),
            f"{run_dir}/near-{rounds}",
        )
        further = nearer.select(F.col(USER).alias("near"), F.col("near").alias("buyer_id"))
        found = write_table(nearer.join(further, "near").select(USER, "buyer_id"), f"{run_dir}/round-{rounds}")
        changed = found.join(known, [USER, "buyer_id"], "left_anti").limit(1).count()
        known = found
    return known


def buyer_identities(pairs: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every visitor with its buyer, the buyer's number of visitor ids, and its orders.

    ``buyers`` is :func:`buyer_of_each_visitor`; visitors that share no order are
    buyers of their own.
    """
    buyer = F.coalesce("buyer_id", USER)
    rows = pairs.join(buyers, USER, "left").withColumn("buyer_id", buyer)
    visitors = rows.groupBy("buyer_id", USER).count().groupBy("buyer_id").agg(F.count("*").alias("visitors"))
    orders = rows.groupBy("buyer_id", "transaction_id").count().groupBy("buyer_id")
    totals = visitors.join(orders.agg(F.count("transaction_id").alias("orders")), "buyer_id")
    return rows.select(USER, "buyer_id").distinct().join(totals, "buyer_id").select(
        USER, "buyer_id", "visitors", "orders"
    )
