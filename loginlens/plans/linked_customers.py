"""Customer accounts linked by the devices they share: account farms and takeover rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions.text import starts_text
from loginlens.operators.components import smallest_connected
from loginlens.operators.reuse import materialize
from loginlens.sources.tables import read_table


def linked_groups(events: DataFrame) -> DataFrame:
    """One row per customer: its group's smallest customer id, and the group's customers and devices.

    ``events`` needs ``cust_id`` and ``visitor_id`` (the device).  Customers
    seen with one device belong together, as do all that are linked through
    others.  Unknown customers (NULL, ``'#'``) and service accounts are left
    out; a customer without a known device is a group of its own.

    A device's customers are each linked to the smallest of them, which gives
    as many links as customers, however many share the device.
    """
    known = (F.col("cust_id") != "#") & ~starts_text("cust_id", "EAP")
    device = F.when(F.col("visitor_id") != "#", F.col("visitor_id"))
    seen = materialize(events.where(known).select("cust_id", device.alias("device")).distinct())
    pairs = seen.where(F.col("device").isNotNull())
    devices = materialize(pairs.groupBy("device").agg(F.min("cust_id").alias("first_cust")))
    links = smallest_connected(pairs.join(devices, "device").select("cust_id", "first_cust"))

    def grouped(rows: DataFrame, customer: str) -> DataFrame:
        parents = links.select(F.col("node").alias(customer), "parent")
        return rows.join(parents, customer, "left").withColumn("group_id", F.coalesce("parent", customer)).drop("parent")

    customers = grouped(seen.select("cust_id").distinct(), "cust_id")
    # All customers of a device are in one group, so each device counts once, where its first customer is.
    sizes = (
        customers.select("group_id", F.lit(1).alias("customer"), F.lit(0).alias("device"))
        .unionByName(grouped(devices, "first_cust").select("group_id", F.lit(0).alias("customer"), F.lit(1).alias("device")))
        .groupBy("group_id")
        .agg(F.sum("customer").alias("customers"), F.sum("device").alias("devices"))
    )
    return customers.join(sizes, "group_id").select("cust_id", "group_id", "customers", "devices")


def linked_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of customers that share devices, over the whole event log."""
    return linked_groups(read_table(spark, tables_dir, "auth_events"))
