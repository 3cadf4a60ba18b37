"""Checks on what a billing run did with the money and the units it was given."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import route_region
from lotwise.operators.demand import billable_amounts, exclude_centre, listing_units
from lotwise.operators.joins import join_dimension
from lotwise.plans.billing import BillingRun

ITEM = ("order_id", "sku")


def trace_order_revenue(run: BillingRun) -> DataFrame:
    """Where the money of every shipped order item ends, one row per order and SKU.

    ``outcome`` is the first that holds: ``clean``, ``part_clean`` or ``error``
    by the item's priced lines; ``unrouted`` or ``no_units`` for demand that
    never reached the stock; ``billed`` by an earlier run; ``excluded`` with
    its centre; ``not_shipped``.  An item billed in part counts as due.
    """
    t = run.inputs

    def fact(rows: DataFrame, name: Column | str) -> DataFrame:
        known = rows.where("order_id is not null and sku is not null")
        return known.select(*ITEM, F.lit(None).cast("double").alias("net_amt"), (F.lit(name) if isinstance(name, str) else name).alias("fact"))

    demand = F.when(route_region("fc").isNull(), "unrouted").when(F.col("qty") <= 0, "no_units")
    facts = [
        billable_amounts(t["order_lines"]).select(*ITEM, "net_amt", F.lit("ordered").alias("fact")),
        fact(run.lines, F.col("outcome")),
        fact(run.demand, demand),
        fact(t["billed"], "billed"),
        fact(t["shipments"], "shipped"),
    ]
    # All sides meet in one grouping, which keeps a handful of flags per item.
    rows = facts[0]
    for other in facts[1:]:
        rows = rows.unionByName(other)
    has = lambda name: F.coalesce(F.max(F.col("fact") == name), F.lit(False)).alias(name)
    names = ("ordered", "clean", "error", "unrouted", "no_units", "billed", "shipped")
    items = rows.groupBy(*ITEM).agg(F.max("net_amt").alias("net_amt"), *[has(name) for name in names])
    outcome = (
        F.when(F.col("clean") & F.col("error"), "part_clean")
        .when(F.col("clean"), "clean")
        .when(F.col("error"), "error")
        .when(F.col("unrouted"), "unrouted")
        .when(F.col("no_units"), "no_units")
        .when(F.col("billed"), "billed")
        .when(F.col("shipped"), "excluded")
        .otherwise("not_shipped")
    )
    return items.where("ordered").select(*ITEM, "net_amt", outcome.alias("outcome"))


def audit_billed_units(inputs: dict[str, DataFrame], demand: DataFrame) -> DataFrame:
    """Items for which a run bills other units than were shipped and not yet billed.

    Repeated exports of a shipment, listing or order line count once in
    ``due_units`` (stock units still to bill, negative if the ledger holds
    more than was shipped), while ``run_units`` is what ``demand`` asks for.
    """
    kept = exclude_centre(inputs["shipments"]).where("order_id is not null and sku is not null")
    exported = kept.groupBy(*ITEM, "shipment_item_id").agg(F.min(F.struct("seq", "qty")).getField("qty").alias("qty"))
    shipped = exported.groupBy(*ITEM).agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("shipped_units"))
    # A ledger row belongs to an item that shipped at the same time; its copies share one reference.
    entries = inputs["billed"].join(kept.select(*ITEM, "shipment_date"), [*ITEM, "shipment_date"], "left_semi")
    entries = entries.groupBy(*ITEM, "fulfilment_ref").agg(F.max("qty").alias("qty"))
    ledger = entries.groupBy(*ITEM).agg(F.sum("qty").alias("ledger_units"))

    rows = shipped.join(ledger, list(ITEM), "left").join(demand.select(*ITEM, F.col("qty").alias("run_units")), list(ITEM), "left")
    rows = join_dimension(rows, listing_units(inputs["products"]).select("sku", F.col("moq").alias("pack")), ["sku"], salt_by=["order_id"])
    rows = rows.fillna(0, ["ledger_units", "run_units"])
    due = F.coalesce((F.col("shipped_units") - F.col("ledger_units")) * F.col("pack"), F.lit(0))
    counted = rows.withColumn("due_units", due).where("run_units <> due_units")
    return counted.select(*ITEM, *[F.col(c).cast("long") for c in ("shipped_units", "ledger_units", "pack", "due_units", "run_units")])
