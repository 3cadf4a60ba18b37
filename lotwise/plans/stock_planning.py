"""What stock does over time and across regions: daily replay, transfers, expiry and reorders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import REGION_ORDER
from lotwise.functions import route_region
from lotwise.operators.allocation import Allocation
from lotwise.operators.demand import enriched_demand, exclude_centre, listing_units, route, unbilled_shipments
from lotwise.operators.expiry import allocate_by_expiry
from lotwise.operators.joins import join_dimension
from lotwise.plans.billing import BillingRun
from lotwise.plans.reports import lot_remaining_stock, pool_shortage_summary
from lotwise.session import materialize


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def daily_stock_replay(inputs: dict[str, DataFrame]) -> DataFrame:
    """On which day each stock pool runs short, had shipments been billed day by day.

    Each day's demand comes from that day's unbilled shipments alone.  Days
    follow one another on the same stock: what a day takes is gone for the
    next, and units left short are not tried again.  One row per day, region
    and warehouse SKU with demand.
    """
    unbilled = unbilled_shipments(inputs["shipments"], inputs["billed"])
    dated = unbilled.select("seq", "order_id", "sku", "qty", "fc", utc_date(F.col("shipment_date")).alias("day"))
    demand = enriched_demand(dated, inputs["products"], inputs["b2c"], inputs["b2b"], inputs["order_lines"], by=["day"])
    # Demand is served by order id: with the day in front, all of one day comes before the next.
    in_time = F.concat(F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit("")), F.lit(" "), F.col("order_id"))
    routed = materialize(route(demand).withColumn("order_id", in_time))
    run = Allocation(routed, inputs["stock"])
    totals = pool_shortage_summary(routed, run.allocations, run.lotless, run.shortages, by=["day"])
    return totals.select("day", "region", "stock_sku", "demand_units", "allocated_units", "short_units")


def transfer_needs(allocation: Allocation) -> DataFrame:
    """Units per region and warehouse SKU that the region's own stock could not fill."""
    short = allocation.shortages.select("region", "stock_sku", (-F.col("alloc_qty")).alias("units"))
    without = allocation.lotless.select("region", "stock_sku", F.col("alloc_qty").alias("units"))
    return short.unionByName(without).where("stock_sku is not null").groupBy("region", "stock_sku").agg(F.sum("units").alias("units"))


def transfer_surplus(stock: DataFrame, allocation: Allocation) -> DataFrame:
    """Units per region and warehouse SKU left on lots that no other stock row of the region shares."""
    rows = stock.where("scancode is not null").groupBy("region", "scancode").agg(F.count(F.lit(1)).alias("rows"))
    shared = rows.where("rows > 1").select("region", "scancode")
    left = lot_remaining_stock(stock, allocation.allocations).where("stock_sku is not null and remaining > 0")
    free = left.join(shared, ["region", "scancode"], "left_anti")
    return free.groupBy("region", "stock_sku").agg(F.sum("remaining").alias("units"))


def plan_transfers(needs: DataFrame, surplus: DataFrame, regions: tuple[str, ...] = REGION_ORDER) -> DataFrame:
    """Moves of surplus stock between regions that fill as many needs as there are units for.

    ``needs`` and ``surplus`` hold ``region``, ``stock_sku`` and ``units``, one
    row for each.  Per warehouse SKU, needs are filled in the order of
    ``regions``, from surpluses in the same order: laid end to end, a region
    sends another the stretch that both cover.  Rows of other regions and
    without a SKU take no part.
    """
    sides = needs.withColumn("side", F.lit("need")).unionByName(surplus.withColumn("side", F.lit("surplus")))

    def units(side: str, region: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("side") == side) & (F.col("region") == region), F.col("units"))), F.lit(0))

    per_sku = sides.where("stock_sku is not null").groupBy("stock_sku").agg(
        *[units(side, region).alias(f"{side}_{i}") for side in ("need", "surplus") for i, region in enumerate(regions)]
    )

    def stretch(side: str, i: int) -> tuple[Column, Column]:
        start = sum((F.col(f"{side}_{k}") for k in range(i)), F.lit(0))
        return start, start + F.col(f"{side}_{i}")

    moves = []
    for i, giver in enumerate(regions):
        for k, taker in enumerate(regions):
            (have, have_end), (need, need_end) = stretch("surplus", i), stretch("need", k)
            moved = F.least(have_end, need_end) - F.greatest(have, need)
            moves.append(F.struct(F.lit(giver).alias("from_region"), F.lit(taker).alias("to_region"), moved.cast("long").alias("units")))
    return per_sku.select("stock_sku", F.explode(F.array(*moves)).alias("move")).select("stock_sku", "move.*").where("units > 0")


def expiry_allocation(run: BillingRun, receipts: DataFrame) -> DataFrame:
    """Allocation of a run's demand by expiry; a demand ships when its first unbilled shipment did."""
    unbilled = unbilled_shipments(run.inputs["shipments"], run.inputs["billed"])
    shipped = unbilled.groupBy("order_id", "sku").agg(F.min(F.struct("seq", "shipment_date")).getField("shipment_date").alias("shipped_at"))
    return allocate_by_expiry(run.routed.join(shipped, ["order_id", "sku"]), run.inputs["stock"], receipts)


def recent_sales(shipments: DataFrame, products: DataFrame, days: int) -> DataFrame:
    """Stock units sold per region and warehouse SKU in the last ``days`` days of the report, billed or not."""
    kept = exclude_centre(shipments).withColumn("day", utc_date(F.col("shipment_date")))
    latest = kept.agg(F.max("day")).first()[0]
    first = kept.groupBy("shipment_item_id").agg(F.min(F.struct("seq", "sku", "qty", "fc", "day")).alias("sale")).select("sale.*")
    recent = first.where(F.col("day") > F.date_sub(F.lit(latest).cast("date"), days))
    # Summed per listing first, so that a best-selling one is a few rows where its pack size is attached.
    sold = recent.groupBy(route_region("fc").alias("region"), "sku").agg(F.sum("qty").alias("sold"))
    packs = listing_units(products).select("sku", "moq", "stock_sku")
    return join_dimension(sold, packs, ["sku"]).select("region", "stock_sku", (F.col("sold") * F.col("moq")).alias("units"))


def reorder_plan(run: BillingRun, days: int = 28) -> DataFrame:
    """Units to buy per region and warehouse SKU: unfilled now, and ``days`` more days at the recent rate.

    What the run leaves in stock is taken off.  Pools with a lot of unknown
    stock are left out, as are those that need nothing.
    """
    stock = run.inputs["stock"]
    left = lot_remaining_stock(stock, run.allocation.allocations).where("remaining > 0")
    sides = {
        "sold_units": recent_sales(run.inputs["shipments"], run.inputs["products"], days),
        "unfilled_units": transfer_needs(run.allocation),
        "left_units": left.select("region", "stock_sku", F.col("remaining").alias("units")),
        "unknown": stock.where("stock is null").select("region", "stock_sku", F.lit(1).cast("long").alias("units")),
    }
    parts = [rows.select("region", "stock_sku", F.lit(side).alias("side"), "units") for side, rows in sides.items()]
    rows = reduce(DataFrame.unionByName, parts).where("region is not null and stock_sku is not null")
    total = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("units"))), F.lit(0)).cast("long").alias(side)
    pools = rows.groupBy("region", "stock_sku").agg(*[total(side) for side in sides])
    order = F.col("sold_units") + F.col("unfilled_units") - F.col("left_units")
    return pools.where("unknown = 0").withColumn("order_units", order).drop("unknown").where("order_units > 0")
