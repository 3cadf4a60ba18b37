"""Stock allocation by expiry: lots that expire first go out first.

A demand may only get lots that had arrived and not yet expired when it
shipped.  The lots of a pool arrive and expire at a few moments; demands that
ship between the same two of them can use the same lots.  So every pool is
divided into one pool per such period, stocked with the lots usable in it, in
the order in which they expire.  Lots usable in several periods link those
pools by a shared code, and the general allocation of linked pools does the
rest: it serves all of them in demand order from common counters.

Each lot is listed once for every period in which it is usable and that has
demand, so the work grows with the lots of a pool times its periods, not with
its demands times its lots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.allocation import POOL, Allocation, lots_of, routed_demand
from lotwise.operators.joins import join_dimension
from lotwise.session import written


def dated_lots(stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lots with ``received_at`` and ``expires_at`` of their first receipt, and their ``turn`` within the pool."""
    first = receipts.where("scancode is not null").groupBy("region", "scancode").agg(
        F.min(F.struct("seq", "received_at", "expires_at")).alias("receipt")
    )
    lots = lots_of(stock).join(first, ["region", "scancode"], "left")
    turn = F.row_number().over(Window.partitionBy(*POOL).orderBy(F.col("receipt.expires_at").asc_nulls_last(), "lot_seq"))
    return lots.select(*POOL, "lot_seq", "scancode", "mrp", "stock", "receipt.received_at", "receipt.expires_at", turn.cast("long").alias("turn"))


def allocate_by_expiry(demand: DataFrame, stock: DataFrame, receipts: DataFrame) -> DataFrame:
    """Positive allocations, and one row without a lot for each demand left short.

    ``demand`` is routed demand with ``shipped_at``; ``receipts`` give a
    region's scancodes their ``received_at`` and ``expires_at``.  A missing
    date or receipt rules no lot out.  Demands of pools without any lot give
    no row.  ``alloc_qty`` of a short demand is minus its unfilled units.
    """
    lots = written(dated_lots(stock, receipts), "dated-lots")
    moments = F.array_union(F.collect_set("received_at"), F.collect_set("expires_at"))
    pools = lots.groupBy(*POOL).agg(moments.alias("moments"))
    positive = routed_demand(demand).where("qty > 0").select(*POOL, "order_id", "sku", "qty", "shipped_at")
    # A period is named by the moment it begins; the first one has none.
    begun = F.array_max(F.filter("moments", lambda moment: moment <= F.col("shipped_at")))
    placed = written(
        join_dimension(positive, pools, POOL, "inner", salt_by=["order_id", "sku"]).withColumn("period", begun).drop("moments", "shipped_at"),
        "placed-demand",
    )

    # JSON keeps pool names apart whatever characters a SKU has.
    name = F.to_json(F.struct("stock_sku", F.unix_micros("period").alias("period")))
    periods = placed.select(*POOL, "period").distinct()
    arrived = F.col("received_at").isNull() | F.coalesce(F.col("received_at") <= F.col("period"), F.lit(False))
    expired = F.coalesce(F.col("expires_at") <= F.col("period"), F.lit(False))
    # Lots without a code get one of their own, as they may be in several periods' pools.
    code = F.when(F.col("scancode").isNull(), F.concat(F.lit("lot "), "lot_seq")).otherwise(F.concat(F.lit("code "), "scancode"))
    usable = lots.join(periods, list(POOL)).where(arrived & ~expired)
    run = Allocation(
        placed.select("region", name.alias("stock_sku"), "order_id", "sku", "qty"),
        written(usable.select("region", name.alias("stock_sku"), F.col("turn").alias("seq"), code.alias("scancode"), "mrp", "stock"), "usable-lots"),
    )

    keys = ["order_id", "sku"]
    filled = run.allocations.select(*keys, F.col("lot_seq").alias("turn"), "alloc_qty")
    short = run.shortages.select(*keys, F.lit(None).cast("long").alias("turn"), "alloc_qty")
    # Nothing in the pool was usable when these shipped.
    unserved = run.lotless.select(*keys, F.lit(None).cast("long").alias("turn"), (-F.col("alloc_qty")).alias("alloc_qty"))
    rows = filled.unionByName(short).unionByName(unserved).join(placed.select(*POOL, *keys, "qty"), keys)
    named = join_dimension(rows, lots.select(*POOL, "turn", "lot_seq", "scancode", "expires_at"), [*POOL, "turn"], salt_by=keys)
    return named.select("region", *keys, "qty", "stock_sku", "lot_seq", "scancode", "expires_at", F.col("alloc_qty").cast("long"))
