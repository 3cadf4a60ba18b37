"""Stock allocation: serve each region's demands in order from its stock lots.

The rule, applied per region as if visiting candidate rows one by one
(demands by ascending ``(order_id, sku)`` in binary order; within a demand,
its pool's lots by ascending ``lot_seq``):

* a demand's outstanding amount starts at its quantity; at 0 or below the
  row gets nothing;
* each non-NULL scancode of a region has one counter, shared by every pool
  of the region; a NULL-scancode lot and a lot-less demand have their own;
* an unset counter takes the stock of the first row that reaches it; a
  counter at 0 or below gives nothing; otherwise the row takes
  ``min(outstanding, counter)`` and both decrease;
* a NULL counter (NULL stock, or no lot at all) is unlimited.

A demand still outstanding after its pool's lots gets a shortage row on the
pool's last lot.

**Independent pools** (no scancode shared with another stock SKU) are solved
set-wise.  Positive demands are laid end to end as intervals
``[d_lo, d_hi)`` and lots as ``[s_lo, s_hi)`` (a repeated scancode adds no
length, a NULL-stock lot is unbounded and hides later lots); a demand takes
from a lot the length of their overlap.  Two intervals overlap exactly when
one starts inside the other, so the overlapping pairs are found by two
as-of lookups over one sorted event list -- never by pairing every demand
with every lot.  Running sums and lookups are two-level
(:mod:`lotwise.operators.running`), so a best-selling pool is spread over
many tasks.

**Linked pools** (pools of one region sharing a scancode) interact through
their shared counters in demand order, which is inherently sequential.
Each connected component runs the rule within one Python task, but only for the
demands that can still change a counter.  Once a pool has asked for more than
all finite stock of its component, its lots up to the first unlimited one are
empty for good: later demands draw from that lot in full, or are short in
full, and are settled by a join.  A task so holds at most as many demands as
the component has units of finite stock and pools.

What the demands of a pool need to know of it (its last lot, supply,
component) is one row per pool, attached once by a join that salts a
best-selling pool; no other step joins on the pool.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.config import CANDIDATE_COLUMNS
from lotwise.operators import sequential
from lotwise.operators.components import connected_components
from lotwise.operators.joins import join_dimension
from lotwise.operators.running import running_aggregate
from lotwise.session import pin

POOL = ("region", "stock_sku")

# A pool with more demand or lot rows than this is split into range chunks
# for its running sums instead of being handled by one task.
MAX_TASK_ROWS = 2_000_000

# The per-component rule travels to executors by value, so they need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sequential)


def lots_of(stock: DataFrame) -> DataFrame:
    """Stock rows as lots of a pool; NULL stock SKUs form no pool."""
    return stock.where(F.col("stock_sku").isNotNull()).select(
        "region", "stock_sku", F.col("seq").alias("lot_seq"), "scancode", "mrp", "stock"
    )


def routed_demand(demand: DataFrame) -> DataFrame:
    """Demand rows with a stock region (see ``route``)."""
    return demand.where(F.col("region").isNotNull())


# ---------------------------------------------------------------------------
# Linked pools


def linked_pool_components(stock: DataFrame) -> DataFrame:
    """Group each region's pools that share non-NULL scancodes, transitively.

    One row per pool (region, non-NULL stock_sku): ``component`` is the
    smallest stock_sku of its connected set and ``pools`` the set's size.
    Every pool links to the smallest pool of each of its scancodes, so no
    scancode emits all pairs of its pools.
    """
    known = stock.where(F.col("stock_sku").isNotNull())
    pools = known.select(*POOL).distinct()
    codes = known.where(F.col("scancode").isNotNull()).select("region", "scancode", "stock_sku").distinct()
    lowest = codes.groupBy("region", "scancode").agg(F.min("stock_sku").alias("_lowest"))
    links = (
        codes.join(lowest, ["region", "scancode"])
        .where("stock_sku <> _lowest")
        .select(F.struct(*POOL).alias("a"), F.struct("region", F.col("_lowest").alias("stock_sku")).alias("b"))
    )
    labels = connected_components(links, "a", "b").select("node.*", F.col("component.stock_sku").alias("component"))
    with_label = pools.join(labels, list(POOL), "left").withColumn(
        "component", F.coalesce("component", "stock_sku")
    )
    sizes = with_label.groupBy("region", "component").agg(F.count(F.lit(1)).alias("pools"))
    return pin(
        with_label.join(sizes, ["region", "component"]).select(
            "region", "stock_sku", "component", F.col("pools").cast("bigint")
        )
    )


# ---------------------------------------------------------------------------
# Set-wise allocation of independent pools


def _lot_intervals(lots: DataFrame, chunked: bool) -> DataFrame:
    """Each lot's stretch ``[s_lo, s_hi)`` of its pool's supply.

    ``unl`` marks a NULL-stock lot (unbounded); ``blocked`` marks lots after
    one, which no demand reaches with anything outstanding.
    """
    first_of_code = (
        lots.where(F.col("scancode").isNotNull())
        .groupBy("region", "stock_sku", "scancode")
        .agg(F.min("lot_seq").alias("_first_seq"))
    )
    lots = lots.join(first_of_code, ["region", "stock_sku", "scancode"], "left")
    repeat = F.col("_first_seq").isNotNull() & (F.col("lot_seq") != F.col("_first_seq"))
    lots = lots.withColumns(
        {
            "len": F.when(repeat | F.col("stock").isNull(), F.lit(0)).otherwise(
                F.greatest(F.col("stock"), F.lit(0))
            ),
            "unl": F.when(~repeat & F.col("stock").isNull(), F.lit(1)).otherwise(F.lit(0)),
        }
    ).drop("_first_seq")
    ran = running_aggregate(
        lots, POOL, ["lot_seq"], {"_cum_len": ("sum", "len"), "_cum_unl": ("sum", "unl")}, chunked=chunked
    )
    return ran.withColumns(
        {
            "s_hi": F.col("_cum_len"),
            "s_lo": F.col("_cum_len") - F.col("len"),
            "blocked": (F.col("_cum_unl") - F.col("unl")) > 0,
        }
    ).drop("_cum_len", "_cum_unl")


def _pool_summary(intervals: DataFrame) -> DataFrame:
    """Per pool: finite supply before any unbounded lot, and whether one exists."""
    reachable = ~F.col("blocked")
    return intervals.groupBy(*POOL).agg(
        F.coalesce(F.max(F.when(reachable, F.col("s_hi"))), F.lit(0)).alias("supply"),
        (F.max(F.when(reachable, F.col("unl"))) > 0).alias("unbounded"),
    )


def _demand_intervals(demands: DataFrame, chunked: bool) -> DataFrame:
    """Each positive demand's stretch ``[d_lo, d_hi)`` of its pool's demand."""
    ran = running_aggregate(demands, POOL, ["order_id", "sku"], {"d_hi": ("sum", "qty")}, chunked=chunked)
    return ran.withColumn("d_lo", F.col("d_hi") - F.col("qty"))


def _overlaps(dem: DataFrame, lots: DataFrame, chunked: bool) -> DataFrame:
    """Nonzero (demand, lot) allocations of independent pools, found by two
    as-of lookups: the lot holding each demand's start, and the demand
    holding each lot's start."""
    lot_struct = F.struct("s_lo", "lot_seq", "s_hi", "unl", "scancode", "mrp")
    dem_struct = F.struct("d_lo", "order_id", "sku", "d_hi")
    events = dem.select(
        *POOL, F.col("d_lo").alias("pos"), F.lit(None).cast(lot_struct_type()).alias("lot"), dem_struct.alias("dem")
    ).unionByName(
        lots.select(*POOL, F.col("s_lo").alias("pos"), lot_struct.alias("lot"), F.lit(None).cast(dem_struct_type()).alias("dem"))
    )
    looked = running_aggregate(
        events, POOL, ["pos"], {"lot_at": ("max", "lot"), "dem_at": ("max", "dem")}, peers=True, chunked=chunked
    )
    # Each event yields at most one pair: a demand start with the lot holding
    # it, or a lot start with the demand holding it (skipped when both start
    # together, which the demand side already yields).
    is_dem = F.col("dem").isNotNull()
    keep = (is_dem & F.col("lot_at").isNotNull()) | (
        F.col("lot").isNotNull()
        & F.col("dem_at").isNotNull()
        & (F.col("dem_at.d_lo") != F.col("lot.s_lo"))
    )
    pairs = looked.where(keep).select(
        *POOL,
        F.when(is_dem, F.col("dem")).otherwise(F.col("dem_at")).alias("d"),
        F.when(is_dem, F.col("lot_at")).otherwise(F.col("lot")).alias("l"),
    )
    s_hi = F.when(F.col("l.unl") == 1, F.col("d.d_hi")).otherwise(F.col("l.s_hi"))
    amount = F.least(F.col("d.d_hi"), s_hi) - F.greatest(F.col("d.d_lo"), F.col("l.s_lo"))
    return pairs.select(
        *POOL,
        F.col("d.order_id").alias("order_id"),
        F.col("d.sku").alias("sku"),
        *[F.col(f"l.{c}").alias(c) for c in sequential.LOT_COLUMNS],
        amount.alias("alloc_qty"),
    ).where(F.col("alloc_qty") > 0)


def lot_struct_type() -> T.StructType:
    return T.StructType(
        [T.StructField("s_lo", T.LongType()), T.StructField("lot_seq", T.LongType()),
         T.StructField("s_hi", T.LongType()), T.StructField("unl", T.IntegerType()),
         T.StructField("scancode", T.StringType()), T.StructField("mrp", T.DoubleType())]
    )


def dem_struct_type() -> T.StructType:
    return T.StructType(
        [T.StructField("d_lo", T.LongType()), T.StructField("order_id", T.StringType()),
         T.StructField("sku", T.StringType()), T.StructField("d_hi", T.LongType())]
    )


# ---------------------------------------------------------------------------
# Sequential allocation of linked components

_SIM_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("stock_sku", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("lot_seq", T.LongType()),
        T.StructField("scancode", T.StringType()),
        T.StructField("mrp", T.DoubleType()),
        T.StructField("alloc_qty", T.LongType()),
        T.StructField("short_qty", T.LongType()),
    ]
)


def _component_capacity(lots: DataFrame) -> DataFrame:
    """Most units a component's finite stock could ever hand out: each counter
    at the largest stock any of its rows holds, NULL stock left out."""
    counter = F.coalesce(F.col("scancode"), F.concat(F.lit("#lot:"), F.col("lot_seq").cast("string")))
    per_counter = lots.groupBy("region", "component", counter.alias("_counter")).agg(
        F.max(F.greatest(F.col("stock"), F.lit(0))).alias("_cap")
    )
    return per_counter.groupBy("region", "component").agg(F.sum("_cap").alias("capacity"))


def _allocate_linked(dem: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Allocations and shortfalls of linked components.

    ``dem`` carries each positive demand's ``d_lo`` within its own pool, the
    component's ``capacity`` and the pool's ``last_lot``.  Returns (positive
    allocations, shortfalls per demand), both with their lot.
    """
    keys = [*POOL, "order_id", "sku"]
    # The first demand beyond the capacity still runs: it shows where the rest of its pool ends up.
    undecided = F.col("d_lo") <= F.col("capacity")
    to_run = dem.where(undecided).select("region", "component", "stock_sku", "order_id", "sku", "qty")
    lot_side = lots.select("region", "component", "stock_sku", *sequential.LOT_COLUMNS, "stock")
    # Components are small and many: a task runs all of its own one after the other.
    ran = (
        to_run.unionByName(lot_side, allowMissingColumns=True)
        .select(*sequential.INPUT_COLUMNS)
        .repartition("region", "component")
        .sortWithinPartitions("region", "component")
        .mapInArrow(sequential.run_components, _SIM_SCHEMA)
    )
    ran = pin(ran)
    last = ran.where("order_id is null").select(*POOL, F.struct(*sequential.LOT_COLUMNS).alias("_rest"))
    rest = dem.where(~undecided).select(*keys, "qty", "last_lot")
    rest = join_dimension(rest, last, POOL, salt_by=["order_id", "sku"])
    served = F.col("_rest.lot_seq").isNotNull()

    def settled(rows: DataFrame, lot: str, amount: str) -> DataFrame:
        return rows.select(*keys, *[F.col(f"{lot}.{c}").alias(c) for c in sequential.LOT_COLUMNS], F.col("qty").alias(amount))

    allocs = ran.where(F.col("alloc_qty") > 0).select(*keys, *sequential.LOT_COLUMNS, "alloc_qty")
    shorts = ran.where(F.col("short_qty") > 0).select(*keys, *sequential.LOT_COLUMNS, "short_qty")
    return (
        allocs.unionByName(settled(rest.where(served), "_rest", "alloc_qty")),
        shorts.unionByName(settled(rest.where(~served), "last_lot", "short_qty")),
    )


# ---------------------------------------------------------------------------
# Public operators


class Allocation:
    """Results of one allocation run, shared by the derived outputs.

    ``allocations``: positive (demand, lot) amounts, keyed by
    (order_id, sku, lot_seq).  ``lotless``: positive demands whose pool has
    no lot, served in full without one.  ``shortages``: one row per demand
    left short, with the pool's last lot.
    """

    def __init__(
        self,
        demand: DataFrame,
        stock: DataFrame,
        components: DataFrame | None = None,
        *,
        max_task_rows: int = MAX_TASK_ROWS,
    ):
        self.demand = routed_demand(demand)
        self.lots = lots_of(stock)
        self.components = components if components is not None else linked_pool_components(stock)
        self.max_task_rows = max_task_rows
        self._solve()

    def _largest_pool(self, positive: DataFrame) -> int:
        """Rows of the largest pool, demands or lots (one small aggregate job)."""
        sizes = (
            positive.groupBy(*POOL).count().unionByName(self.lots.groupBy(*POOL).count())
            .agg(F.max("count").alias("m"))
            .collect()[0]["m"]
        )
        return int(sizes or 0)

    def _pools(self, lots: DataFrame, intervals: DataFrame) -> DataFrame:
        """One row per pool with lots: its last lot, and either the supply of
        an independent pool or the capacity of a linked pool's component."""
        last_lot = lots.groupBy(*POOL, "component", "pools").agg(F.max(F.struct(*sequential.LOT_COLUMNS)).alias("last_lot"))
        capacity = _component_capacity(lots.where(F.col("pools") > 1))
        return last_lot.join(_pool_summary(intervals), list(POOL), "left").join(capacity, ["region", "component"], "left")

    def _solve(self) -> None:
        comp = self.components.select(*POOL, "component", "pools")
        lots = join_dimension(self.lots, comp, POOL, salt_by=["lot_seq"])
        positive = self.demand.where(F.col("qty") > 0).select(*POOL, "order_id", "sku", "qty")

        # Pools that fit one task use plain windows; a larger one (a
        # best-selling product) switches every running pass to range chunks.
        chunked = self._largest_pool(positive) > self.max_task_rows
        self.chunked = chunked
        intervals = pin(_lot_intervals(lots.where(F.col("pools") == 1), chunked))
        placed = join_dimension(positive, pin(self._pools(lots, intervals)), POOL, salt_by=["order_id", "sku"])
        self.lotless = placed.where(F.col("last_lot").isNull()).select(
            *POOL, "order_id", "sku", F.lit(None).cast("bigint").alias("lot_seq"), F.col("qty").alias("alloc_qty")
        )
        # Three branches (set-wise, linked, shortages) read these intervals;
        # they are kept once (the demand beneath is already checkpointed).
        dem = pin(_demand_intervals(placed.where(F.col("last_lot").isNotNull()), chunked))
        has_linked = self.components.where(F.col("pools") > 1).limit(1).count() > 0

        event_lots = intervals.where(~F.col("blocked") & ((F.col("len") > 0) | (F.col("unl") == 1)))
        solo = dem.where(F.col("pools") == 1)
        self.allocations = _overlaps(solo, event_lots, chunked)
        shorts = solo.where(~F.col("unbounded")).select(
            *POOL,
            "order_id",
            "sku",
            *[F.col(f"last_lot.{c}").alias(c) for c in sequential.LOT_COLUMNS],
            (F.col("d_hi") - F.greatest(F.col("d_lo"), F.col("supply"))).alias("short_qty"),
        ).where(F.col("short_qty") > 0)
        if has_linked:
            linked_alloc, linked_short = _allocate_linked(dem.where(F.col("pools") > 1), lots.where(F.col("pools") > 1))
            self.allocations = self.allocations.unionByName(linked_alloc)
            shorts = shorts.unionByName(linked_short)
        self.shortages = shorts.withColumn("alloc_qty", -F.col("short_qty")).drop("short_qty")


def join_candidate_lots(demand: DataFrame, stock: DataFrame) -> DataFrame:
    """Every routed demand with every lot of its pool (left join; NULL
    stock_sku never matches).  A best-selling pool is salted across tasks."""
    dem = routed_demand(demand).select("region", "order_id", "sku", "qty", "stock_sku")
    lots = lots_of(stock)
    joined = join_dimension(dem, lots, POOL, salt_by=["order_id", "sku"])
    return joined.select("region", "order_id", "sku", "qty", "stock_sku", "lot_seq", "scancode", "mrp", "stock")


def allocate_fifo(demand: DataFrame, stock: DataFrame, allocation: Allocation | None = None) -> DataFrame:
    """Every candidate row with its allocated quantity, zeros included."""
    alloc = allocation or Allocation(demand, stock)
    cand = join_candidate_lots(demand, stock)
    got = alloc.allocations.select("order_id", "sku", "lot_seq", F.col("alloc_qty").alias("_got"))
    joined = cand.join(got, ["order_id", "sku", "lot_seq"], "left")
    lotless_amount = F.when(F.col("qty") > 0, F.col("qty")).otherwise(F.lit(0))
    alloc_qty = F.when(F.col("lot_seq").isNull(), lotless_amount).otherwise(F.coalesce("_got", F.lit(0)))
    return joined.withColumn("alloc_qty", alloc_qty.cast("bigint")).select(*CANDIDATE_COLUMNS)


def shortage_rows(demand: DataFrame, stock: DataFrame, allocation: Allocation | None = None) -> DataFrame:
    """One row per demand left short: its last candidate row, stock 0 and
    ``alloc_qty`` minus the unfilled amount."""
    alloc = allocation or Allocation(demand, stock)
    dem = routed_demand(demand).select("order_id", "sku", "qty")
    return alloc.shortages.join(dem, ["order_id", "sku"]).select(
        "region", "order_id", "sku", "qty", "stock_sku", "lot_seq", "scancode", "mrp",
        F.lit(0).cast("bigint").alias("stock"), "alloc_qty",
    )


def allocation_lines(demand: DataFrame, stock: DataFrame, allocation: Allocation | None = None) -> DataFrame:
    """Nonzero allocation rows and shortage rows, before pricing.

    Columns: region, order_id, sku, stock_sku, lot_seq, scancode, mrp,
    alloc_qty, shortage.
    """
    alloc = allocation or Allocation(demand, stock)
    filled = alloc.allocations.select(
        *POOL, "order_id", "sku", "lot_seq", "scancode", "mrp", "alloc_qty", F.lit(False).alias("shortage")
    )
    lotless = alloc.lotless.select(
        *POOL, "order_id", "sku", "lot_seq",
        F.lit(None).cast("string").alias("scancode"), F.lit(None).cast("double").alias("mrp"),
        "alloc_qty", F.lit(False).alias("shortage"),
    )
    short = alloc.shortages.select(
        *POOL, "order_id", "sku", "lot_seq", "scancode", "mrp", "alloc_qty", F.lit(True).alias("shortage")
    )
    return filled.unionByName(lotless).unionByName(short)


def union_lines(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)
