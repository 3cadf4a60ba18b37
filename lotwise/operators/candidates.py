"""Allocation over a caller's own table of candidate rows.

The table has one row for each demand and lot that may serve it, with any
column names and any further columns.  Demands that list the same lots form a
pool; pools and demands then go through the set-wise allocation, and the
amounts return to the rows they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.operators.allocation import Allocation
from lotwise.session import materialize


def _sortable(value: Column) -> Column:
    """Text that sorts like ``value`` in binary order, NULL first and apart from empty text."""
    return F.when(value.isNull(), F.lit("")).otherwise(F.concat(F.lit("="), value.cast("string")))


def allocate_stock(
    candidates: DataFrame,
    *,
    order_col: str = "order_id",
    sku_col: str = "sku",
    required_col: str = "qty",
    available_col: str = "stock",
    scancode_col: str = "scancode",
    lot_order_col: str = "lot_seq",
    region_col: str = "region",
    allocated_col: str = "alloc_qty",
    shortage_col: str = "shortage",
) -> DataFrame:
    """Allocate stock to the demands of ``candidates`` and return its rows with what each received.

    A demand is one value of ``region_col``, ``order_col`` and ``sku_col``;
    demands are served in that order, as text in binary order, and each draws
    from its rows by ``lot_order_col``.  Every region is allocated by itself.
    A scancode's stock is one counter for the whole region; a row without a
    scancode is a lot of its own, shared by the demands that list the same
    lots.  NULL stock never runs out.

    Returns all rows and columns as they came, with ``allocated_col`` and
    ``shortage_col`` (false) added.  Each demand left short adds a copy of its
    last row with no stock, minus the unfilled units as allocated, and the
    shortage mark set.  Other columns are never looked at.
    """
    taken = {allocated_col, shortage_col} & set(candidates.columns)
    if taken:
        raise ValueError(f"columns {sorted(taken)} exist already; name others for the result")
    # The caller's row travels as one value, so its column names can't clash with any here.
    row = candidates.select(F.struct(*[candidates[f"`{c}`"] for c in candidates.columns]).alias("row"))
    read = lambda column: F.col("row").getField(column)
    keyed = row.select(
        "row", _sortable(read(region_col)).alias("region"), _sortable(read(order_col)).alias("order_id"), _sortable(read(sku_col)).alias("sku"),
        F.struct(read(lot_order_col).alias("at"), read(scancode_col).cast("string").alias("scancode"), read(available_col).cast("long").alias("stock")).alias("lot"),
    )
    demand = ["region", "order_id", "sku"]
    in_order = Window.partitionBy(*demand).orderBy("lot")
    rows = materialize(keyed.withColumn("nr", F.row_number().over(in_order)))

    lists = rows.groupBy(*demand).agg(
        F.sort_array(F.collect_list(F.struct("nr", "lot"))).alias("lots"),
        F.min(F.struct("nr", read(required_col).cast("long").alias("qty"))).getField("qty").alias("qty"),
    )
    # Two hashes of 64 bits tell the lists apart.
    pool = F.concat_ws("-", F.xxhash64("lots").cast("string"), F.xxhash64(F.lit(1), "lots").cast("string"))
    demands = materialize(lists.withColumn("stock_sku", pool))
    # Numbers increase along a list, as its lots come from one row.
    lots = materialize(
        demands.groupBy("region", "stock_sku").agg(F.any_value("lots").alias("lots"))
        .select("region", "stock_sku", F.explode("lots").alias("entry"))
        .select("region", "stock_sku", "entry.nr", "entry.lot.scancode", "entry.lot.stock", F.monotonically_increasing_id().alias("seq"))
    )
    run = Allocation(demands.drop("lots"), lots.withColumn("mrp", F.col("nr").cast("double")))

    # ``mrp`` carried each lot's place in its list through the allocation.
    place = F.col("mrp").cast("int").alias("nr")
    received = run.allocations.select(*demand, place, F.col("alloc_qty").alias("got"))
    missing = run.shortages.select(*demand, place, F.col("alloc_qty").alias("missing"))
    found = rows.join(received, [*demand, "nr"], "left").join(missing, [*demand, "nr"], "left")
    got = F.coalesce("got", F.lit(0)).cast("long")
    lines = F.when(F.col("missing").isNull(), F.array(_line(got, False))).otherwise(
        F.array(_line(got, False), _line(F.col("missing").cast("long"), True))
    )
    out = found.select("row", F.explode(lines).alias("line"))
    return out.select(
        *[
            (F.when(F.col("line.shortage"), F.lit(0).cast(field.dataType)).otherwise(read(field.name)) if field.name == available_col else read(field.name)).alias(field.name)
            for field in candidates.schema
        ],
        F.col("line.allocated").alias(allocated_col), F.col("line.shortage").alias(shortage_col),
    )


def _line(allocated: Column, shortage: bool) -> Column:
    return F.struct(allocated.alias("allocated"), F.lit(shortage).alias("shortage"))
