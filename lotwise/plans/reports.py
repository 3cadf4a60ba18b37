"""Reconciliation and data-quality reports around the billing job.

Each report is a DataFrame transformation over the inputs or over a
``BillingRun``; all aggregate with partial (map-side) aggregation and none
gathers a group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.config import AMOUNT_COLUMNS, REGION_ORDER, REQUIRED_COLUMNS
from lotwise.functions import is_number_text
from lotwise.operators.demand import LEDGER_KEYS, exclude_centre, unbilled_shipments
from lotwise.operators.pricing import error_flags
from lotwise.operators.running import running_aggregate

# ---------------------------------------------------------------------------
# Input quality


def amount_parse_failures(order_lines: DataFrame) -> DataFrame:
    """Amounts present but unreadable, so billed as zero: one row per
    (line seq, amount column)."""
    stacked = order_lines.select(
        "seq",
        "order_id",
        "sku",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")) for c in AMOUNT_COLUMNS])
        ).alias("_a"),
    ).select("seq", "_a.column", "order_id", "sku", "_a.raw_value")
    blank = F.col("raw_value").rlike(r"^\s*$")
    return stacked.where(F.col("raw_value").isNotNull() & ~blank & ~is_number_text("raw_value"))


def duplicate_product_skus(products: DataFrame) -> DataFrame:
    """Listing SKUs present on two or more product rows."""
    return (
        products.groupBy("sku")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("moq").alias("moq_values"),
            F.countDistinct("stock_sku").alias("stock_sku_values"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("rows") >= 2)
    )


def repeated_shipments(shipments: DataFrame) -> DataFrame:
    """Shipment lines exported more than once, and whether the copies agree."""
    content = F.struct(*[F.col(k) for k in LEDGER_KEYS])
    return (
        shipments.groupBy("shipment_item_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.min(content).eqNullSafe(F.max(content)).alias("same_content"),
        )
        .where(F.col("rows") >= 2)
    )


def multi_state_orders(b2c: DataFrame) -> DataFrame:
    """Orders whose consumer tax rows name two or more ship-to states.

    The distinct states of one order are few (bounded by the number of
    states), so collecting them per order is safe.
    """
    return (
        b2c.groupBy("order_id")
        .agg(
            F.array_sort(F.collect_set("ship_to_state")).alias("states"),
            F.min(F.struct("seq", "ship_to_state")).getField("ship_to_state").alias("first_state"),
        )
        .where(F.size("states") >= 2)
    )


def unmapped_skus(shipments: DataFrame, billed: DataFrame, products: DataFrame) -> DataFrame:
    """Shipped listing SKUs with no product row giving a pack size."""
    rows = unbilled_shipments(shipments, billed).where(F.col("sku").isNotNull())
    mapped = products.where(F.col("moq").isNotNull()).select("sku").distinct()
    per_sku = rows.groupBy("sku").agg(
        F.count(F.lit(1)).alias("shipment_rows"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("bigint").alias("units_sold"),
    )
    return per_sku.join(mapped, "sku", "left_anti")


def unkeyed_shipments(shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Unbilled shipment rows without an order id or SKU."""
    rows = unbilled_shipments(shipments, billed)
    return rows.where(F.col("order_id").isNull() | F.col("sku").isNull()).select(
        "seq", "shipment_item_id", "order_id", "sku", "qty", "fc"
    )


def _legacy_key(df: DataFrame, qty_as_float: bool) -> F.Column:
    """The text key the old ledger match used: four values run together,
    missing as ``nan``, quantities as ``1.0`` when the report had a blank one."""
    qty_text = F.when(F.col("qty").isNull(), F.lit("nan")).otherwise(
        F.concat(F.col("qty").cast("string"), F.lit(".0")) if qty_as_float else F.col("qty").cast("string")
    )
    text = [F.coalesce(F.col(c), F.lit("nan")) for c in ("order_id", "sku")]
    return F.concat(*text, qty_text, F.coalesce(F.col("fc"), F.lit("nan")))


def legacy_key_differences(shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Shipments (outside the excluded centre) whose billed status differs
    between the legacy text key and the typed four-column match.

    Columns: seq, order_id, sku, qty, fc, legacy_key, legacy_billed, typed_billed.
    """
    kept = exclude_centre(shipments).select("seq", *LEDGER_KEYS)
    # The number format was fixed for the whole file, before any centre was left out.
    ship_float = shipments.where(F.col("qty").isNull()).limit(1).count() > 0
    billed_float = billed.where(F.col("qty").isNull()).limit(1).count() > 0
    ship_keyed = kept.withColumn("legacy_key", _legacy_key(kept, ship_float))
    ledger_keys = billed.select(_legacy_key(billed, billed_float).alias("legacy_key")).distinct()
    legacy = ship_keyed.join(ledger_keys.withColumn("legacy_billed", F.lit(True)), "legacy_key", "left")
    typed = billed.select(*[F.col(k).alias("_b_" + k) for k in LEDGER_KEYS]).distinct()
    cond = [legacy[k].eqNullSafe(typed["_b_" + k]) for k in LEDGER_KEYS]
    both = legacy.join(typed.withColumn("typed_billed", F.lit(True)), cond, "left")
    out = both.select(
        "seq", *LEDGER_KEYS, "legacy_key",
        F.coalesce("legacy_billed", F.lit(False)).alias("legacy_billed"),
        F.coalesce("typed_billed", F.lit(False)).alias("typed_billed"),
    )
    return out.where(F.col("legacy_billed") != F.col("typed_billed"))


def stock_anomalies(stock: DataFrame) -> DataFrame:
    """One row per (stock row, issue) for values that change allocation silently."""
    code = F.col("scancode")
    in_pool = (
        stock.where(code.isNotNull())
        .groupBy("region", "stock_sku", "scancode")
        .agg(F.count(F.lit(1)).alias("_rows_in_pool"))
    )
    in_region = (
        stock.where(code.isNotNull())
        .groupBy("region", "scancode")
        .agg(F.countDistinct("stock_sku").alias("_skus"), F.count("stock_sku").alias("_with_sku"), F.count(F.lit(1)).alias("_rows"))
    )
    # A NULL stock_sku counts as another stock SKU than any named one.
    other_sku = (F.col("_skus") > 1) | ((F.col("_skus") == 1) & (F.col("_rows") > F.col("_with_sku")))
    pool_cond = [
        stock["region"] == in_pool["region"],
        stock["stock_sku"].eqNullSafe(in_pool["stock_sku"]),
        stock["scancode"] == in_pool["scancode"],
    ]
    s = stock.join(in_pool, pool_cond, "left").select(stock["*"], "_rows_in_pool")
    s = s.join(in_region, ["region", "scancode"], "left")
    issues = [
        ("null_stock", F.col("stock").isNull()),
        ("negative_stock", F.coalesce(F.col("stock") < 0, F.lit(False))),
        ("null_mrp", F.col("mrp").isNull()),
        ("zero_mrp", F.coalesce(F.col("mrp") == 0, F.lit(False))),
        ("null_scancode", code.isNull()),
        ("repeated_scancode", F.coalesce(F.col("_rows_in_pool") > 1, F.lit(False))),
        ("shared_scancode", F.coalesce(other_sku, F.lit(False))),
    ]
    tagged = s.select(
        F.col("seq").alias("lot_seq"),
        "region", "stock_sku", "scancode", "mrp", "stock",
        F.explode(F.array(*[F.when(test, F.lit(name)) for name, test in issues])).alias("issue"),
    )
    return tagged.where(F.col("issue").isNotNull()).select(
        "lot_seq", "issue", "region", "stock_sku", "scancode", "mrp", "stock"
    )


def _type_kind_ok(kind: str, dtype: str) -> bool:
    integer = {"bigint", "int", "smallint", "tinyint"}
    if kind == "integer":
        return dtype in integer
    if kind == "number":
        return dtype in integer | {"double", "float"} or dtype.startswith("decimal")
    return dtype == "string"


def validate_inputs(inputs: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table, column): present, type_ok, null_rows.

    NULLs are counted in one aggregate per table.
    """
    spark = next(iter(inputs.values())).sparkSession
    rows: list[DataFrame] = []
    for table, required in REQUIRED_COLUMNS.items():
        df = inputs[table]
        types = dict(df.dtypes)
        present = [c for c in required if c in types]
        counts = (
            df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present]).collect()[0].asDict()
            if present
            else {}
        )
        meta = [
            (table, c, c in types, c in types and _type_kind_ok(kind, types[c]), counts.get(c))
            for c in required
            for kind in [required[c]]
        ]
        rows.append(
            spark.createDataFrame(
                meta, "table string, column string, present boolean, type_ok boolean, null_rows bigint"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), rows)


def check_inputs(inputs: dict[str, DataFrame]) -> None:
    """Raise when a required column is missing or has an unusable type."""
    problems = []
    for table, required in REQUIRED_COLUMNS.items():
        types = dict(inputs[table].dtypes)
        for column, kind in required.items():
            if column not in types:
                problems.append(f"{table}.{column} is missing")
            elif not _type_kind_ok(kind, types[column]):
                problems.append(f"{table}.{column} has type {types[column]}, needs {kind}")
    if problems:
        raise ValueError("inputs are not usable: " + "; ".join(problems))


# ---------------------------------------------------------------------------
# Run reports


def error_reasons(errors: DataFrame) -> DataFrame:
    """The error tests that hold for each error line, one flag each."""
    flags = error_flags()
    return errors.select(
        "order_id", "sku", "lot_seq", "shortage", "region", *[v.alias(k) for k, v in flags.items()]
    )


def account_billing_totals(clean: DataFrame) -> DataFrame:
    """Clean lines totalled per region and billing account."""
    return clean.groupBy("region", "code1", "code2").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("alloc_qty").cast("bigint").alias("units"),
        F.sum("net_amt").alias("net_amt"),
        F.sum("gross_amt").alias("gross_amt"),
        F.sum("discount").alias("discount"),
    )


def billing_stock_pressure(routed: DataFrame, stock: DataFrame) -> DataFrame:
    """Units demanded against units in stock per pool, before allocation.

    Demand that belongs to no stock region is left out.
    Of a pool's lots with one scancode only the first counts towards
    ``stock_units``; negative stock counts as 0.  A counting lot without a
    stock figure is endless: it sets ``unlimited`` and the pool is never short.
    """
    pool = ["region", "stock_sku"]
    demand = routed.where("region is not null and qty > 0").groupBy(*pool).agg(F.sum("qty").alias("demand_units"))
    own_code = F.when(F.col("scancode").isNull(), F.col("seq")).alias("uncoded")
    counters = stock.groupBy(*pool, "scancode", own_code).agg(
        F.count(F.lit(1)).alias("rows"), F.min(F.struct("seq", "stock")).alias("first")
    )
    supply = counters.groupBy(*pool).agg(
        F.sum("rows").alias("lots"),
        F.sum(F.greatest(F.coalesce("first.stock", F.lit(0)), F.lit(0))).alias("stock_units"),
        F.max(F.col("first.stock").isNull()).alias("unlimited"),
    )
    same = (demand["region"] == supply["region"]) & demand["stock_sku"].eqNullSafe(supply["stock_sku"])
    units = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("demand_units", "lots", "stock_units")}
    unlimited = F.coalesce("unlimited", F.lit(False))
    short = F.greatest(units["demand_units"] - units["stock_units"], F.lit(0))
    return demand.join(supply, same, "full").select(
        *[F.coalesce(demand[c], supply[c]).alias(c) for c in pool],
        *[value.alias(name) for name, value in units.items()],
        unlimited.alias("unlimited"),
        F.when(unlimited, F.lit(0)).otherwise(short).cast("bigint").alias("short_units"),
    )


def lot_remaining_stock(stock: DataFrame, allocations: DataFrame) -> DataFrame:
    """Stock left per lot after this run's allocations (the snapshot is unchanged)."""
    booked = allocations.groupBy("lot_seq").agg(F.sum("alloc_qty").alias("_booked"))
    lots = stock.select(F.col("seq").alias("lot_seq"), "region", "stock_sku", "scancode", "stock")
    joined = lots.join(booked, "lot_seq", "left")
    allocated = F.coalesce(F.col("_booked"), F.lit(0)).cast("bigint")
    return joined.select(
        "lot_seq", "region", "stock_sku", "scancode", "stock",
        allocated.alias("allocated"), (F.col("stock") - allocated).alias("remaining"),
    )


def pool_shortage_summary(
    routed: DataFrame, allocations: DataFrame, lotless: DataFrame, shortages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Per (region, stock_sku) of routed positive demand, and value of its
    ``by`` columns: demands, units demanded, allocated and short.  Unrouted demand never reaches allocation
    and is left out."""
    keys = ["order_id", "sku"]
    dem = routed.where(F.col("region").isNotNull() & (F.col("qty") > 0)).select(*by, "region", "stock_sku", *keys, "qty")
    got = allocations.select(*keys, "alloc_qty").unionByName(lotless.select(*keys, "alloc_qty"))
    got = got.groupBy(*keys).agg(F.sum("alloc_qty").alias("_got"))
    short = shortages.select(*keys, (-F.col("alloc_qty")).alias("_short"))
    per_demand = dem.join(got, keys, "left").join(short, keys, "left")
    return per_demand.groupBy(*by, "region", "stock_sku").agg(
        F.count(F.lit(1)).alias("demands"),
        F.sum("qty").cast("bigint").alias("demand_units"),
        F.coalesce(F.sum("_got"), F.lit(0)).cast("bigint").alias("allocated_units"),
        F.coalesce(F.sum("_short"), F.lit(0)).cast("bigint").alias("short_units"),
        F.count("_short").alias("short_demands"),
    )


def order_report(demand: DataFrame, lines: DataFrame) -> DataFrame:
    """Position of every report row in its sheet, as the six sheets list them.

    Row numbers are running counts over each sheet's order, computed in
    range chunks, so no sheet is numbered in a single task.
    """
    rank = F.coalesce(
        *[F.when(F.col("region") == r, F.lit(i)) for i, r in enumerate(REGION_ORDER)], F.lit(len(REGION_ORDER))
    )
    dem_rows = demand.select(
        F.lit("demand").alias("sheet"), F.lit(0).alias("_rank"), F.lit(False).alias("_short"),
        "order_id", "sku", F.lit(None).cast("bigint").alias("lot_seq"), F.lit(None).cast("boolean").alias("shortage"),
    )
    sheet = F.when(F.col("outcome") == "clean", F.col("region")).otherwise(F.lit("errors"))
    line_rows = lines.select(
        sheet.alias("sheet"), rank.alias("_rank"), F.col("shortage").alias("_short"),
        "order_id", "sku", "lot_seq", "shortage",
    )
    rows = dem_rows.unionByName(line_rows).withColumn("_one", F.lit(1))
    numbered = running_aggregate(
        rows, ["sheet"], ["_rank", "_short", "order_id", "sku", "lot_seq"], {"row_no": ("sum", "_one")}
    )
    return numbered.select("sheet", F.col("row_no").cast("bigint"), "order_id", "sku", "lot_seq", "shortage")
