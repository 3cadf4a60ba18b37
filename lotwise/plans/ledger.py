"""The billing ledger after a run, and what its accounts hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions import account_name
from lotwise.operators import demand as dem_ops
from lotwise.operators.joins import join_dimension
from lotwise.plans.billing import BillingRun
from lotwise.plans.stock_planning import utc_date
from lotwise.session import materialize

LEDGER_COLUMNS = ("order_id", "sku", "qty", "fc", "shipment_date", "fulfilment_ref")


def billed_shipments(run: BillingRun) -> DataFrame:
    """Unbilled shipment rows whose demand got a clean line, with all their columns.

    ``has_errors`` tells that part of the demand is still among the error lines.
    """
    outcomes = run.lines.groupBy("order_id", "sku").agg(
        F.max(F.col("outcome") == "clean").alias("billed"), F.max(F.col("outcome") == "error").alias("has_errors")
    )
    unbilled = dem_ops.unbilled_shipments(run.inputs["shipments"], run.inputs["billed"])
    return unbilled.join(outcomes.where("billed").drop("billed"), ["order_id", "sku"])


def post_billed_shipments(run: BillingRun, ledger: str) -> DataFrame:
    """Write a new ledger to the folder ``ledger``: all rows of the run's ledger and the shipments it billed.

    The run's own ledger stays as it is.  References of added rows derive from
    the shipment, so that repeating the job, also after a stop, replaces the
    new ledger by an equal one.  Returns the added shipments.
    """
    added = materialize(billed_shipments(run))
    entries = added.withColumn("fulfilment_ref", F.concat_ws("-", F.lit("posted"), "shipment_item_id", "seq"))
    old = run.inputs["billed"].select(*LEDGER_COLUMNS)
    old.unionByName(entries.select(*LEDGER_COLUMNS)).write.mode("overwrite").parquet(ledger)
    return added.select("seq", "order_id", "sku", "qty", "fc", "shipment_date", "has_errors")


def first_accounts(shipments: DataFrame, states: DataFrame) -> DataFrame:
    """Per (order, SKU), the account of its first shipment outside the excluded centre."""
    keyed = dem_ops.exclude_centre(shipments).where("order_id is not null and sku is not null")
    first = keyed.groupBy("order_id", "sku").agg(F.min(F.struct("seq", "fc")).getField("fc").alias("fc"))
    return dem_ops.assign_accounts(dem_ops.join_state(first, states)).select("order_id", "sku", "code1", "code2")


def refunds_to_credit(b2c: DataFrame, b2b: DataFrame, shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Refund rows of both tax reports: whether their item was billed, and to which account it belongs.

    One row for each refund row.  Accounts are NULL without a shipment.
    """
    columns = ("seq", "order_id", "sku", "quantity", "invoice_amount")
    refunds = [
        report.where(F.col("transaction_type") == "Refund").select(F.lit(name).alias("report"), *columns)
        for name, report in (("b2c", b2c), ("b2b", b2b))
    ]
    in_ledger = billed.select("order_id", "sku").distinct().withColumn("billed", F.lit(True))
    accounts = first_accounts(shipments, dem_ops.order_states(b2c, b2b))
    rows = refunds[0].unionByName(refunds[1]).join(in_ledger, ["order_id", "sku"], "left").join(accounts, ["order_id", "sku"], "left")
    return rows.select("report", *columns, F.coalesce("billed", F.lit(False)).alias("billed"), "code1", "code2")


def misposted_accounts(shipments: DataFrame, billed: DataFrame, b2c: DataFrame, b2b: DataFrame) -> DataFrame:
    """Unbilled shipments whose account differs only through spaces around, or letter case in, centre or state."""
    rows = dem_ops.join_state(dem_ops.project_columns(dem_ops.unbilled_shipments(shipments, billed)), dem_ops.order_states(b2c, b2b))
    tidy = lambda column: F.upper(F.trim(F.col(column)))
    named = rows.withColumns({"code1": account_name("fc", "ship_state"), "intended_code1": account_name(tidy("fc"), tidy("ship_state"))})
    return named.where("code1 <> intended_code1").select("seq", "order_id", "sku", "qty", "fc", "ship_state", "code1", "intended_code1")


def shipments_by_account(inputs: dict[str, DataFrame]) -> DataFrame:
    """Unbilled shipments per billing account and month: rows, units sold and stock units.

    A row belongs to the account of its order and SKU in the billing demand;
    rows without an order id or SKU belong to none.  Stock units add up to the
    demand's quantities.
    """
    unbilled = dem_ops.unbilled_shipments(inputs["shipments"], inputs["billed"])
    month = F.trunc(utc_date(F.col("shipment_date")), "month")
    # Grouped first: one row per item and month meets the other tables.
    items = materialize(unbilled.groupBy("order_id", "sku", month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("qty").alias("sold"), F.min(F.struct("seq", "fc")).alias("first")
    ))
    keyed = items.where("order_id is not null and sku is not null")
    first = keyed.groupBy("order_id", "sku").agg(F.min("first").getField("fc").alias("fc"))
    states = dem_ops.order_states(inputs["b2c"], inputs["b2b"])
    accounts = dem_ops.assign_accounts(dem_ops.join_state(first, states)).select("order_id", "sku", "code1", "code2")
    units = join_dimension(items, dem_ops.listing_units(inputs["products"]).select("sku", "pack_units"), ["sku"], salt_by=["order_id"])
    rows = units.join(dem_ops.billable_amounts(inputs["order_lines"]).select("order_id", "sku", "lines"), ["order_id", "sku"], "left")
    rows = rows.join(accounts, ["order_id", "sku"], "left")
    stock_units: Column = F.when(F.col("code1").isNotNull(), F.col("sold") * F.col("pack_units") * F.coalesce("lines", F.lit(1)))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    return rows.groupBy("code1", "code2", "month").agg(
        total("rows").alias("shipment_rows"), total("sold").alias("units_sold"), total(stock_units).alias("stock_units")
    )
