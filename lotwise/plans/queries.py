"""Named jobs over a collection root: each takes ``(spark, root)`` and returns
a DataFrame.  ``root`` holds the seven input datasets (see
:mod:`lotwise.sources.tables`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.config import AMOUNT_COLUMNS, CANDIDATE_COLUMNS, REGION_ORDER
from lotwise.operators import allocation as alloc_ops
from lotwise.operators import demand as dem_ops
from lotwise.plans import audits, ledger, reports, stock_planning, taxes
from lotwise.plans.billing import BillingRun
from lotwise.session import materialize, work_folder
from lotwise.sources.tables import read_inputs, read_table


def _inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_inputs(spark, root)


def _run(spark: SparkSession, root: str) -> BillingRun:
    return BillingRun(_inputs(spark, root))


# ---------------------------------------------------------------------------
# Shipment steps


def exclude_centre(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows outside the excluded centre (NULL centre kept)."""
    return dem_ops.project_columns(dem_ops.exclude_centre(read_table(spark, root, "shipments")))


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows reduced to position and the four report columns."""
    return dem_ops.project_columns(read_table(spark, root, "shipments"))


def anti_join_billed(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows the billing ledger does not cover."""
    t = _inputs(spark, root)
    return dem_ops.project_columns(dem_ops.anti_join_billed(t["shipments"], t["billed"]))


def already_billed_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows the ledger covers, with the number of equal ledger rows."""
    t = _inputs(spark, root)
    return dem_ops.already_billed(dem_ops.project_columns(t["shipments"]), t["billed"])


def ledger_unmatched_rows(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows that match no row of the current shipment report."""
    t = _inputs(spark, root)
    return dem_ops.ledger_unmatched(t["billed"], t["shipments"])


def legacy_key_differences(spark: SparkSession, root: str) -> DataFrame:
    """Shipments judged differently by the legacy text key and the typed match."""
    t = _inputs(spark, root)
    return reports.legacy_key_differences(t["shipments"], t["billed"])


def unkeyed_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Unbilled shipment rows lacking an order id or SKU."""
    t = _inputs(spark, root)
    return reports.unkeyed_shipments(t["shipments"], t["billed"])


def repeated_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Shipment lines exported more than once."""
    return reports.repeated_shipments(read_table(spark, root, "shipments"))


def join_products(spark: SparkSession, root: str) -> DataFrame:
    """Shipment rows with pack size and warehouse SKU of each matching listing."""
    t = _inputs(spark, root)
    joined = dem_ops.join_products(t["shipments"].select("seq", "sku"), t["products"])
    return joined.select("seq", "product_seq", "sku", "moq", "stock_sku")


def expand_pack_qty(spark: SparkSession, root: str) -> DataFrame:
    """Units sold converted into stock units per shipment-listing pair."""
    t = _inputs(spark, root)
    joined = dem_ops.join_products(t["shipments"].select("seq", "sku", "qty"), t["products"])
    return dem_ops.expand_pack_qty(joined).select("seq", "product_seq", "sku", "qty", "moq", "qty_units")


def unmapped_skus(spark: SparkSession, root: str) -> DataFrame:
    """Shipped listing SKUs that the product master gives no pack size."""
    t = _inputs(spark, root)
    return reports.unmapped_skus(t["shipments"], t["billed"], t["products"])


def duplicate_product_skus(spark: SparkSession, root: str) -> DataFrame:
    """Listing SKUs present on several product rows."""
    return reports.duplicate_product_skus(read_table(spark, root, "products"))


# ---------------------------------------------------------------------------
# States


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first consumer tax report row of each order."""
    return dem_ops.first_row_per_order(read_table(spark, root, "b2c"))


def join_b2c_state(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment row with its order's first consumer ship-to state."""
    t = _inputs(spark, root)
    states = dem_ops.first_value_per_order(t["b2c"], "ship_to_state", "ship_state")
    return t["shipments"].select("seq", "order_id").join(states, "order_id", "left").select("seq", "order_id", "ship_state")


def join_b2b_state(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment row with its order's first business bill-to state."""
    t = _inputs(spark, root)
    states = dem_ops.first_value_per_order(t["b2b"], "bill_to_state", "bill_state")
    return t["shipments"].select("seq", "order_id").join(states, "order_id", "left").select("seq", "order_id", "bill_state")


def resolve_state(spark: SparkSession, root: str) -> DataFrame:
    """One buyer state per shipped order."""
    t = _inputs(spark, root)
    return dem_ops.resolve_state(t["shipments"], t["b2c"], t["b2b"])


def multi_state_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose consumer tax rows name several ship-to states."""
    return reports.multi_state_orders(read_table(spark, root, "b2c"))


def _shipments_with_state(spark: SparkSession, root: str) -> DataFrame:
    t = _inputs(spark, root)
    states = dem_ops.order_states(t["b2c"], t["b2b"])
    return dem_ops.join_state(t["shipments"].select("seq", "order_id", "fc"), states)


def assign_account_name(spark: SparkSession, root: str) -> DataFrame:
    """Billing account name per shipment row."""
    rows = dem_ops.assign_accounts(_shipments_with_state(spark, root))
    return rows.select("seq", "fc", "ship_state", "code1")


def assign_account_number(spark: SparkSession, root: str) -> DataFrame:
    """Billing account number per shipment row."""
    rows = dem_ops.assign_accounts(_shipments_with_state(spark, root))
    return rows.select("seq", "fc", "ship_state", "code2")


# ---------------------------------------------------------------------------
# Order amounts


def filter_sku_marker(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of marketplace-fulfilled listings."""
    return dem_ops.filter_sku_marker(read_table(spark, root, "order_lines")).select("seq", "order_id", "sku")


def filter_status(spark: SparkSession, root: str) -> DataFrame:
    """Order lines shipped or shipping."""
    return dem_ops.filter_status(read_table(spark, root, "order_lines")).select("seq", "order_id", "item_status")


def coerce_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The five order amounts as numbers, unreadable ones as zero."""
    lines = read_table(spark, root, "order_lines")
    return dem_ops.coerce_amounts(lines).select("seq", *AMOUNT_COLUMNS)


def net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Net amount of each billable order line."""
    return dem_ops.net_amount(read_table(spark, root, "order_lines")).select("seq", "order_id", "sku", "net_amt")


def join_order_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each shipment row with the net amount of every matching order line."""
    t = _inputs(spark, root)
    joined = dem_ops.join_order_amounts(t["shipments"].select("seq", "order_id", "sku"), t["order_lines"])
    return joined.select("seq", "line_seq", "net_amt")


def amount_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Order amounts present but unreadable, billed as zero."""
    return reports.amount_parse_failures(read_table(spark, root, "order_lines"))


# ---------------------------------------------------------------------------
# Demand


def consolidate_demand(spark: SparkSession, root: str) -> DataFrame:
    """Stock units per (order, SKU) from unbilled shipments and listings."""
    t = _inputs(spark, root)
    return dem_ops.consolidate_demand(t["shipments"], t["billed"], t["products"]).select(
        "order_id", "sku", "qty", "fc", "moq", "stock_sku", "rows"
    )


def billing_demand(spark: SparkSession, root: str) -> DataFrame:
    """Unbilled, enriched demand per (order, listing SKU)."""
    t = _inputs(spark, root)
    return dem_ops.billing_demand(t["shipments"], t["billed"], t["products"], t["b2c"], t["b2b"], t["order_lines"])


def route_region(spark: SparkSession, root: str) -> DataFrame:
    """Stock region of each demand row by centre prefix."""
    return dem_ops.route(billing_demand(spark, root)).select("order_id", "sku", "fc", "region")


def unrouted_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand whose centre belongs to no stock region."""
    demand = billing_demand(spark, root)
    return dem_ops.route(demand).where(F.col("region").isNull()).select(*demand.columns)


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Presence, type and NULL count of every column the job needs."""
    return reports.validate_inputs(_inputs(spark, root))


# ---------------------------------------------------------------------------
# Stock and allocation


def linked_pool_components(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-SKU pools linked through shared scancodes, per region."""
    return alloc_ops.linked_pool_components(read_table(spark, root, "stock"))


def stock_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows whose values change allocation silently."""
    return reports.stock_anomalies(read_table(spark, root, "stock"))


def join_candidate_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every routed demand paired with every lot of its pool."""
    run = _run(spark, root)
    return alloc_ops.join_candidate_lots(run.routed, run.inputs["stock"])


def allocate_fifo(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate row with its allocated quantity."""
    run = _run(spark, root)
    return alloc_ops.allocate_fifo(run.routed, run.inputs["stock"], run.allocation)


def allocate_shared_lots(spark: SparkSession, root: str) -> DataFrame:
    """Allocation rows of pools linked to others through shared scancodes."""
    run = _run(spark, root)
    linked = run.allocation.components.where(F.col("pools") >= 2).select("region", "stock_sku")
    rows = alloc_ops.allocate_fifo(run.routed, run.inputs["stock"], run.allocation)
    return rows.join(linked, ["region", "stock_sku"], "left_semi").select(*CANDIDATE_COLUMNS)


def shortage_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per demand left short after allocation."""
    run = _run(spark, root)
    return alloc_ops.shortage_rows(run.routed, run.inputs["stock"], run.allocation)


def append_shortages(spark: SparkSession, root: str) -> DataFrame:
    """Allocation rows and shortage rows as one set of candidate lines."""
    run = _run(spark, root)
    stock = run.inputs["stock"]
    rows = alloc_ops.allocate_fifo(run.routed, stock, run.allocation).withColumn("shortage", F.lit(False))
    short = alloc_ops.shortage_rows(run.routed, stock, run.allocation).withColumn("shortage", F.lit(True))
    return rows.unionByName(short)


def drop_unallocated(spark: SparkSession, root: str) -> DataFrame:
    """Candidate lines that received stock, and shortage lines."""
    run = _run(spark, root)
    lines = alloc_ops.allocation_lines(run.routed, run.inputs["stock"], run.allocation)
    qty = run.routed.select("order_id", "sku", "qty")
    return lines.join(qty, ["order_id", "sku"]).select(
        "region", "order_id", "sku", "qty", "stock_sku", "lot_seq", "scancode", "mrp", "alloc_qty", "shortage"
    )


def billing_stock_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Units demanded against units in stock per pool, before allocation."""
    run = _run(spark, root)
    return reports.billing_stock_pressure(run.routed, run.inputs["stock"])


def demand_without_stock(spark: SparkSession, root: str) -> DataFrame:
    """Routed positive demand whose pool holds no stock row."""
    run = _run(spark, root)
    return run.allocation.lotless.select("region", "order_id", "sku", "stock_sku", F.col("alloc_qty").alias("qty"))


def lot_remaining_stock(spark: SparkSession, root: str) -> DataFrame:
    """Stock left on each lot after this run's allocation."""
    run = _run(spark, root)
    return reports.lot_remaining_stock(run.inputs["stock"], run.allocation.allocations)


def pool_shortage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Units demanded, allocated and short per region and warehouse SKU."""
    run = _run(spark, root)
    a = run.allocation
    return reports.pool_shortage_summary(run.routed, a.allocations, a.lotless, a.shortages)


def allocation_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which lots fill each unbilled order, and what is short, before pricing.

    Uses the demand of ``consolidate_demand`` (no states, amounts or codes).
    """
    t = _inputs(spark, root)
    demand = materialize(dem_ops.route(dem_ops.consolidate_demand(t["shipments"], t["billed"], t["products"])))
    lines = alloc_ops.allocation_lines(demand, t["stock"])
    qty = demand.select("order_id", "sku", "qty")
    return lines.join(qty, ["order_id", "sku"]).select(
        "region", "order_id", "sku", "qty", "stock_sku", "lot_seq", "scancode", "alloc_qty", "shortage"
    )


# ---------------------------------------------------------------------------
# Pricing and outputs


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root).lines


def prorate_net(spark: SparkSession, root: str) -> DataFrame:
    """Each line's share of its demand's net amount."""
    return _priced(spark, root).select("order_id", "sku", "lot_seq", "shortage", "net_amt")


def gross_value(spark: SparkSession, root: str) -> DataFrame:
    """List value of each line."""
    return _priced(spark, root).select("order_id", "sku", "lot_seq", "shortage", "gross_amt")


def line_discount(spark: SparkSession, root: str) -> DataFrame:
    """Discount amount of each line."""
    return _priced(spark, root).select("order_id", "sku", "lot_seq", "shortage", "discount")


def split_errors(spark: SparkSession, root: str) -> DataFrame:
    """Whether each line is clean or an error."""
    return _priced(spark, root).select("order_id", "sku", "lot_seq", "shortage", "outcome")


def billing_clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Billable lines of every region."""
    return _run(spark, root).clean_lines()


def billing_error_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines needing attention, across regions."""
    return _run(spark, root).error_lines()


def combine_errors(spark: SparkSession, root: str) -> DataFrame:
    """The four regions' error lines stacked by column name."""
    per_region = _run(spark, root).error_lines_by_region()
    frames = [per_region[r] for r in REGION_ORDER]
    return alloc_ops.union_lines(frames)


def error_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Which error tests hold for each error line."""
    return reports.error_reasons(_run(spark, root).error_lines())


def account_billing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Clean line totals per region and billing account."""
    return reports.account_billing_totals(_run(spark, root).clean_lines())


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """Row positions of the demand, four regional and error sheets."""
    run = _run(spark, root)
    return reports.order_report(run.demand, run.lines)


# ---------------------------------------------------------------------------
# Ledger, taxes and stock planning


def post_billed_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger that follows a billing run; the shipments added to it."""
    return ledger.post_billed_shipments(_run(spark, root), work_folder(spark, "ledger"))


def refunds_to_credit(spark: SparkSession, root: str) -> DataFrame:
    """Refunds with the account their shipment belongs to, and whether it was billed."""
    t = _inputs(spark, root)
    return ledger.refunds_to_credit(t["b2c"], t["b2b"], t["shipments"], t["billed"])


def misposted_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Unbilled shipments on the default account only because of stray spaces or letter case."""
    t = _inputs(spark, root)
    return ledger.misposted_accounts(t["shipments"], t["billed"], t["b2c"], t["b2b"])


def shipments_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Unbilled shipment units per billing account and month."""
    return ledger.shipments_by_account(_inputs(spark, root))


def reconcile_tax_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Charged against invoiced amounts of every shipped item."""
    t = _inputs(spark, root)
    return taxes.reconcile_tax_invoices(t["order_lines"], t["b2c"], t["b2b"])


def tax_return(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales tax figures per state and rate, refunds apart."""
    t = _inputs(spark, root)
    return taxes.tax_return(t["b2c"], t["b2b"], t["products"])


def daily_stock_replay(spark: SparkSession, root: str) -> DataFrame:
    """Demand, allocated and short units per day and stock pool, stock running on from day to day."""
    return stock_planning.daily_stock_replay(_inputs(spark, root))


def stock_transfer_plan(spark: SparkSession, root: str) -> DataFrame:
    """Moves of surplus stock between regions that fill what their own stock could not."""
    run = _run(spark, root)
    return stock_planning.plan_transfers(
        stock_planning.transfer_needs(run.allocation), stock_planning.transfer_surplus(run.inputs["stock"], run.allocation)
    )


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units to buy per region and warehouse SKU for what is unfilled and four more weeks."""
    return stock_planning.reorder_plan(_run(spark, root))


def allocate_by_expiry(spark: SparkSession, root: str) -> DataFrame:
    """Allocation in which lots that expire first go out first, and only while they are usable."""
    return stock_planning.expiry_allocation(_run(spark, root), read_table(spark, root, "lot_receipts"))


# ---------------------------------------------------------------------------
# Audits of a run


def trace_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Where the money of every shipped order item ends."""
    return audits.trace_order_revenue(_run(spark, root))


def audit_billed_units(spark: SparkSession, root: str) -> DataFrame:
    """Items billed twice, too high or never."""
    return audits.audit_billed_units(_inputs(spark, root), billing_demand(spark, root))
