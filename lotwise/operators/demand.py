"""Demand side of the billing job: from raw shipment rows to one demand per
(order, listing SKU), enriched with pack size, buyer state, amount and codes.

Every function maps DataFrames to a DataFrame and adds no action of its own,
except where a join measures its dimension before choosing to broadcast it.
Shipments are shuffled for the ledger and for their grouping by order and SKU;
everything else is attached to the grouped demand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import (
    AMOUNT_COLUMNS,
    BILLABLE_ITEM_STATUSES,
    DEMAND_COLUMNS,
    EXCLUDED_CENTRE,
    FULFILLED_SKU_MARKER,
)
from lotwise.functions import account_name, account_number, parse_amount, route_region
from lotwise.operators.joins import join_dimension

# The columns that identify one shipment in the billing ledger.
LEDGER_KEYS = ("order_id", "sku", "qty", "fc")


def exclude_centre(shipments: DataFrame, centre: str = EXCLUDED_CENTRE) -> DataFrame:
    """Drop rows from the excluded centre; the test is exact, and NULL fc is kept."""
    return shipments.where(~F.col("fc").eqNullSafe(F.lit(centre)))


def project_columns(shipments: DataFrame) -> DataFrame:
    """The position and the four report columns the billing job uses."""
    return shipments.select("seq", "order_id", "sku", "qty", "fc")


def _ledger_keys(billed: DataFrame, prefix: str) -> DataFrame:
    return billed.select(*[F.col(k).alias(prefix + k) for k in LEDGER_KEYS])


def _ledger_match(left: DataFrame, right: DataFrame, prefix: str) -> list[Column]:
    return [left[k].eqNullSafe(right[prefix + k]) for k in LEDGER_KEYS]


def anti_join_billed(shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Shipment rows that no ledger row equals on order, SKU, quantity and centre.

    Typed, null-safe comparison: one ledger row removes every equal shipment,
    and repeated ledger rows change nothing.
    """
    ledger = _ledger_keys(billed, "_b_")
    return shipments.join(ledger, _ledger_match(shipments, ledger, "_b_"), "left_anti")


def already_billed(shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Shipment rows the ledger covers, with the number of equal ledger rows.

    The ledger is counted per key first, so each shipment meets one row.
    """
    ledger = (
        billed.groupBy(*LEDGER_KEYS)
        .agg(F.count(F.lit(1)).alias("ledger_rows"))
        .select(*[F.col(k).alias("_b_" + k) for k in LEDGER_KEYS], "ledger_rows")
    )
    matched = shipments.join(ledger, _ledger_match(shipments, ledger, "_b_"), "inner")
    return matched.select(*[shipments[c] for c in shipments.columns], "ledger_rows")


def ledger_unmatched(billed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Ledger rows, repeats included, that equal no row of the shipment report."""
    current = _ledger_keys(shipments, "_s_")
    return billed.join(current, _ledger_match(billed, current, "_s_"), "left_anti")


def join_products(shipments: DataFrame, products: DataFrame, *, salt_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Attach ``product_seq``, ``moq`` and ``stock_sku`` by exact listing SKU.

    A left join: duplicate listings multiply rows and a missing listing
    leaves NULLs.  The product master is broadcast when a bounded count shows
    it is small; otherwise a best-selling SKU is salted across tasks.
    """
    dim = products.select(
        "sku", F.col("seq").alias("product_seq"), "moq", "stock_sku"
    )
    return join_dimension(shipments, dim, ["sku"], "left", salt_by=list(salt_by))


def expand_pack_qty(joined: DataFrame) -> DataFrame:
    """Stock units per row: units sold times pack size (NULL if either is)."""
    return joined.withColumn("qty_units", F.col("qty") * F.col("moq"))


def first_row_per_order(report: DataFrame) -> DataFrame:
    """The whole lowest-``seq`` row of each order of a tax report.

    A grouped ``min`` over ``struct(seq, ...)`` gives the first row with
    map-side partial aggregation, so no order's rows are gathered whole.
    """
    rest = [c for c in report.columns if c not in ("order_id", "seq")]
    first = report.groupBy("order_id").agg(F.min(F.struct("seq", *rest)).alias("_first"))
    return first.select(
        *[F.col(c) if c == "order_id" else F.col(f"_first.{c}").alias(c) for c in report.columns]
    )


def first_value_per_order(report: DataFrame, column: str, alias: str) -> DataFrame:
    """``column`` of each order's lowest-``seq`` row, even when that value is NULL."""
    return report.groupBy("order_id").agg(
        F.min(F.struct("seq", column)).getField(column).alias(alias)
    )


def order_states(b2c: DataFrame, b2b: DataFrame) -> DataFrame:
    """One buyer state per order: the consumer report's first ship-to state,
    else the business report's first bill-to state (both as found)."""
    ship = first_value_per_order(b2c, "ship_to_state", "_ship")
    bill = first_value_per_order(b2b, "bill_to_state", "_bill")
    both = ship.join(bill, "order_id", "full")
    return both.select("order_id", F.coalesce("_ship", "_bill").alias("ship_state"))


def join_state(rows: DataFrame, states: DataFrame, column: str = "ship_state") -> DataFrame:
    """Left-join a per-order state table; NULL order ids match nothing."""
    return rows.join(states.withColumnRenamed("ship_state", column), "order_id", "left")


def resolve_state(shipments: DataFrame, b2c: DataFrame, b2b: DataFrame) -> DataFrame:
    """Each distinct non-NULL shipped order with its resolved buyer state."""
    orders = shipments.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return join_state(orders, order_states(b2c, b2b))


def filter_sku_marker(order_lines: DataFrame, marker: str = FULFILLED_SKU_MARKER) -> DataFrame:
    """Order lines whose SKU contains the marker, case-sensitive; NULL SKU dropped."""
    return order_lines.where(F.coalesce(F.col("sku").contains(marker), F.lit(False)))


def filter_status(order_lines: DataFrame, statuses: Sequence[str] = BILLABLE_ITEM_STATUSES) -> DataFrame:
    """Order lines whose item status is exactly one of ``statuses``."""
    return order_lines.where(F.coalesce(F.col("item_status").isin(list(statuses)), F.lit(False)))


def coerce_amounts(order_lines: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Replace each amount text column by its value; unreadable text is 0.0."""
    return order_lines.withColumns({c: parse_amount(c) for c in columns})


def net_amount(order_lines: DataFrame) -> DataFrame:
    """Net amount of each billable line: item + shipping + gift wrap minus both
    promotions, left to right in double, with no tax term."""
    lines = coerce_amounts(filter_status(filter_sku_marker(order_lines)))
    item, ship, gift, item_promo, ship_promo = [F.col(c) for c in AMOUNT_COLUMNS]
    return lines.withColumn("net_amt", item + ship + gift - item_promo - ship_promo)


def join_order_amounts(rows: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Left-join billable line amounts on (order_id, sku); adds ``line_seq``
    and ``net_amt``.  Duplicate order lines multiply rows."""
    amounts = net_amount(order_lines).select(
        "order_id", "sku", F.col("seq").alias("line_seq"), "net_amt"
    )
    return rows.join(amounts, ["order_id", "sku"], "left")


def assign_accounts(rows: DataFrame, fc: str = "fc", state: str = "ship_state") -> DataFrame:
    """Add ``code1`` (account name) and ``code2`` (account number) per row."""
    return rows.withColumns(
        {"code1": account_name(fc, state), "code2": account_number(fc, state)}
    )


def first_non_null(column: str, order: Sequence[str]) -> Column:
    """Aggregate: ``column`` from the first row, in ``order``, where it is not NULL."""
    keyed = F.when(F.col(column).isNotNull(), F.struct(*[F.col(c) for c in order], F.col(column).alias("_v")))
    return F.min(keyed).getField("_v")


def consolidate(rows: DataFrame, carry: Sequence[str], order: Sequence[str], qty: str = "qty") -> DataFrame:
    """One row per (order_id, sku), both non-NULL: ``qty`` summed (0 when all
    are NULL) and each ``carry`` column its first non-NULL value in ``order``."""
    keyed = rows.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    return keyed.groupBy("order_id", "sku").agg(
        F.coalesce(F.sum(qty), F.lit(0)).cast("bigint").alias("qty"),
        *[first_non_null(c, order).alias(c) for c in carry],
        F.count(F.lit(1)).alias("rows"),
    )


def unbilled_shipments(shipments: DataFrame, billed: DataFrame) -> DataFrame:
    """Shipments outside the excluded centre that the ledger does not cover."""
    return anti_join_billed(exclude_centre(shipments), billed)


def consolidate_demand(shipments: DataFrame, billed: DataFrame, products: DataFrame) -> DataFrame:
    """Demand without states, amounts or codes: stock units per (order, SKU)."""
    rows = expand_pack_qty(join_products(project_columns(unbilled_shipments(shipments, billed)), products))
    return consolidate(
        rows.withColumn("qty", F.col("qty_units")),
        ["fc", "moq", "stock_sku"],
        ["seq", "product_seq"],
    )


def listing_units(products: DataFrame) -> DataFrame:
    """Per listing SKU: stock units for one unit sold, over all its listings
    (``pack_units``), and the first pack size and warehouse SKU given."""
    return products.where(F.col("sku").isNotNull()).groupBy("sku").agg(
        F.sum("moq").alias("pack_units"),
        first_non_null("moq", ["seq"]).alias("moq"),
        first_non_null("stock_sku", ["seq"]).alias("stock_sku"),
    )


def billable_amounts(order_lines: DataFrame) -> DataFrame:
    """Per (order, SKU): the number of billable order lines and the first one's net amount."""
    return net_amount(order_lines).groupBy("order_id", "sku").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("seq", "net_amt")).getField("net_amt").alias("net_amt")
    )


def enriched_demand(
    unbilled: DataFrame,
    products: DataFrame,
    b2c: DataFrame,
    b2b: DataFrame,
    order_lines: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Demand of unbilled shipments, one row per (order_id, sku) and value of the ``by`` columns.

    Each shipment counts once for every listing and billable order line of its
    (order, SKU), as if joined with all of them; listings and lines are
    summarised first, so no rows are multiplied and the shipments are grouped
    before anything is attached.  Text columns take their first non-NULL
    value in report order; account codes follow the first shipment's centre.
    """
    keys = [*by, "order_id", "sku"]
    grouped = unbilled.where(F.col("order_id").isNotNull() & F.col("sku").isNotNull()).groupBy(*keys).agg(
        F.sum("qty").alias("_sold"),
        first_non_null("fc", ["seq"]).alias("fc"),
        F.min(F.struct("seq", "fc")).getField("fc").alias("_first_fc"),
    )
    rows = grouped.join(billable_amounts(order_lines), ["order_id", "sku"], "left")
    rows = join_dimension(rows, listing_units(products), ["sku"], "left", salt_by=["order_id"])
    rows = assign_accounts(join_state(rows, order_states(b2c, b2b)), "_first_fc")
    units = F.col("_sold") * F.col("pack_units") * F.coalesce("lines", F.lit(1))
    return rows.withColumn("qty", F.coalesce(units, F.lit(0)).cast("bigint")).select(*by, *DEMAND_COLUMNS)


def billing_demand(
    shipments: DataFrame,
    billed: DataFrame,
    products: DataFrame,
    b2c: DataFrame,
    b2b: DataFrame,
    order_lines: DataFrame,
) -> DataFrame:
    """Unbilled, enriched demand: one row per (order_id, sku)."""
    unbilled = project_columns(unbilled_shipments(shipments, billed))
    return enriched_demand(unbilled, products, b2c, b2b, order_lines)


def route(demand: DataFrame) -> DataFrame:
    """Add the stock ``region`` of each demand's centre (NULL when unrouted)."""
    return demand.withColumn("region", route_region("fc"))
