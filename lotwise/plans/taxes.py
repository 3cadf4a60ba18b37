"""Tax reports: their invoices against the order report, and the figures of a tax return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.operators.demand import filter_sku_marker, net_amount
from lotwise.plans.stock_planning import utc_date

# Amounts closer than this are the same to the cent.
TOLERANCE = 0.005


def reconcile_tax_invoices(order_lines: DataFrame, b2c: DataFrame, b2b: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """What each shipped item was charged in the order report against what the tax reports invoiced.

    One row per order and SKU of either side.  Sums count repeated rows each
    time, so an item exported twice shows up as a difference; a sum is NULL
    when there is nothing to add.  ``outcome`` is ``no_invoice``, ``no_order``,
    ``equal`` or ``different``; refunds are listed but change no outcome.
    """
    columns = ("order_id", "sku", "kind", "amount")
    charged = net_amount(order_lines).select("order_id", "sku", F.lit("Order").alias("kind"), F.col("net_amt").alias("amount"))
    invoiced = [
        filter_sku_marker(report).where(F.col("transaction_type").isin("Shipment", "Refund"))
        .select("order_id", "sku", F.col("transaction_type").alias("kind"), F.col("invoice_amount").alias("amount"))
        for report in (b2c, b2b)
    ]

    def total(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("amount")))

    # All amounts in one table: both sides meet in a single grouping, NULL order ids included.
    sums = charged.select(*columns).unionByName(invoiced[0]).unionByName(invoiced[1]).groupBy("order_id", "sku").agg(
        total("Order").alias("order_amt"), total("Shipment").alias("invoiced_amt"), total("Refund").alias("refunded_amt")
    )
    outcome = (
        F.when(F.col("invoiced_amt").isNull(), "no_invoice")
        .when(F.col("order_amt").isNull(), "no_order")
        .when(F.abs(F.col("order_amt") - F.col("invoiced_amt")) < tolerance, "equal")
        .otherwise("different")
    )
    return sums.withColumn("outcome", outcome)


def tax_return(b2c: DataFrame, b2b: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly invoice and tax amounts per report, kind of transaction, buyer state and tax rate.

    An item's rate is that of its first listing, NULL without one.  Invoice
    amounts include the tax; refunds are rows of their own and keep their sign.
    """
    rows = [
        report.where(F.col("transaction_type").isin("Shipment", "Refund")).select(
            F.lit(name).alias("report"), "transaction_type", F.trunc(utc_date(F.col("invoice_date")), "month").alias("month"),
            F.upper(F.trim(F.col(state))).alias("state"), "sku", "invoice_amount",
        )
        for name, report, state in (("b2c", b2c, "ship_to_state"), ("b2b", b2b, "bill_to_state"))
    ]
    rates = products.where("sku is not null").groupBy("sku").agg(F.min(F.struct("seq", "gst_rate")).getField("gst_rate").alias("gst_rate"))
    # Summed per item first, so that a best-selling one is a single row where rates are attached.
    keys = ["report", "transaction_type", "month", "state"]
    items = rows[0].unionByName(rows[1]).groupBy(*keys, "sku").agg(F.count(F.lit(1)).alias("lines"), F.sum("invoice_amount").alias("amount"))
    return items.join(rates, "sku", "left").groupBy(*keys, "gst_rate").agg(
        F.sum("lines").alias("lines"), F.sum("amount").alias("invoice_amt"),
        F.sum(F.col("amount") * F.col("gst_rate") / (1 + F.col("gst_rate"))).alias("tax_amt"),
    )
