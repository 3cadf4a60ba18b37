"""Small hand-built inputs (invented orders, SKUs and lots, made up for the
tests) covering the billing rules one case at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHIPMENTS = "seq bigint, shipment_item_id string, order_id string, sku string, qty bigint, fc string"
BILLED = "order_id string, sku string, qty bigint, fc string"
PRODUCTS = "seq bigint, sku string, moq bigint, stock_sku string"
B2C = "seq bigint, order_id string, ship_to_state string"
B2B = "seq bigint, order_id string, bill_to_state string"
ORDER_LINES = (
    "seq bigint, order_id string, sku string, item_status string, item_price string, "
    "shipping_price string, gift_wrap_price string, item_promotion_discount string, "
    "ship_promotion_discount string"
)
STOCK = "region string, seq bigint, stock_sku string, scancode string, mrp double, stock bigint"


def golden_inputs(spark: SparkSession) -> dict[str, DataFrame]:
    """Fifteen shipments whose demand and lines were traced by hand."""
    ship = [
        (1, "O02", "FBA-A2", 2, "PNQ3"), (2, "O01", "FBA-A", 2, "BOM5"), (3, "O03", "FBA-A", 3, "BOM5"),
        (4, "O04", "FBA-A", 1, "XHJW"), (5, "O05", "FBA-A", 1, "BOM5"), (6, "O06", "FBA-B", 2, "BLR7"),
        (7, "O07", "FBA-C", 5, "BLR7"), (8, "O08", "FBA-X", 1, "DEL4"), (9, "O09", "FBA-D", 1, "AMD2"),
        (10, "O09", "FBA-D", 2, "DEL4"), (11, "O10", "FBA-D", 1, "DEL4"), (12, "O11", "FBA-D", 1, "DEL4"),
        (13, "O12", "FBA-D", 1, "DEL4"), (14, "O13", "FBA-D", 1, "MAA4"), (15, "O14", "FBA-D", 1, "AMD2"),
    ]
    return {
        "shipments": spark.createDataFrame([(s, f"S{s}", o, k, q, f) for s, o, k, q, f in ship], SHIPMENTS),
        "billed": spark.createDataFrame([("O05", "FBA-A", 1, "BOM5"), ("O01", "FBA-A", 9, "BOM5")], BILLED),
        "products": spark.createDataFrame(
            [(1, "FBA-A", 1, "MA"), (2, "FBA-A2", 2, "MA"), (3, "FBA-B", 1, "MB"), (4, "FBA-C", 1, "MC"), (5, "FBA-D", 1, "MD")],
            PRODUCTS,
        ),
        "b2c": spark.createDataFrame(
            [(1, "O01", "Maharashtra"), (2, "O01", "Goa"), (3, "O02", None), (4, "O03", "Gujarat"),
             (5, "O07", "karnataka"), (6, "O09", "GUJARAT")],
            B2C,
        ),
        "b2b": spark.createDataFrame([(1, "O02", "MAHARASHTRA"), (2, "O03", "MAHARASHTRA"), (3, "O10", "Haryana")], B2B),
        "order_lines": spark.createDataFrame(
            [
                (1, "O01", "FBA-A", "Shipped", "170", "20", None, "5", "5"),
                (2, "O02", "FBA-A2", "Shipping", "360", None, None, None, None),
                (3, "O03", "FBA-A", "Shipped", "270", None, None, None, None),
                (4, "O06", "FBA-B", "Shipped", "80", None, None, None, None),
                (5, "O07", "FBA-C", "Shipped", "190", None, "10", None, None),
                (6, "O09", "FBA-D", "Shipped", "90", None, None, None, None),
                (7, "O10", "FBA-D", "Shipped", "50", None, None, None, None),
                (8, "O11", "FBA-D", "Shipped", "1,299.00", None, None, None, None),
                (9, "O12", "FBA-D", "Cancelled", "30", None, None, None, None),
                (10, "O13", "FBA-D", "Shipped", "30", None, None, None, None),
                (11, "O14", "FBA-D", "Shipped", "30", None, None, None, None),
                (12, "O14", "FBA-D", "Shipped", "35", None, None, None, None),
            ],
            ORDER_LINES,
        ),
        "stock": spark.createDataFrame(
            [("MAHARASHTRA", 1, "MA", "S1", 100.0, 3), ("MAHARASHTRA", 2, "MA", "S0", 100.0, 0),
             ("MAHARASHTRA", 3, "MA", "S2", 120.0, 4), ("KARNATAKA", 4, "MC", "S3", 50.0, None),
             ("GUJARAT", 5, "MD", "S4", 40.0, 10), ("HARYANA", 6, "MD", "S5", 40.0, 10)],
            STOCK,
        ),
    }


def allocation_inputs(spark: SparkSession, demands, lots) -> tuple[DataFrame, DataFrame]:
    """Routed demand rows (region, order_id, sku, qty, stock_sku) and stock lots."""
    demand = spark.createDataFrame(demands, "region string, order_id string, sku string, qty bigint, stock_sku string")
    stock = spark.createDataFrame(lots, STOCK)
    return demand, stock
