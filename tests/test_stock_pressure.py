"""Stock pressure on a few pools with odd lots."""

from lotwise.plans.reports import billing_stock_pressure


def test_scancodes_count_once_and_missing_stock_is_endless(spark):
    routed = spark.createDataFrame(
        [("P", "A", 5), ("P", "A", 4), ("P", "A", 0), ("P", "B", 3), ("P", None, 2), ("Q", "A", 1), (None, "A", 8), (None, None, 8)],
        "region string, stock_sku string, qty long",
    )
    stock = spark.createDataFrame(
        [(2, "P", "A", "c", 50), (1, "P", "A", "c", 4), (3, "P", "A", None, 1), (4, "P", "A", None, -7),
         (5, "P", "B", "c", None), (6, "Q", "C", "d", 9)],
        "seq long, region string, stock_sku string, scancode string, stock long",
    )
    assert {tuple(r) for r in billing_stock_pressure(routed, stock).collect()} == {
        ("P", "A", 9, 4, 5, False, 4), ("P", "B", 3, 1, 0, True, 0), ("P", None, 2, 0, 0, False, 2),
        ("Q", "A", 1, 0, 0, False, 1), ("Q", "C", 0, 1, 9, False, 0),
    }
