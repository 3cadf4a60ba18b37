"""Demand-side rules on small invented rows (made up for the tests)."""

from fixtures import B2B, B2C, BILLED, ORDER_LINES, PRODUCTS, SHIPMENTS

from lotwise.operators.demand import anti_join_billed, billing_demand, exclude_centre


def _ship(spark, rows):
    return spark.createDataFrame([(s, f"S{s}", o, k, q, f) for s, o, k, q, f in rows], SHIPMENTS)


def test_ledger_match_is_typed_and_null_safe(spark):
    ship = _ship(spark, [(1, "O1", "A1", 1, "X"), (2, "O1", "A", 11, "X"), (3, "O2", None, 2, "Y"), (4, "O3", "B", None, None)])
    billed = spark.createDataFrame([("O1", "A", 11, "X"), ("O1", "A", 11, "X"), ("O2", None, 2, "Y"), ("O3", "B", None, None)], BILLED)
    kept = sorted(r.seq for r in anti_join_billed(ship, billed).collect())
    assert kept == [1]


def test_excluded_centre_is_exact_text(spark):
    ship = _ship(spark, [(1, "O", "A", 1, "XHJW"), (2, "O", "A", 1, "xhjw"), (3, "O", "A", 1, "XHJW "), (4, "O", "A", 1, None)])
    assert sorted(r.seq for r in exclude_centre(ship).collect()) == [2, 3, 4]


def test_duplicates_multiply_and_first_values_mix(spark):
    ship = _ship(spark, [(1, "O1", "FBA-A", 1, None), (2, "O1", "FBA-A", 2, "BOM5"), (3, None, "FBA-A", 5, "BOM5")])
    products = spark.createDataFrame([(1, "FBA-A", None, "MA"), (2, "FBA-A", 2, None)], PRODUCTS)
    lines = spark.createDataFrame(
        [(1, "O1", "FBA-A", "Shipped", None, "10", None, None, None), (2, "O1", "FBA-A", "Shipped", "99", None, None, None, None)],
        ORDER_LINES,
    )
    b2c = spark.createDataFrame([(1, "O1", None), (2, "O1", "Goa")], B2C)
    b2b = spark.createDataFrame([(1, "O1", "Maharashtra")], B2B)
    billed = spark.createDataFrame([], BILLED)
    rows = billing_demand(ship, billed, products, b2c, b2b, lines).collect()
    assert len(rows) == 1
    r = rows[0]
    # Two listings x two order lines per shipment row: only moq 2 gives units.
    assert r.qty == (1 * 2) * 2 + (2 * 2) * 2
    assert (r.fc, r.moq, r.stock_sku) == ("BOM5", 2, "MA")
    # The first consumer row's blank state falls back to the business bill-to state.
    assert r.ship_state == "Maharashtra"
    assert r.net_amt == 10.0
    # Codes come from the first joined row, whose centre is missing.
    assert (r.code1, r.code2) == ("AMAZON(OMS)", "1234567891")
