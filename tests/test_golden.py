"""The hand-traced golden case: fifteen shipments through the whole job."""

from fixtures import golden_inputs

from lotwise.plans.billing import BillingRun

EXPECTED_DEMAND = {
    ("O01", "FBA-A"): (2, "BOM5", "Maharashtra", 180.0, "1234567890"),
    ("O02", "FBA-A2"): (4, "PNQ3", "MAHARASHTRA", 360.0, "1234567890"),
    ("O03", "FBA-A"): (3, "BOM5", "Gujarat", 270.0, "1234567891"),
    ("O06", "FBA-B"): (2, "BLR7", None, 80.0, "1234567891"),
    ("O07", "FBA-C"): (5, "BLR7", "karnataka", 200.0, "1234567892"),
    ("O08", "FBA-X"): (0, "DEL4", None, None, "1234567891"),
    ("O09", "FBA-D"): (3, "AMD2", "GUJARAT", 90.0, "1234567894"),
    ("O10", "FBA-D"): (1, "DEL4", "Haryana", 50.0, "1234567893"),
    ("O11", "FBA-D"): (1, "DEL4", None, 0.0, "1234567891"),
    ("O12", "FBA-D"): (1, "DEL4", None, None, "1234567891"),
    ("O13", "FBA-D"): (1, "MAA4", None, 30.0, "1234567891"),
    ("O14", "FBA-D"): (2, "AMD2", None, 30.0, "1234567891"),
}

# (order, lot_seq, shortage): (region, scancode, alloc, net, gross, discount, outcome)
EXPECTED_LINES = {
    ("O01", 1, False): ("MAHARASHTRA", "S1", 2, 180.0, 200.0, 20.0, "clean"),
    ("O02", 1, False): ("MAHARASHTRA", "S1", 1, 90.0, 100.0, 10.0, "clean"),
    ("O02", 3, False): ("MAHARASHTRA", "S2", 3, 270.0, 360.0, 90.0, "clean"),
    ("O03", 3, False): ("MAHARASHTRA", "S2", 1, 90.0, 120.0, 30.0, "clean"),
    ("O03", 3, True): ("MAHARASHTRA", "S2", -2, -180.0, -240.0, -60.0, "error"),
    ("O06", None, False): ("KARNATAKA", None, 2, 80.0, None, None, "error"),
    ("O07", 4, False): ("KARNATAKA", "S3", 5, 200.0, 250.0, 50.0, "clean"),
    ("O09", 5, False): ("GUJARAT", "S4", 3, 90.0, 120.0, 30.0, "clean"),
    ("O10", 6, False): ("HARYANA", "S5", 1, 50.0, 40.0, -10.0, "error"),
    ("O11", 6, False): ("HARYANA", "S5", 1, 0.0, 40.0, 40.0, "error"),
    ("O12", 6, False): ("HARYANA", "S5", 1, None, 40.0, None, "error"),
    ("O14", 5, False): ("GUJARAT", "S4", 2, 30.0, 80.0, 50.0, "clean"),
}


def test_golden_demand(spark):
    run = BillingRun(golden_inputs(spark))
    got = {
        (r.order_id, r.sku): (r.qty, r.fc, r.ship_state, r.net_amt, r.code2)
        for r in run.demand.collect()
    }
    assert got == EXPECTED_DEMAND


def test_golden_lines(spark):
    run = BillingRun(golden_inputs(spark))
    got = {
        (r.order_id, r.lot_seq, r.shortage): (r.region, r.scancode, r.alloc_qty, r.net_amt, r.gross_amt, r.discount, r.outcome)
        for r in run.lines.collect()
    }
    assert got == EXPECTED_LINES
    assert run.clean_lines().count() == 7
    assert run.error_lines().count() == 5


def test_empty_shipment_report_gives_empty_outputs(spark):
    inputs = golden_inputs(spark)
    inputs["shipments"] = inputs["shipments"].limit(0)
    run = BillingRun(inputs)
    assert run.demand.count() == 0
    assert run.lines.count() == 0
