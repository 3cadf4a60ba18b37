"""Data-quality and run reports against direct pandas computations."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.plans import queries
from lotwise.plans.billing import BillingRun
from lotwise.plans.reports import order_report
from lotwise.sources.tables import read_inputs


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


def _pd(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def test_duplicate_product_skus(spark, root):
    p = _pd(root, "products")
    exp = p.groupby("sku").filter(lambda g: len(g) >= 2)
    got = queries.duplicate_product_skus(spark, root).toPandas()
    assert sorted(got["sku"]) == sorted(exp["sku"].unique())
    for r in got.itertuples():
        g = p[p["sku"] == r.sku]
        assert (r.rows, r.moq_values, r.stock_sku_values, r.first_seq) == (
            len(g), g["moq"].nunique(), g["stock_sku"].nunique(), g["seq"].min())


def test_repeated_shipments(spark, root):
    s = _pd(root, "shipments")
    got = {r.shipment_item_id: r for r in queries.repeated_shipments(spark, root).collect()}
    groups = {k: g for k, g in s.groupby("shipment_item_id") if len(g) >= 2}
    assert set(got) == set(groups)
    for k, g in groups.items():
        same = len(g[["order_id", "sku", "qty", "fc"]].astype(str).drop_duplicates()) == 1
        assert (got[k].rows, got[k].first_seq, got[k].last_seq, got[k].same_content) == (len(g), g.seq.min(), g.seq.max(), same)


def test_multi_state_orders(spark, root):
    b = _pd(root, "b2c").sort_values("seq")
    got = {r.order_id: (list(r.states), r.first_state) for r in queries.multi_state_orders(spark, root).collect()}
    exp = {}
    for oid, g in b.groupby("order_id"):
        states = sorted(set(g["ship_to_state"].dropna()), key=lambda x: x.encode())
        if len(states) >= 2:
            first = g.iloc[0]["ship_to_state"]
            exp[oid] = (states, None if pd.isna(first) else first)
    assert got == exp


def test_amount_parse_failures_are_unreadable_text(spark, root):
    got = queries.amount_parse_failures(spark, root)
    assert got.where(F.col("raw_value").rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")).count() == 0
    assert got.where(F.trim("raw_value") == "").count() == 0
    assert got.count() > 0


def test_stock_anomalies_flags(spark, root):
    st = _pd(root, "stock")
    got = queries.stock_anomalies(spark, root).toPandas()
    assert set(got[got.issue == "null_stock"].lot_seq) == set(st[st.stock.isna()].seq)
    assert set(got[got.issue == "negative_stock"].lot_seq) == set(st[st.stock < 0].seq)
    assert set(got[got.issue == "zero_mrp"].lot_seq) == set(st[st.mrp == 0].seq)
    coded = st[st.scancode.notna()]
    rep = coded.groupby(["region", "stock_sku", "scancode"]).seq.transform("count") > 1
    assert set(got[got.issue == "repeated_scancode"].lot_seq) == set(coded[rep].seq)
    shared = coded.groupby(["region", "scancode"]).stock_sku.transform("nunique") > 1
    assert set(got[got.issue == "shared_scancode"].lot_seq) == set(coded[shared].seq)


def test_run_reports_hold_their_laws(spark, root):
    run = BillingRun(read_inputs(spark, root))
    a = run.allocation
    from lotwise.plans.reports import lot_remaining_stock, pool_shortage_summary, error_reasons
    summary = pool_shortage_summary(run.routed, a.allocations, a.lotless, a.shortages)
    assert summary.where(F.col("allocated_units") + F.col("short_units") != F.col("demand_units")).count() == 0
    reasons = error_reasons(run.error_lines())
    flags = ["zero_net", "negative_discount", "negative_alloc", "missing_alloc", "missing_net", "missing_discount"]
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.col(f)
    assert reasons.where(~any_flag).count() == 0
    assert reasons.where(F.col("shortage") & ~F.col("negative_alloc")).count() == 0
    remaining = lot_remaining_stock(run.inputs["stock"], a.allocations)
    assert remaining.count() == run.inputs["stock"].count()
    report = order_report(run.demand, run.lines).toPandas()
    for sheet, g in report.groupby("sheet"):
        assert sorted(g.row_no) == list(range(1, len(g) + 1)), sheet
    demand_rows = report[report.sheet == "demand"].sort_values("row_no")
    keys = list(zip(demand_rows.order_id, demand_rows.sku))
    assert keys == sorted(keys, key=lambda k: (k[0].encode(), k[1].encode()))
