"""The whole job on the given tables against the naive model."""

import os

import brute_force
import pandas as pd
import pytest

from lotwise.plans.billing import BillingRun
from lotwise.sources.tables import read_inputs

DEMAND = ["order_id", "sku", "qty", "fc", "moq", "stock_sku", "ship_state", "net_amt", "code1", "code2"]
LINE_KEY = ["order_id", "sku", "lot_seq", "shortage"]
LINE_VALUES = ["region", "alloc_qty", "net_amt", "gross_amt", "discount", "scancode", "mrp", "outcome", "fc", "code1"]


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a == b) | (a.isna() & b.isna())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_model(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    inputs = read_inputs(spark, root)
    tables = {k: pd.read_parquet(os.path.join(root, f"{k}.parquet")) for k in inputs}
    run = BillingRun(inputs)

    got = run.demand.toPandas()[DEMAND]
    exp = brute_force.demand(tables)[DEMAND]
    m = got.merge(exp, on=["order_id", "sku"], how="outer", suffixes=("_g", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in DEMAND[2:]:
        assert _same(m[c + "_g"], m[c + "_e"]).all(), c

    got_l = run.lines.toPandas()
    exp_l = brute_force.lines(tables)
    for df in (got_l, exp_l):
        df["lot_seq"] = df["lot_seq"].astype("Int64")
    m = got_l.merge(exp_l, on=LINE_KEY, how="outer", suffixes=("_g", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    assert len(got_l) == len(exp_l)
    for c in LINE_VALUES:
        assert _same(m[c + "_g"], m[c + "_e"]).all(), c
