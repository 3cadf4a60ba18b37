"""Ledger posting, daily replay, transfers and account totals against naive models and their laws."""

import os
import random

import brute_force
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotwise.config import DEMAND_COLUMNS, REGION_ORDER
from lotwise.operators.demand import billing_demand
from lotwise.plans import ledger, queries, stock_planning
from lotwise.plans.billing import BillingRun
from lotwise.sources.tables import read_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def run(spark, root):
    return BillingRun(read_inputs(spark, root))


def _rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_next_run_bills_exactly_what_is_left(spark, run, scratch):
    path = f"{scratch}/ledger"
    added = ledger.post_billed_shipments(run, path)
    ledger.post_billed_shipments(run, path)  # a repeated run adds nothing twice
    new = spark.read.parquet(path)
    refs = {r[0] for r in run.inputs["billed"].select("fulfilment_ref").distinct().collect()}
    posted = [r[0] for r in new.select("fulfilment_ref").collect() if r[0] not in refs]
    assert new.count() == run.inputs["billed"].count() + added.count()
    assert len(posted) == len(set(posted)) == added.count() > 0 and None not in posted

    t = run.inputs
    left = billing_demand(t["shipments"], new, t["products"], t["b2c"], t["b2b"], t["order_lines"])
    billed = run.lines.where("outcome = 'clean'").select("order_id", "sku").distinct()
    assert _rows(left, DEMAND_COLUMNS) == _rows(run.demand.join(billed, ["order_id", "sku"], "left_anti"), DEMAND_COLUMNS)
    errors = {tuple(r) for r in run.error_lines().select("order_id", "sku").collect()}
    assert all(r["has_errors"] == ((r["order_id"], r["sku"]) in errors) for r in added.collect())


def test_daily_replay_matches_model(spark, root, run):
    tables = {k: pd.read_parquet(os.path.join(root, f"{k}.parquet")) for k in run.inputs}
    days = []
    for day, shipments in tables["shipments"].groupby(tables["shipments"]["shipment_date"].dt.date):
        demand = brute_force.demand(tables | {"shipments": shipments})
        if len(demand):
            days.append(demand.assign(day=day, order_id=f"{day} " + demand["order_id"]))
    demand = pd.concat(days)
    lines = brute_force.allocate(demand, tables["stock"]).merge(demand[["order_id", "sku", "day"]], on=["order_id", "sku"])
    lines = lines[lines["qty"] > 0].astype({"stock_sku": object})
    expected = set()
    for (day, region, sku), group in lines.groupby(["day", "region", "stock_sku"], dropna=False):
        total = int(group.drop_duplicates(["order_id", "sku"])["qty"].sum())
        short = -int(group.loc[group["shortage"], "alloc_qty"].sum())
        expected.add((day, region, None if pd.isna(sku) else sku, total, total - short, short))
    found = stock_planning.daily_stock_replay(run.inputs).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_replay_of_one_day_equals_the_pool_summary(spark, root, run):
    same_day = run.inputs | {"shipments": run.inputs["shipments"].withColumn("shipment_date", F.lit("2026-11-01 10:00:00").cast("timestamp"))}
    columns = ["region", "stock_sku", "demand_units", "allocated_units", "short_units"]
    assert _rows(stock_planning.daily_stock_replay(same_day), columns) == _rows(queries.pool_shortage_summary(spark, root), columns)


def test_account_totals_add_up_to_the_demand(run):
    rows = ledger.shipments_by_account(run.inputs).collect()
    demand = {tuple(r[:2]): r[2] for r in run.demand.groupBy("code1", "code2").agg(F.sum("qty")).collect()}
    found = {}
    for r in rows:
        found[r["code1"], r["code2"]] = found.get((r["code1"], r["code2"]), 0) + r["stock_units"]
    assert {k: v for k, v in found.items() if k[0]} == demand and not found.get((None, None))
    unbilled = queries.dem_ops.unbilled_shipments(run.inputs["shipments"], run.inputs["billed"])
    assert sum(r["shipment_rows"] for r in rows) == unbilled.count()
    assert len({(r["code1"], r["code2"], r["month"]) for r in rows}) == len(rows)
    assert all(r["month"].day == 1 for r in rows)


def test_transfers_fill_needs_in_order(spark):
    draw = random.Random(9)
    sides = [[], []]
    expected = set()
    for sku in map(str, range(60)):
        needs, surplus = {}, {}
        for region in (*REGION_ORDER, "ELSEWHERE"):
            side = draw.choice([needs, surplus, None])
            if side is not None:
                side[region] = draw.randint(1, 9)
        sides[0] += [(region, sku, units) for region, units in needs.items()]
        sides[1] += [(region, sku, units) for region, units in surplus.items()]
        for taker in REGION_ORDER:
            for giver in REGION_ORDER:
                units = min(needs.get(taker, 0), surplus.get(giver, 0))
                if units:
                    needs[taker] -= units
                    surplus[giver] -= units
                    expected.add((sku, giver, taker, units))
    sides[0].append(("GUJARAT", None, 5))
    sides[1].append(("HARYANA", None, 5))
    tables = [spark.createDataFrame(rows, "region string, stock_sku string, units long") for rows in sides]
    assert {tuple(r) for r in stock_planning.plan_transfers(*tables).collect()} == expected


def test_transfers_of_a_run_keep_their_laws(run):
    needs = stock_planning.transfer_needs(run.allocation)
    surplus = stock_planning.transfer_surplus(run.inputs["stock"], run.allocation)
    moves = stock_planning.plan_transfers(needs, surplus).collect()
    givers, takers = ({(m["stock_sku"], m[side]) for m in moves} for side in ("from_region", "to_region"))
    assert moves and not givers & takers
    totals = [{r[0]: r[1] for r in df.groupBy("stock_sku").agg(F.sum("units")).collect()} for df in (needs, surplus)]
    moved = {}
    for m in moves:
        moved[m["stock_sku"]] = moved.get(m["stock_sku"], 0) + m["units"]
    assert moved == {sku: min(units, totals[1][sku]) for sku, units in totals[0].items() if sku in totals[1]}
