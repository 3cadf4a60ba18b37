"""Allocation by expiry, reorders and the trace of revenue against naive models."""

import os
from datetime import timedelta

import brute_force
import pandas as pd
import pytest

from lotwise.operators.allocation import allocate_fifo
from lotwise.plans import audits, stock_planning
from lotwise.plans.billing import BillingRun
from lotwise.sources.tables import read_inputs, read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def run(spark, root):
    return BillingRun(read_inputs(spark, root))


@pytest.fixture(scope="module")
def tables(root, run):
    return {name: pd.read_parquet(os.path.join(root, f"{name}.parquet")).astype(object) for name in [*run.inputs, "lot_receipts"]}


def _plain(value):
    return None if value is None or pd.isna(value) else value


def _allocated_by_expiry(tables):
    """The rule demand by demand and lot by lot."""
    billed = {tuple(map(_plain, r)) for r in tables["billed"][["order_id", "sku", "qty", "fc"]].itertuples(index=False)}
    shipped = {}
    for r in tables["shipments"].sort_values("seq").itertuples():
        if r.fc != "XHJW" and tuple(map(_plain, (r.order_id, r.sku, r.qty, r.fc))) not in billed:
            shipped.setdefault((r.order_id, r.sku), r.shipment_date)
    receipts = {}
    for r in tables["lot_receipts"].sort_values("seq").itertuples():
        receipts.setdefault((r.region, _plain(r.scancode)), (_plain(r.received_at), _plain(r.expires_at)))
    pools = {}
    for r in tables["stock"].sort_values("seq").itertuples():
        code = _plain(r.scancode)
        dates = receipts.get((r.region, code), (None, None)) if code else (None, None)
        pools.setdefault((r.region, _plain(r.stock_sku)), []).append((r.seq, code, *dates, _plain(r.stock)))
    counters, out = {}, set()
    demands = brute_force.demand(tables).to_dict("records")
    for d in sorted(demands, key=lambda d: (d["order_id"].encode(), d["sku"].encode())):
        region, pool, left = brute_force.region_of(d["fc"]), _plain(d["stock_sku"]), d["qty"]
        if region is None or pool is None or left <= 0 or (region, pool) not in pools:
            continue
        row, time = (region, d["order_id"], d["sku"], d["qty"], pool), shipped[d["order_id"], d["sku"]]
        in_turn = sorted(pools[region, pool], key=lambda lot: (lot[3] is None, lot[3] or time, lot[0]))
        for seq, code, received, expires, stock in in_turn:
            if left == 0 or (received is not None and received > time) or (expires is not None and expires <= time):
                continue
            counter = (region, code or seq)
            held = counters.setdefault(counter, stock)
            units = left if held is None else min(left, max(0, held))
            if held is not None:
                counters[counter] = held - units
            if units:
                out.add((*row, seq, code, expires and expires.to_pydatetime().replace(tzinfo=None), units))
            left -= units
        if left:
            out.add((*row, None, None, None, -left))
    return out


def test_lots_that_expire_first_go_out_first(spark, root, run, tables):
    rows = [tuple(r) for r in stock_planning.expiry_allocation(run, read_table(spark, root, "lot_receipts")).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _allocated_by_expiry(tables)
    assert any(r[-1] < 0 for r in rows) and any(r[-2] for r in rows)


def test_without_receipts_lots_go_out_in_stock_order(spark, root, run):
    columns = ["order_id", "sku", "lot_seq", "alloc_qty"]
    none = read_table(spark, root, "lot_receipts").limit(0)
    found = stock_planning.expiry_allocation(run, none).where("alloc_qty > 0").select(columns)
    plain = allocate_fifo(run.routed, run.inputs["stock"], run.allocation).where("alloc_qty > 0 and lot_seq is not null").select(columns)
    assert sorted(found.collect()) == sorted(plain.collect())


def test_reorders_cover_unfilled_units_and_four_weeks(run, tables):
    listings = {}
    for r in tables["products"].sort_values("seq").itertuples():
        first = listings.setdefault(_plain(r.sku), [None, None])
        first[0], first[1] = first[0] or _plain(r.stock_sku), _plain(r.moq) if first[1] is None else first[1]
    kept = [r for r in tables["shipments"].sort_values("seq").itertuples() if r.fc != "XHJW"]
    begin = max(r.shipment_date.date() for r in kept) - timedelta(days=27)
    pools, seen = {}, set()

    def add(region, sku, side, units):
        if _plain(region) and _plain(sku) and _plain(units) is not None:
            pools.setdefault((region, sku), [0, 0, 0])[side] += int(units)

    for r in kept:
        if r.shipment_item_id not in seen and r.shipment_date.date() >= begin and _plain(r.sku) in listings:
            stock_sku, moq = listings[r.sku]
            add(brute_force.region_of(r.fc), stock_sku, 0, None if _plain(r.qty) is None or moq is None else r.qty * moq)
        seen.add(r.shipment_item_id)
    lines = brute_force.allocate(brute_force.demand(tables), tables["stock"]).astype(object)
    taken = {}
    for r in lines.itertuples():
        if r.shortage:
            add(r.region, r.stock_sku, 1, -r.alloc_qty)
        elif _plain(r.lot_seq) is None:
            add(r.region, r.stock_sku, 1, r.alloc_qty)
        else:
            taken[r.lot_seq] = taken.get(r.lot_seq, 0) + r.alloc_qty
    unknown = set()
    for r in tables["stock"].itertuples():
        if _plain(r.stock) is None:
            unknown.add((r.region, r.stock_sku))
        else:
            add(r.region, r.stock_sku, 2, max(0, r.stock - taken.get(r.seq, 0)))
    expected = {(*pool, *u, u[0] + u[1] - u[2]) for pool, u in pools.items() if pool not in unknown and u[0] + u[1] > u[2]}
    found = [tuple(r) for r in stock_planning.reorder_plan(run).collect()]
    assert len(found) == len(expected) and set(found) == expected and found


def test_every_order_item_ends_somewhere(run, tables):
    lines = {}
    for r in brute_force.lines(tables).itertuples():
        lines.setdefault((r.order_id, r.sku), set()).add(r.outcome)
    demand = {(d["order_id"], d["sku"]): d for d in brute_force.demand(tables).to_dict("records")}
    billed, shipped = (set(zip(tables[t]["order_id"], tables[t]["sku"], strict=True)) for t in ("billed", "shipments"))

    def outcome(item):
        if item in lines:
            return "part_clean" if len(lines[item]) == 2 else next(iter(lines[item]))
        if item in demand:
            return "unrouted" if brute_force.region_of(demand[item]["fc"]) is None else "no_units"
        return "billed" if item in billed else "excluded" if item in shipped else "not_shipped"

    found = audits.trace_order_revenue(run).collect()
    ordered = tables["order_lines"]
    ordered = ordered[ordered["sku"].str.contains("FBA", na=False) & ordered["item_status"].isin(["Shipping", "Shipped"])]
    items = set(zip(ordered["order_id"], ordered["sku"], strict=True))
    assert {(r["order_id"], r["sku"]): r["outcome"] for r in found} == {item: outcome(item) for item in items}
    assert len(found) == len(items)
    due = {(r["order_id"], r["sku"]): r["net_amt"] for r in found if (r["order_id"], r["sku"]) in demand}
    assert due == {item: demand[item]["net_amt"] for item in due}
