"""Allocator cases, traced by hand, and randomized pools against a naive model."""

import random

import brute_force
import pandas as pd
import pytest
from fixtures import allocation_inputs
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwise.operators.allocation import Allocation, allocate_fifo, allocation_lines, linked_pool_components


# Hand-traced allocator cases: (demands, lots, expected nonzero rows).  Each
# case runs in a region of its own, so one allocation run checks them all.
CASES = {
    "exact_fit": (
        [("d1", "k", 3, "A")], [(1, "A", "S1", 1.0, 3), (2, "A", "S2", 1.0, 5)], [("d1", "S1", 3)],
    ),
    "nothing_on_hand": (
        [("d1", "k", 2, "A")], [(1, "A", "S1", 1.0, 0), (2, "A", "S2", 1.0, -4)], [("d1", "S2", -2)],
    ),
    "non_positive_demand": (
        [("d1", "k", 0, "A"), ("d2", "k", -1, "A"), ("d3", "k", 1, "A")], [(1, "A", "S1", 1.0, 1)], [("d3", "S1", 1)],
    ),
    "repeated_scancode": (
        [("d1", "k", 5, "A")], [(1, "A", "S1", 1.0, 2), (2, "A", "S1", 7.0, 9)], [("d1", "S1", -3), ("d1", "S1", 2)],
    ),
    "shared_scancode": (
        [("d1", "k", 3, "A"), ("d2", "k", 3, "B")], [(1, "A", "S1", 1.0, 4), (2, "B", "S1", 1.0, 100)],
        [("d1", "S1", 3), ("d2", "S1", -2), ("d2", "S1", 1)],
    ),
    "first_row_reached": (
        [("d1", "k", 1, "A"), ("d2", "k", 3, "B")],
        [(1, "A", "S0", 1.0, 5), (2, "A", "S1", 1.0, 1), (3, "B", "S1", 1.0, 9)],
        [("d1", "S0", 1), ("d2", "S1", 3)],
    ),
    "unlimited_and_lotless": (
        [("d1", "k", 7, "A"), ("d2", "k", 4, "Z"), ("d3", "k", 2, None)],
        [(1, "A", "S1", 1.0, 2), (2, "A", "S2", 1.0, None), (3, "A", "S3", 1.0, 50)],
        [("d1", "S1", 2), ("d1", "S2", 5), ("d2", None, 4), ("d3", None, 2)],
    ),
    # Demand beyond all finite stock of linked pools: from the unlimited lot in one pool, short in the other.
    "linked_beyond_stock": (
        [("d1", "k", 20, "A"), ("d2", "k", 5, "A"), ("d3", "k", 6, "A"), ("e1", "k", 12, "B"), ("e2", "k", 4, "B")],
        [(1, "A", "S1", 1.0, 2), (2, "A", "S2", 1.0, None), (3, "B", "S1", 1.0, 9)],
        [("d1", "S1", 2), ("d1", "S2", 18), ("d2", "S2", 5), ("d3", "S2", 6), ("e1", "S1", -12), ("e2", "S1", -4)],
    ),
}


def _run_cases(spark, cases):
    demands, lots, seq = [], [], 0
    for name, (dem, lot, _) in cases.items():
        demands += [(name, *d) for d in dem]
        for _, *rest in lot:
            seq += 1
            lots.append((name, seq, *rest))
    demand, stock = allocation_inputs(spark, demands, lots)
    rows = allocation_lines(demand, stock).collect()
    got = {name: [] for name in cases}
    for r in rows:
        got[r.region].append((r.order_id, r.scancode, r.alloc_qty))
    return {name: sorted(v, key=str) for name, v in got.items()}


def test_hand_traced_cases(spark):
    got = _run_cases(spark, CASES)
    for name, (_, _, expected) in CASES.items():
        assert got[name] == sorted(expected, key=str), name


def test_repeated_scancode_shortage_uses_last_lot(spark):
    demand, stock = allocation_inputs(
        spark, [("R", "d1", "k", 5, "A")], [("R", 1, "A", "S1", 1.0, 2), ("R", 2, "A", "S1", 7.0, 9)]
    )
    rows = sorted((r.lot_seq, r.alloc_qty, r.mrp, r.shortage) for r in allocation_lines(demand, stock).collect())
    assert rows == [(1, 2, 1.0, False), (2, -3, 7.0, True)]


def test_components_link_transitively_within_region(spark):
    lots = [
        ("R", 1, "A", "x", 1.0, 1), ("R", 2, "B", "x", 1.0, 1), ("R", 3, "B", "y", 1.0, 1),
        ("R", 4, "C", "y", 1.0, 1), ("R", 5, "D", "z", 1.0, 1), ("Q", 6, "E", "x", 1.0, 1),
        ("R", 7, "F", None, 1.0, 1), ("R", 8, "G", None, 1.0, 1),
    ]
    _, stock = allocation_inputs(spark, [], lots)
    got = {(r.region, r.stock_sku): (r.component, r.pools) for r in linked_pool_components(stock).collect()}
    assert got == {
        ("R", "A"): ("A", 3), ("R", "B"): ("A", 3), ("R", "C"): ("A", 3), ("R", "D"): ("D", 1),
        ("Q", "E"): ("E", 1), ("R", "F"): ("F", 1), ("R", "G"): ("G", 1),
    }


def _random_case(seed: int, region_pair=("R1", "R2")):
    rnd = random.Random(seed)
    pools = [f"P{i}" for i in range(rnd.randint(1, 6))]
    codes = [f"C{i}" for i in range(rnd.randint(2, 10))]
    lots = []
    for region in region_pair:
        for pool in pools:
            for _ in range(rnd.randint(0, 4)):
                stock = rnd.choice([None, -2, 0, 1, 2, 3, 5, 8, 20])
                code = rnd.choice(codes + [None])
                lots.append((region, pool, code, float(rnd.randint(0, 3)), stock))
    demands = []
    for i in range(rnd.randint(1, 30)):
        region = rnd.choice(region_pair)
        pool = rnd.choice(pools + [None, "NOPE"])
        demands.append((region, f"o{rnd.randint(0, 9)}", f"s{i}", rnd.choice([-1, 0, 1, 2, 3, 7, 12]), pool))
    rnd.shuffle(lots)
    return demands, lots


def _many_cases(seeds):
    """Several random cases, each in its own pair of regions, with unique lot seqs."""
    demands, lots = [], []
    for i, seed in enumerate(seeds):
        d, l = _random_case(seed, (f"A{i}", f"B{i}"))
        demands += d
        lots += l
    lots = [(r, seq, *rest) for seq, (r, *rest) in enumerate(lots, start=1)]
    return demands, lots


def _model(demands, lots):
    """Run the naive model region by region (it routes by centre code, so each
    region is given a routable centre and a known region name)."""
    out = []
    for region in sorted({d[0] for d in demands} | {l[0] for l in lots}):
        dem = pd.DataFrame([d for d in demands if d[0] == region], columns=["region", "order_id", "sku", "qty", "stock_sku"])
        stock = pd.DataFrame([l for l in lots if l[0] == region], columns=["region", "seq", "stock_sku", "scancode", "mrp", "stock"])
        if dem.empty:
            continue
        dem["fc"] = "BOM1"
        stock["region"] = "MAHARASHTRA"
        res = brute_force.allocate(dem.drop(columns=["region"]), stock)
        if len(res):
            res["region"] = region
            out.append(res)
    return pd.concat(out) if out else pd.DataFrame(columns=["order_id", "sku", "lot_seq", "alloc_qty", "shortage"])


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=100_000), min_size=8, max_size=8))
def test_random_pools_match_naive_model(spark, seeds):
    demands, lots = _many_cases(seeds)
    expected = _model(demands, lots)
    demand, stock = allocation_inputs(spark, demands, lots)
    alloc = Allocation(demand, stock)
    got_all = {(r.region, r.order_id, r.sku, r.lot_seq): r.alloc_qty for r in allocate_fifo(demand, stock, alloc).collect()}
    exp_all = {
        (r.region, r.order_id, r.sku, None if pd.isna(r.lot_seq) else int(r.lot_seq)): int(r.alloc_qty)
        for r in expected.itertuples() if not r.shortage
    }
    assert got_all == exp_all
    got_lines = sorted(
        (r.region, r.order_id, r.sku, r.lot_seq if r.lot_seq is not None else -1, r.alloc_qty, r.shortage)
        for r in allocation_lines(demand, stock, alloc).collect()
    )
    exp_lines = sorted(
        (r.region, r.order_id, r.sku, -1 if pd.isna(r.lot_seq) else int(r.lot_seq), int(r.alloc_qty), bool(r.shortage))
        for r in expected.itertuples() if r.alloc_qty != 0
    )
    assert got_lines == exp_lines


@pytest.mark.parametrize("chunks", [1, 5])
def test_chunked_running_sums_match_plain_windows(spark, chunks):
    demands, lots = _many_cases(range(40, 48))
    demand, stock = allocation_inputs(spark, demands, lots)
    plain = Allocation(demand, stock)
    assert not plain.chunked
    base = sorted((tuple(r) for r in allocation_lines(demand, stock, plain).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", str(chunks))
    try:
        split = Allocation(demand, stock, max_task_rows=0)
        assert split.chunked
        got = sorted((tuple(r) for r in allocation_lines(demand, stock, split).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == base
