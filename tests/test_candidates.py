"""Allocation over made-up candidate tables against walking their rows one by one."""

import random

import pytest
from pyspark.sql import functions as F

from lotwise.operators.candidates import allocate_stock

SCHEMA = "`Ship Area` string, `order.ref` string, item string, needed int, position int, code string, `on hand` int, lot string, nr map<string,int>"
NAMES = dict(
    order_col="order.ref", sku_col="item", required_col="needed", available_col="on hand", scancode_col="code", lot_order_col="position",
    region_col="Ship Area", allocated_col="given", shortage_col="short",
)


def walked(rows):
    """The allocation rule as stated, row by row."""
    out, counters, outstanding, last = [], {}, {}, {}
    key = lambda r: tuple("" if v is None else "=" + v for v in r[:3])
    for r in sorted(rows, key=lambda r: (key(r), r[4])):
        demand, counter = key(r), (r[0], r[5])
        left = outstanding.setdefault(demand, r[3])
        given = 0
        if left > 0:
            have = counters.setdefault(counter, r[6])
            given = left if have is None else max(0, min(left, have))
            outstanding[demand] -= given
            if have is not None:
                counters[counter] -= given
        out.append((*r, given, False))
        last[demand] = r
    return out + [(*last[d][:6], 0, *last[d][7:], -left, True) for d, left in outstanding.items() if left > 0]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_candidate_table_matches_the_rule(spark, seed):
    draw = random.Random(seed)
    rows = []
    for area in ("A", "B", None):
        # Lists of lots; some demands share one, and lists share codes.
        lists = [[(f"C{draw.randint(0, 9)}", draw.choice([None, 0, -2, 1, 3, 8, 20])) for _ in range(draw.randint(1, 4))] for _ in range(6)]
        for i in range(30):
            needed = draw.choice([-1, 0, 1, 2, 5, 9])
            for position, (code, on_hand) in enumerate(draw.choice(lists)):
                rows.append((area, draw.choice([None, "", "o1", "o2", "é"]), f"k{i}", needed, position, code, on_hand, "kept", {"x": i}))
    draw.shuffle(rows)
    found = allocate_stock(spark.createDataFrame(rows, SCHEMA), **NAMES)
    assert found.dtypes == [*spark.createDataFrame([], SCHEMA).dtypes, ("given", "bigint"), ("short", "boolean")]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, walked(rows)))


def test_lots_without_a_code_are_shared_by_the_demands_that_list_them(spark):
    rows = [("A", order, "k", 3, 1, None, 4, "x", None) for order in ("o1", "o2")] + [("A", "o3", "k", 2, None, None, None, "x", None)]
    found = allocate_stock(spark.createDataFrame(rows, SCHEMA), **NAMES).select("`order.ref`", "given", "`on hand`").collect()
    assert sorted(map(tuple, found)) == [("o1", 3, 4), ("o2", -2, 0), ("o2", 1, 4), ("o3", 2, None)]


def test_taken_result_names_are_refused(spark):
    with pytest.raises(ValueError, match="needed"):
        allocate_stock(spark.createDataFrame([], SCHEMA), **NAMES | {"allocated_col": "needed"})
