"""Connected components and linked stock pools on long chains."""

import random

from pyspark.sql import functions as F

from lotwise import session
from lotwise.operators import components
from lotwise.operators.allocation import Allocation, linked_pool_components
from lotwise.operators.components import connected_components


def test_chains_stars_and_lone_nodes(spark):
    order = list(range(200))
    random.Random(4).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(1000, n) for n in range(1001, 1050)]
    edges = spark.createDataFrame(chain + star + [(5000, 5000), (1000, 1001), (None, 3)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(edges, "x", "y").collect()}
    assert found == {n: 0 for n in order} | {n: 1000 for n in range(1000, 1050)} | {5000: 5000}


def test_two_hundred_pools_linked_in_a_row(spark):
    # Each pool shares one scancode with the next; region Q holds a pool of the same name alone.
    rows = [("P", f"S{i:03}", f"c{i + k}") for i in range(200) for k in (0, 1)] + [("Q", "S007", "c7"), ("Q", "S008", None)]
    found = linked_pool_components(spark.createDataFrame(rows, "region string, stock_sku string, scancode string")).collect()
    assert {(r["region"], r["stock_sku"], r["component"], r["pools"]) for r in found} == {
        ("P", f"S{i:03}", "S000", 200) for i in range(200)
    } | {("Q", "S007", "S007", 1), ("Q", "S008", "S008", 1)}


def test_given_edges_are_read_once(spark, scratch, monkeypatch):
    spark.range(10).select("id", (F.col("id") + 1).alias("next")).write.parquet(f"{scratch}/pairs")
    reads = []

    def written(df, purpose):
        reads.append(any(f"{scratch}/pairs" in file for file in df.inputFiles()))
        return session.written(df, purpose)

    monkeypatch.setattr(components, "written", written)
    found = connected_components(spark.read.parquet(f"{scratch}/pairs"), "id", "next").collect()
    assert {r["component"] for r in found} == {0} and len(found) == 11
    assert reads.count(True) == 1


def test_a_task_runs_many_linked_components(spark):
    # 300 pairs of pools share one scancode each: the first order of a pair takes 3 of its 4 units.
    pairs = spark.range(300).select(F.format_string("%03d", "id").alias("n"), F.explode(F.array(F.lit("a"), F.lit("b"))).alias("side"))
    pool = F.concat("n", "side")
    demand = pairs.select(F.lit("R").alias("region"), pool.alias("stock_sku"), pool.alias("order_id"), F.lit("k").alias("sku"), F.lit(3).cast("long").alias("qty"))
    stock = pairs.select(
        F.hash(pool).cast("long").alias("seq"), F.lit("R").alias("region"), pool.alias("stock_sku"), F.col("n").alias("scancode"),
        F.lit(1.5).alias("mrp"), F.lit(4).cast("long").alias("stock"),
    )
    run = Allocation(demand, stock)
    given = {(r["order_id"], r["alloc_qty"]) for r in run.allocations.collect()}
    short = {(r["order_id"], r["alloc_qty"]) for r in run.shortages.collect()}
    assert given == {(f"{n:03}{side}", units) for n in range(300) for side, units in (("a", 3), ("b", 1))}
    assert short == {(f"{n:03}b", -2) for n in range(300)}
