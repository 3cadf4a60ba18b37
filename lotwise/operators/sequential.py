"""The allocation rule applied row by row to linked components.

Runs inside Python tasks, so it imports nothing but pyarrow and is shipped
to executors by value (see ``lotwise.operators.allocation``).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa

LOT_COLUMNS = ["lot_seq", "scancode", "mrp"]
# What ``run_components`` reads; lots have no ``order_id``.
INPUT_COLUMNS = ["region", "component", "stock_sku", "order_id", "sku", "qty", *LOT_COLUMNS, "stock"]
RESULT_SCHEMA = pa.schema(
    [("region", pa.string()), ("stock_sku", pa.string()), ("order_id", pa.string()), ("sku", pa.string()),
     ("lot_seq", pa.int64()), ("scancode", pa.string()), ("mrp", pa.float64()),
     ("alloc_qty", pa.int64()), ("short_qty", pa.int64())]
)
# Results are handed back once this many rows have gathered.
ROWS_PER_BATCH = 10_000


def allocate_in_order(region: str, demands: list[tuple], lots: list[tuple]) -> list[tuple]:
    """Apply the allocation rule to one linked component, row by row.

    ``demands``: stock_sku, order_id, sku, qty.  ``lots``: stock_sku,
    lot_seq, scancode, mrp, stock.  Demands are visited by (order_id, sku) in
    binary (UTF-8) order, each over its pool's lots by lot_seq.  Returns

    * positive allocations (``short_qty`` 0),
    * one row per demand left short (``alloc_qty`` 0) on its pool's last lot,
    * one row per pool without an order: the unlimited lot that serves the
      pool's demand from now on, or no lot if that demand goes short.
    """
    out: list[tuple] = []
    pool_lots: dict[str, list[tuple]] = {}
    for pool, lot_seq, code, mrp, stock in sorted(lots, key=lambda r: r[1]):
        key = ("lot", lot_seq) if code is None else ("code", code)
        lot = (lot_seq, code, None if mrp != mrp else mrp)
        pool_lots.setdefault(pool, []).append((lot, key, stock))
    counters: dict[tuple, int | None] = {}
    no_lot = (None, None, None)
    rest: dict[str, tuple] = {}
    for pool, order_id, sku, outstanding in sorted(demands, key=lambda r: (r[1].encode(), r[2].encode())):
        rest[pool] = no_lot
        for lot, key, stock in pool_lots.get(pool, ()):
            if outstanding <= 0:
                break
            if key not in counters:
                counters[key] = stock
            counter = counters[key]
            if counter is None:
                out.append((region, pool, order_id, sku, *lot, outstanding, 0))
                outstanding = 0
                rest[pool] = lot
                break
            if counter <= 0:
                continue
            take = min(outstanding, counter)
            counters[key] = counter - take
            outstanding -= take
            out.append((region, pool, order_id, sku, *lot, take, 0))
        if outstanding > 0:
            out.append((region, pool, order_id, sku, *pool_lots[pool][-1][0], 0, outstanding))
    return out + [(region, pool, None, None, *lot, 0, 0) for pool, lot in rest.items()]


def run_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the rule to every component of a task's rows.

    The rows have ``INPUT_COLUMNS`` and come sorted by region and component,
    so only one component is held at a time.
    """
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: list[tuple] = []
    for (region, _), members in groupby(rows, key=lambda r: r[:2]):
        demands, lots = [], []
        for _, _, pool, order_id, sku, qty, lot_seq, code, mrp, stock in members:
            if order_id is not None:
                demands.append((pool, order_id, sku, qty))
            else:
                lots.append((pool, lot_seq, code, mrp, stock))
        out += allocate_in_order(region, demands, lots)
        if len(out) >= ROWS_PER_BATCH:
            yield _batch(out)
            out = []
    if out:
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), RESULT_SCHEMA)]
    return pa.RecordBatch.from_arrays(columns, schema=RESULT_SCHEMA)
