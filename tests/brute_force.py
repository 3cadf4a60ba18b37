"""A deliberately naive, single-process model of the billing job, used only
as a test oracle: it walks every candidate row in order with Python dicts,
exactly as the allocation rule is stated, and shares no code with the
library."""

from __future__ import annotations

import math
import re

import pandas as pd

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
RULES = [
    (("PNQ", "BOM"), "MAHARASHTRA", "AMAZON(MAHARASHTRA)", "1234567890"),
    (("BLR",), "KARNATAKA", "AMAZON(KARNATAKA)", "1234567892"),
    (("AMD",), "GUJARAT", "AMAZON(GUJARAT)", "1234567894"),
    (("DEL",), "HARYANA", "AMAZON(HARYANA)", "1234567893"),
]


def _na(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA or v is pd.NaT


def _num(v) -> float:
    if _na(v) or not NUMBER.match(v):
        return 0.0
    return float(v.strip())


def region_of(fc):
    if _na(fc):
        return None
    for prefixes, region, _, _ in RULES:
        if any(fc.startswith(p) for p in prefixes):
            return region
    return None


def codes_of(fc, state):
    if not _na(fc) and not _na(state):
        for prefixes, region, name, number in RULES:
            if any(fc.startswith(p) for p in prefixes) and state.upper() == region:
                return name, number
    return "AMAZON(OMS)", "1234567891"


def demand(t: dict[str, pd.DataFrame]) -> pd.DataFrame:
    ship = t["shipments"].sort_values("seq")
    billed = set()
    for r in t["billed"].itertuples(index=False):
        billed.add(tuple(None if _na(v) else v for v in (r.order_id, r.sku, r.qty, r.fc)))
    products: dict[str, list] = {}
    for r in t["products"].sort_values("seq").itertuples(index=False):
        if not _na(r.sku):
            products.setdefault(r.sku, []).append(r)

    def first_state(df, col):
        out = {}
        for r in df.sort_values("seq").itertuples(index=False):
            if r.order_id not in out:
                v = getattr(r, col)
                out[r.order_id] = None if _na(v) else v
        return out

    c_state, b_state = first_state(t["b2c"], "ship_to_state"), first_state(t["b2b"], "bill_to_state")
    lines: dict[tuple, list] = {}
    for r in t["order_lines"].sort_values("seq").itertuples(index=False):
        if _na(r.sku) or "FBA" not in r.sku or r.item_status not in ("Shipping", "Shipped"):
            continue
        net = _num(r.item_price) + _num(r.shipping_price) + _num(r.gift_wrap_price)
        net = net - _num(r.item_promotion_discount) - _num(r.ship_promotion_discount)
        lines.setdefault((r.order_id, r.sku), []).append((r.seq, net))

    groups: dict[tuple, list] = {}
    for r in ship.itertuples(index=False):
        if r.fc == "XHJW":
            continue
        key = tuple(None if _na(v) else v for v in (r.order_id, r.sku, r.qty, r.fc))
        if key in billed:
            continue
        prods = products.get(r.sku, [None]) if not _na(r.sku) else [None]
        oid = None if _na(r.order_id) else r.order_id
        state = None
        if oid is not None:
            state = c_state.get(oid)
            if state is None:
                state = b_state.get(oid)
        for p in prods:
            moq = None if p is None or _na(p.moq) else int(p.moq)
            stock_sku = None if p is None or _na(p.stock_sku) else p.stock_sku
            qty = None if _na(r.qty) or moq is None else int(r.qty) * moq
            amounts = lines.get((oid, r.sku), [(None, None)]) if oid is not None and not _na(r.sku) else [(None, None)]
            for _, net in amounts:
                code1, code2 = codes_of(None if _na(r.fc) else r.fc, state)
                if oid is None or _na(r.sku):
                    continue
                groups.setdefault((oid, r.sku), []).append(
                    dict(qty=qty, fc=None if _na(r.fc) else r.fc, moq=moq, stock_sku=stock_sku,
                         ship_state=state, net_amt=net, code1=code1, code2=code2)
                )
    rows = []
    for (oid, sku), rs in groups.items():
        out = dict(order_id=oid, sku=sku, qty=sum(x["qty"] for x in rs if x["qty"] is not None))
        for c in ("fc", "moq", "stock_sku", "ship_state", "net_amt", "code1", "code2"):
            out[c] = next((x[c] for x in rs if x[c] is not None), None)
        rows.append(out)
    return pd.DataFrame(rows)


def allocate(dem: pd.DataFrame, stock: pd.DataFrame) -> pd.DataFrame:
    """All candidate rows with alloc_qty, plus shortage rows (shortage=True)."""
    out = []
    lots_by_pool: dict[tuple, list] = {}
    for r in stock.sort_values("seq").itertuples(index=False):
        if not _na(r.stock_sku):
            lots_by_pool.setdefault((r.region, r.stock_sku), []).append(r)
    dem = dem.copy()
    dem["region"] = [region_of(fc) for fc in dem["fc"]]
    dem = dem[dem["region"].notna()]
    for region in sorted(set(dem["region"])):
        d = dem[dem["region"] == region]
        d = d.assign(_k=[(o.encode(), s.encode()) for o, s in zip(d["order_id"], d["sku"])]).sort_values("_k")
        counters: dict = {}
        for r in d.itertuples(index=False):
            outstanding = int(r.qty)
            pool = lots_by_pool.get((region, r.stock_sku), []) if not _na(r.stock_sku) else []
            cand = pool if pool else [None]
            last = None
            for lot in cand:
                key = ("lotless", r.order_id, r.sku) if lot is None else (
                    ("code", lot.scancode) if not _na(lot.scancode) else ("lot", lot.seq))
                stock_v = None if lot is None or _na(lot.stock) else int(lot.stock)
                alloc = 0
                if outstanding > 0:
                    if key not in counters:
                        counters[key] = stock_v
                    c = counters[key]
                    if c is None:
                        alloc, outstanding = outstanding, 0
                    elif c > 0:
                        alloc = min(outstanding, c)
                        counters[key] = c - alloc
                        outstanding -= alloc
                row = dict(region=region, order_id=r.order_id, sku=r.sku, qty=int(r.qty),
                           stock_sku=None if _na(r.stock_sku) else r.stock_sku,
                           lot_seq=None if lot is None else int(lot.seq),
                           scancode=None if lot is None or _na(lot.scancode) else lot.scancode,
                           mrp=None if lot is None or _na(lot.mrp) else float(lot.mrp),
                           stock=stock_v, alloc_qty=alloc, shortage=False)
                out.append(row)
                last = row
            if outstanding > 0 and pool:
                s = dict(last)
                s.update(alloc_qty=-outstanding, stock=0, shortage=True)
                out.append(s)
    return pd.DataFrame(out)


def lines(t: dict[str, pd.DataFrame]) -> pd.DataFrame:
    dem = demand(t)
    cand = allocate(dem, t["stock"])
    cand = cand[cand["alloc_qty"] != 0]
    d = dem.set_index(["order_id", "sku"])
    out = []
    for r in cand.to_dict("records"):
        dr = d.loc[(r["order_id"], r["sku"])]
        net = dr["net_amt"]
        net = None if _na(net) else net * r["alloc_qty"] / r["qty"]
        gross = None if _na(r["mrp"]) else r["mrp"] * r["alloc_qty"]
        disc = None if gross is None or net is None else gross - net
        err = (net is not None and net == 0) or (disc is not None and disc < 0) or r["alloc_qty"] < 0 \
            or net is None or disc is None
        out.append(dict(r, fc=dr["fc"], moq=dr["moq"], ship_state=dr["ship_state"], net_amt=net,
                        code1=dr["code1"], code2=dr["code2"], gross_amt=gross, discount=disc,
                        outcome="error" if err else "clean"))
    return pd.DataFrame(out)
