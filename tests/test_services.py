import json
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.operators import orders as od
from scorewatch.schemas import ORDER_REQUESTS, SHOP_PRODUCTS, SHOP_USERS


def test_orders_at_the_edges_of_each_rule(spark):
    # Made-up orders: unknown users and products, out of stock, and quantities not given, zero, negative and large.
    users = spark.createDataFrame([(7, "a", None)], SHOP_USERS)
    prices = {11: Decimal("0.00"), 12: Decimal("0.01"), 13: Decimal("1.00")}
    products = spark.createDataFrame([(i, f"p{i}", p, i != 13) for i, p in prices.items()], SHOP_PRODUCTS)
    asked = [(8, 11, 1), (7, 0, 1), (7, 13, 1), (7, 11, 5), (7, 12, None), (7, 12, 0), (7, 12, -1), (7, 12, 999)]
    reqs = spark.createDataFrame([(i, u, p, q, None) for i, (u, p, q) in enumerate(asked)], ORDER_REQUESTS)
    v = od.validate_orders(reqs, users, products)
    reasons = {r["seq"]: r["reason"] for r in v.collect()}
    assert [reasons[i] for i in range(4)] == ["user 8 does not exist", "product 0 does not exist", "product 13 is out of stock", None]
    totals = {r["seq"]: r["total_usd"] for r in od.price_orders(v).collect()}
    for i, (_, product, quantity) in enumerate(asked[3:], 3):
        assert totals[i] == prices[product] * (1 if quantity is None else quantity)
    ids = od.assign_ids(v.where("accepted").select("seq"), 10).collect()
    assert [r["order_id"] for r in sorted(ids, key=lambda r: r["seq"])] == list(range(11, 16))


def _replay(changes):
    """Replay a task change log one change at a time, as the service would."""
    live, gone, out, tasks = set(), set(), {}, {}
    spaces = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
    trim = lambda s: s.strip(spaces)
    for seq, op, tid, body in sorted(changes, key=lambda r: r[0]):
        if op not in ("create", "update", "delete"):
            out[seq] = "rejected"
            continue
        obj = None
        if body is not None:
            try:
                obj = json.loads(body)
            except ValueError:
                obj = None
        if op in ("update", "delete") and (tid is None or tid not in live):
            out[seq] = "not_found"
            continue
        if op == "delete":
            out[seq] = "applied"
            live.discard(tid)
            gone.add(tid)
            tasks.pop(tid, None)
            continue
        if not isinstance(obj, dict):
            out[seq] = "rejected"
            continue
        if op == "create":
            t = obj.get("title")
            if not isinstance(t, str) or not trim(t) or tid is None:
                out[seq] = "rejected"
            elif tid in live or tid in gone:
                out[seq] = "duplicate"
            else:
                out[seq] = "applied"
                live.add(tid)
                tasks[tid] = [trim(t), False]
            continue
        ok = True
        if "title" in obj and (not isinstance(obj["title"], str) or not trim(obj["title"])):
            ok = False
        if ok and "done" in obj and not isinstance(obj["done"], bool):
            ok = False
        out[seq] = "applied" if ok else "rejected"
        if ok:
            if "title" in obj:
                tasks[tid][0] = trim(obj["title"])
            if "done" in obj:
                tasks[tid][1] = obj["done"]
    return out, tasks
