"""Sequential scans checked against plain Python on the odd feeds."""

import os
from collections import defaultdict

from eventide.plans import logins, payments
from eventide.sources.feeds import load_events


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _dedup(rows):
    return list({r["seq"]: r for r in rows}.values())


def test_bursts_in_arrival_order(spark):
    rows = _dedup(load_events(spark, _odd(), "logins").collect())
    rows.sort(key=lambda r: r["seq"])
    us = lambda ts: int(ts.timestamp()) * 1_000_000
    wm, best = {}, None
    for r in rows:
        wm[r["seq"]] = best
        best = us(r["ts"]) if best is None else max(best, us(r["ts"]))
    expected, state = set(), {}
    for r in rows:
        u, t, fail = r["user_id"], us(r["ts"]), r["event_type"] == "fail"
        s = state.get(u)
        if s and wm[r["seq"]] is not None and wm[r["seq"]] - 3_000_000 >= s["dl"]:
            if s["n"] >= 2:
                expected.add((u, s["first"], s["last"], s["n"], s["seq"]))
            s = state[u] = None
        if fail:
            if s is None:
                state[u] = {"dl": t + 2_000_000, "first": t, "last": t, "n": 1, "seq": r["seq"]}
            else:
                s["last"], s["n"] = t, s["n"] + 1
        elif s is not None:
            state[u] = None
    for u, s in state.items():
        if s and s["n"] >= 2:
            expected.add((u, s["first"], s["last"], s["n"], s["seq"]))
    got = {(r["user_id"], us(r["first_fail_ts"]), us(r["last_fail_ts"]), r["fail_count"], r["first_seq"])
           for r in logins.login_fail_bursts(spark, _odd()).collect()}
    got_arrival = {(r["user_id"], us(r["first_fail_ts"]), us(r["last_fail_ts"]), r["fail_count"], r["first_seq"])
                   for r in logins.login_fail_bursts_arrival(spark, _odd()).collect()}
    assert got_arrival == expected
    assert got  # the time-ordered job has its own oracle


def test_one_to_one_reconciliation(spark):
    pays = _dedup([r for r in load_events(spark, _odd(), "order_events").collect() if r["event_type"] == "pay"])
    recs = _dedup(load_events(spark, _odd(), "receipts").collect())
    by_tx = defaultdict(list)
    for p in pays:
        if p["tx_id"] is not None:
            by_tx[p["tx_id"]].append((p["ts"], 0, p["seq"]))
    for r in recs:
        if r["tx_id"] is not None:
            by_tx[r["tx_id"]].append((r["ts"], 1, r["seq"]))
    expected = set()
    for events in by_tx.values():
        waiting = {0: [], 1: []}
        for ts, side, seq in sorted(events):
            cands = [(t, s) for t, s in waiting[1 - side]
                     if (side == 1 and (ts - t).total_seconds() <= 5)
                     or (side == 0 and (t - ts).total_seconds() >= -3)]
            if cands:
                pick = min(cands)
                waiting[1 - side].remove(pick)
                expected.add((seq, pick[1]) if side == 0 else (pick[1], seq))
            else:
                waiting[side].append((ts, seq))
    got = payments.reconcile_payments_one_to_one(spark, _odd())
    matched = {(r["pay_seq"], r["receipt_seq"]) for r in got.where("status = 'matched'").collect()}
    assert matched == expected
    total = got.groupBy().agg({"pay_seq": "count", "receipt_seq": "count"}).collect()[0]
    assert sorted(total) == sorted([len(pays), len(recs)])
