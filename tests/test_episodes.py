"""Failure bursts and one-to-one reconciliation against plain scans, on events made up for the tests."""

import random
from collections import Counter

from eventide.plans import logins, payments
from eventide.sources.schemas import FEEDS
from rows import BASE, epoch, orders, receipts
from rows import logins as login_rows


def plain_bursts(events):
    """(first seq, failures, accounts) of the bursts of one address."""
    found, open_ = [], None
    for user, kind, t, seq in sorted(events, key=lambda e: e[2:]):
        if open_ and t > open_[0]:
            found.append(open_)
            open_ = None
        if kind != "fail":
            open_ = None
        elif open_:
            open_[1].append((user, seq))
        else:
            open_ = [t + 2, [(user, seq)]]
    return {(b[0][1], len(b), len({u for u, _ in b})) for _, b in [*found, *([open_] if open_ else [])] if len(b) > 1}


def test_bursts_of_a_busy_address_equal_a_plain_scan(spark):
    rng, t, table = random.Random(1), BASE + 595, []
    for seq in range(3000):
        t += rng.choices([0, 1, 2, 3, 400], weights=[6, 12, 8, 2, 0.05])[0]
        kind = rng.choices(["fail", "success", None], weights=[30, 1, 0.3])[0]
        table.append((rng.randrange(4), rng.choices(["hot", "rare", None], weights=[20, 1, 1])[0], kind, t, seq))
    rng.shuffle(table)
    found = {(r["ip"], r["first_seq"], r["fail_count"], r["users"])
             for r in logins.login_fail_bursts_by_ip_of(login_rows(spark, table + table[:50])).collect()}
    assert found == {(ip, *burst) for ip in ("hot", "rare") for burst in plain_bursts(
        [(u, k, t, s) for u, i, k, t, s in table if i == ip])}
    assert len(found) > 300


def test_one_to_one_pairs_equal_a_plain_scan(spark):
    rng = random.Random(2)
    pays = [(k, "pay", rng.choice(["a", "b", "c", None]), BASE + rng.randrange(900), k) for k in range(400)]
    recs = [(rng.choice(["a", "b", "d", None]), "bank_card", BASE + rng.randrange(900), k) for k in range(400)]
    expected = Counter()
    for tx in "abcd":
        rows = sorted([(t, 0, s) for _, _, x, t, s in pays if x == tx] + [(t, 1, s) for x, _, t, s in recs if x == tx])
        waiting = ([], [])
        for t, side, seq in rows:
            near = [w for w in waiting[1 - side] if t - w[0] <= (3 if side == 0 else 5)]
            if near:
                waiting[1 - side].remove(near[0])
                expected[(seq, near[0][1]) if side == 0 else (near[0][1], seq)] += 1
            else:
                waiting[side].append((t, seq))
        expected.update((s, None) for _, s in waiting[0])
        expected.update((None, s) for _, s in waiting[1])
    expected.update((s, None) for _, _, x, _, s in pays if x is None)
    expected.update((None, s) for x, _, _, s in recs if x is None)
    found = payments.reconcile_payments_one_to_one_of(orders(spark, pays), receipts(spark, recs)).collect()
    assert Counter((r["pay_seq"], r["receipt_seq"]) for r in found) == expected
    channel, times = {r[3]: r[0] for r in recs}, {p[4]: p[3] for p in pays}
    for r in found:
        assert (r["pay_channel"] is None) == (r["receipt_seq"] is None)
        assert r["receipt_seq"] is None or r["tx_id"] == channel[r["receipt_seq"]]
        assert r["pay_seq"] is None or (epoch(r["pay_ts"]), r["order_id"]) == (times[r["pay_seq"]], r["pay_seq"])


def test_settlement_writes_its_outputs_together(spark, scratch):
    events = [(1, "create", None, BASE, 0), (1, "pay", "a", BASE + 9, 1), (2, "pay", "b", BASE + 9, 2), (2, "pay", "c", BASE + 8, 3),
              (3, "create", None, BASE, 4), (3, "pay", "d", BASE + 900, 5), (4, "create", None, BASE, 6)]
    seen = [("b", "bank_card", BASE + 14, 0), ("c", "bank_card", BASE + 5, 1), ("c", "bank_card", BASE + 6, 2), ("d", "bank_card", BASE + 906, 3)]
    for name, rows in (("order_events", events), ("receipts", seen)):
        spark.createDataFrame(rows, FEEDS[name]).write.parquet(f"{scratch}/{name}.parquet")
    payments.order_settlement(spark, scratch, f"{scratch}/out")
    read = lambda name: sorted(map(tuple, payments.settlement_output(spark, f"{scratch}/out", name).collect()))
    assert read("orders") == [(1, "paid", 1, 0), (2, "pay_without_create", 2, 2), (3, "paid_late", 1, 0), (4, "timeout", 0, 0)]
    assert read("unconfirmed") == [(1, "paid", 1, 0), (3, "paid_late", 1, 0)]
    assert read("charged_twice") == [(2, "pay_without_create", 2, 2)]
