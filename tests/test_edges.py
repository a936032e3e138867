"""Boundary cases on small tables built in the tests."""

import pytest

from eventide.functions.hashing import offset_of_text
from eventide.plans import ads, logins, payments, trending, weblog
from eventide.sources.access_log import parse_access_lines
from eventide.sources.csv_lines import parse_csv_lines

from rows import BASE, behavior, clicks, collect, epoch, lines, log_line, logins as login_rows
from rows import orders, receipts


def test_window_edges(spark):
    ev = behavior(spark, [(1, 10, 1, "pv", BASE + 3599, 1), (1, 10, 1, "pv", BASE + 3600, 2),
                          (1, 10, 1, "pv", BASE + 3600, 2)])
    from eventide.plans import traffic
    pv = collect(traffic.page_views_of(ev))
    assert [c for _, c in pv] == [1, 1]
    counts = trending.item_view_counts_of(ev).collect()
    assert sum(r["cnt"] for r in counts) == 24


def test_six_tied_items_keep_five_lowest(spark):
    ev = behavior(spark, [(1, item, 1, "pv", BASE + 10, item) for item in (16, 11, 15, 12, 14, 13)])
    top = trending.hot_items_of(ev).where("window_end = timestamp_seconds(%d)" % (BASE + 300)).collect()
    assert [(r["rank"], r["item_id"]) for r in top] == [(1, 11), (2, 12), (3, 13), (4, 14), (5, 15)]


def test_behavior_is_case_sensitive(spark):
    ev = behavior(spark, [(1, 10, 1, "PV", BASE, 1), (1, 10, 1, "pv ", BASE, 2), (1, 10, 1, "pv", BASE, 3)])
    assert sum(r["cnt"] for r in trending.item_view_counts_of(ev).collect()) == 12


@pytest.mark.parametrize("first,late", [(660, False), (661, True)])
def test_late_page_boundary(spark, first, late):
    df = lines(spark, [(log_line("1.1.1.1", BASE + first, "POST", "/a"), 1),
                       (log_line("1.1.1.1", BASE, "GET", "/b"), 2)])
    reqs, _ = parse_access_lines(df, rejects=True)
    got = weblog.late_page_events_of(reqs).collect()
    assert (len(got) == 1) == late
    counted = weblog.page_view_counts_drop_late_of(reqs).where("url = '/b'").collect()
    if late:
        assert counted == []
    else:
        assert [(epoch(r["window_end"]) - BASE, r["cnt"]) for r in counted] == [(600, 1)]


def test_bad_log_lines(spark):
    rows = [("", 1), ("a b c", 2), (log_line("1.1.1.1", BASE, "GET", "/x").replace("02/06", "32/06"), 3),
            (log_line("1.1.1.1", BASE, "GET", "/x").replace("02/06", "02/13"), 4),
            ("1.1.1.1 - - 2025-06-02T00:00:00 +0000 GET /x", 5), (log_line("1.1.1.1", BASE, "GET", "/ok"), 6)]
    good, bad = parse_access_lines(lines(spark, rows), rejects=True)
    assert collect(bad, "seq", "reason") == [(1, "fields"), (2, "fields"), (3, "time"), (4, "time"), (5, "time")]
    assert collect(good, "seq", "url") == [(6, "/ok")]
    with pytest.raises(Exception):
        parse_access_lines(lines(spark, rows)).collect()


def test_hash_laws():
    assert [offset_of_text(s) for s in ("7", "1499", "9876543210")] == [55, 11319095, 427874809]


def test_bitmap_offsets_in_spark(spark):
    from eventide.functions.hashing import bitmap_offset
    df = spark.createDataFrame([(7,), (1499,), (9876543210,), (-42,), (0,)], "u long")
    got = dict(df.select("u", bitmap_offset("u")).collect())
    assert got == {u: offset_of_text(str(u)) for u in got}


@pytest.mark.parametrize("n,warnings", [(100, 0), (101, 1), (102, 1)])
def test_click_cap(spark, n, warnings):
    cl = clicks(spark, [(1, 7, "P", "C", BASE + i, i) for i in range(n)])
    assert len(ads.filter_ad_clicks_of(cl).collect()) == 100
    warned = ads.ad_blacklist_of(cl).collect()
    assert len(warned) == warnings
    if warnings:
        assert warned[0]["seq"] == 100 and warned[0]["msg"] == "Click ad over 100 times today."


def test_click_day_boundary_at_utc_plus_8(spark):
    cut = BASE + 16 * 3600
    cl = clicks(spark, [(1, 7, "P", None, cut - 1, 1), (1, 7, "P", None, cut, 2)])
    days = {r["seq"]: r["day"] for r in ads.clicks_with_day(cl).collect()}
    assert days[1] != days[2]


def _fails(spark, events):
    return login_rows(spark, [(1, "ip", kind, BASE + t, i) for i, (kind, t) in enumerate(events)])


@pytest.mark.parametrize("events,expected", [
    ([("fail", 0), ("fail", 2)], 1),
    ([("fail", 0), ("fail", 1), ("success", 2)], 0),
    ([("fail", 0), ("fail", 3)], 0),
])
def test_bursts(spark, events, expected):
    assert len(logins.login_fail_bursts_of(_fails(spark, events)).collect()) == expected


@pytest.mark.parametrize("events,expected", [
    ([("fail", 0), ("fail", 1), ("fail", 2)], 2),
    ([("fail", 0), ("fail", 2)], 0),
    ([("fail", 0), ("success", 0), ("fail", 1)], 0),
])
def test_pairs(spark, events, expected):
    assert len(logins.login_fail_pairs_of(_fails(spark, events)).collect()) == expected


@pytest.mark.parametrize("events,expected", [
    ([("fail", 0), ("fail", 1), ("fail", 2), ("fail", 3)], 2),
    ([("fail", 0), ("fail", 1), ("fail", 5)], 0),
    ([("fail", 0), ("fail", 1), ("success", 2), ("fail", 3)], 0),
])
def test_pattern(spark, events, expected):
    assert len(logins.login_fail_pattern_of(_fails(spark, events)).collect()) == expected


def test_success_after_fails_overlap(spark):
    got = logins.login_success_after_fails_of(
        _fails(spark, [("fail", 0), ("fail", 1), ("fail", 2), ("success", 3)])).collect()
    assert [(epoch(r["first_fail_ts"]) - BASE, epoch(r["success_ts"]) - BASE) for r in got] == [(1, 3)]


def test_pattern_across_hour_bucket(spark):
    ev = _fails(spark, [("fail", 3598), ("fail", 3599), ("fail", 3600), ("fail", 3601)])
    assert len(logins.login_fail_pattern_of(ev).collect()) == 2
    assert len(logins.login_fail_pairs_of(ev).collect()) == 3


@pytest.mark.parametrize("delay,timeout_status,status", [(899, "paid", "paid"), (900, "timeout", "paid_late")])
def test_order_deadline(spark, delay, timeout_status, status):
    od = orders(spark, [(5, "create", None, BASE, 1), (5, "pay", "tx", BASE + delay, 2)])
    assert payments.order_timeouts_of(od).collect()[0]["status"] == timeout_status
    assert payments.order_payment_status_of(od).collect()[0]["status"] == status


def test_payment_in_create_second_arriving_first(spark):
    od = orders(spark, [(5, "pay", "tx", BASE, 1), (5, "create", None, BASE, 2)])
    row = payments.order_timeouts_of(od).collect()[0]
    assert row["status"] == "paid"
    assert payments.order_payment_status_of(od).collect()[0]["status"] == "paid"


def test_pay_without_create(spark):
    od = orders(spark, [(6, "pay", "tx", BASE, 1), (7, "create", None, BASE + 10, 2),
                        (7, "pay", "ty", BASE + 5, 3)])
    assert payments.order_timeouts_of(od).where("order_id = 6").count() == 0
    statuses = dict(payments.order_payment_status_of(od).select("order_id", "status").collect())
    assert statuses == {6: "pay_without_create", 7: "pay_without_create"}


def test_receipt_bounds(spark):
    od = orders(spark, [(i, "pay", f"t{i}", BASE + 100 * i, i) for i in range(4)])
    rc = receipts(spark, [(f"t{i}", "bank_card", BASE + 100 * i + d, 10 + i)
                          for i, d in enumerate((-4, -3, 5, 6))])
    pairs = collect(payments.match_payments_of(od, rc), "tx_id")
    assert pairs == [("t1",), ("t2",)]
    rec = payments.reconcile_payments_of(od, rc)
    assert collect(rec.groupBy("status").count()) == [("matched", 2), ("unmatched_payment", 2),
                                                      ("unmatched_receipt", 2)]


def test_two_receipts_in_range(spark):
    od = orders(spark, [(1, "pay", "t", BASE, 1)])
    rc = receipts(spark, [("t", "wallet_pay", BASE + 1, 2), ("t", "wallet_pay", BASE + 2, 3)])
    assert payments.reconcile_payments_of(od, rc).where("status = 'matched'").count() == 2
    one = collect(payments.reconcile_payments_one_to_one_of(od, rc), "status", "receipt_seq")
    assert one == [("matched", 2), ("unmatched_receipt", 3)]


def test_null_tx_id_matches_nothing(spark):
    od = orders(spark, [(1, "pay", None, BASE, 1)])
    rc = receipts(spark, [(None, "wallet_pay", BASE, 2)])
    statuses = collect(payments.reconcile_payments_of(od, rc), "status")
    assert statuses == [("unmatched_payment",), ("unmatched_receipt",)]


def test_csv_parse_rejects(spark):
    df = spark.createDataFrame([("1,2,3,pv,100", 1), ("1,2,,pv,100", 2), ("x,2,3,pv,100", 3),
                                ("1,2,3,pv", 4), (" 1,2,3,pv,100", 5), ("1,2,99999999999,pv,100", 6)],
                               "value string, seq long")
    good, bad = parse_csv_lines(df, "behavior", rejects=True)
    assert collect(good, "seq") == [(1,)]
    assert collect(bad, "seq", "reason") == [(2, "number"), (3, "number"), (4, "fields"), (5, "number"),
                                             (6, "number")]
    with pytest.raises(Exception):
        parse_csv_lines(df, "behavior").collect()


def test_empty_input_keeps_schema(spark):
    ev = behavior(spark, [])
    out = trending.hot_items_of(ev)
    assert out.columns == ["window_end", "rank", "item_id", "cnt"] and out.count() == 0
