"""Visits of users, on small rows made up for the test."""

from eventide.plans import customers


def test_visits_run_across_midnight_and_end_after_the_gap(spark):
    day, gap = 86400, 1800
    times = [day - gap, day, day + gap, day + 2 * gap + 1, 3 * day - 5, 3 * day - 5, 3 * day + 5]
    feed = spark.createDataFrame([(7, i % 2, "pv", t, i) for i, t in enumerate(times)],
                                 "user_id long, item_id long, behavior string, epoch_s long, seq long")
    events = feed.selectExpr("user_id", "item_id", "behavior", "timestamp_seconds(epoch_s) AS ts", "seq")
    found = customers.user_sessions_of(events.union(events)).selectExpr(
        "unix_seconds(session_start) AS first", "unix_seconds(session_end) AS last", "actions", "items").orderBy("first")
    assert [tuple(r) for r in found.collect()] == [
        (day - gap, day + gap, 3, 2), (day + 2 * gap + 1, day + 2 * gap + 1, 1, 1), (3 * day - 5, 3 * day + 5, 3, 2)]


def test_visits_are_written_to_the_output_table(spark, sf0001, scratch):
    written = customers.user_sessions(spark, sf0001, f"{scratch}/visits")
    assert written.count() == customers.user_sessions(spark, sf0001).count() == spark.read.parquet(f"{scratch}/visits").count()


def test_pairs_of_a_heavy_buyer_are_all_counted(spark, monkeypatch):
    monkeypatch.setattr(customers, "ITEMS_PER_BLOCK", 4)
    bought = [(1, i) for i in range(30)] + [(2, i) for i in range(0, 30, 3)] + [(3, 3), (3, 6), (None, 1), (None, 2)]
    events = spark.createDataFrame([(u, i, "buy") for u, i in bought + bought[:9]], "user_id long, item_id long, behavior string")
    found = {(r["item_id"], r["other_item_id"]): r["users"] for r in customers.items_bought_together_of(events, n=100).collect()}
    users = {}
    for u, i in set(bought):
        users.setdefault(i, set()).add(u)
    assert found == {(a, b): len(users[a] & users[b] - {None}) for a in range(30) for b in range(30) if a != b}
