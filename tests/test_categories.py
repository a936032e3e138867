"""The most viewed items per category on small tables built in the tests."""

from collections import Counter

from eventide.plans.trending import hot_items_by_category_of

from rows import BASE, behavior, epoch, shuffles


def test_rows_are_dealt_out_once_for_all_windows(spark):
    top = hot_items_by_category_of(behavior(spark, [(1, 10, 1, "pv", BASE, 1)]))
    assert shuffles(top) == 3  # to drop copies, to count per item and slide, to rank


def test_windows_across_the_hour_with_nulls_and_copies(spark):
    views = [(1, item, item % 2, "pv", BASE + at, seq) for seq, (item, at) in enumerate(
        (item, at) for item in range(8) for at in range(40 * item, 9000, 700 + 100 * item))]
    views += [(1, None, 1, "pv", BASE + 3600, 900), (1, None, 1, "pv", BASE + 3601, 901), (1, 7, 1, "pv", None, 902),
              (1, 5, 1, "pv", None, 903), (1, 5, 1, "pv", None, 904), (1, 7, None, "pv", BASE, 905), (1, 7, 1, None, BASE, 906),
              (None, 7, 1, "pv", BASE + 3599, None)]
    counts = Counter()
    for _, item, category, kind, at, _ in views:
        if kind == "pv" and category is not None:
            # A view without a time counts in a window without an end, once per series of windows.
            counts.update((None if at is None else at - at % 300 + 300 * k, k if at is None else 0, category, item) for k in range(1, 13))
    expected = Counter()
    for group in {key[:3] for key in counts}:
        ranked = sorted((-cnt, key[3] or -1, key[3]) for key, cnt in counts.items() if key[:3] == group)
        expected.update((group[0], group[2], rank, item, -cnt) for rank, (cnt, _, item) in enumerate(ranked[:5], 1))
    top = hot_items_by_category_of(behavior(spark, views + views[::3])).collect()
    assert Counter((r["window_end"] and epoch(r["window_end"]), *r[1:]) for r in top) == expected
