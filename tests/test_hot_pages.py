"""The most requested pages on a small log built in the tests."""

from collections import Counter

from eventide.plans.weblog import hot_pages_of, page_view_counts_drop_late_of
from eventide.sources.access_log import valid_requests

from rows import BASE, epoch, lines, log_line


def _log(spark):
    """Three pages in steady demand, some in bursts and many that are seen once; some lines come late, some twice."""
    hits = [(f"/{url}", at) for url, every, first, last in (("b", 20, 0, 3000), ("a", 50, 0, 3000), ("e", 90, 0, 3000), ("d", 9, 700, 900), ("c", 9, 1300, 1500))
            for at in range(first, last, every)]
    hits += [(f"/once/{at}", at) for at in range(0, 3000, 17)] + [("/alone", 9000), ("/alone", 9001), ("/with", 9400)]
    hits.sort(key=lambda hit: hit[1] + (hit[1] % 7 == 0) * 400)
    return hits, lines(spark, [(log_line("1.1.1.1", BASE + at, "GET", url), seq) for seq, (url, at) in enumerate(hits)] * 2)


def test_ranking_of_every_window(spark):
    hits, log = _log(spark)
    counts, newest = {}, 0
    for url, at in hits:
        for end in range(at - at % 5 + 5, at - at % 5 + 605, 5):
            if end >= newest - 60:
                counts.setdefault(end, Counter())[url] += 1
        newest = max(newest, at)
    expected = {(end, rank, url, cnt) for end, urls in counts.items()
                for rank, (url, cnt) in enumerate(sorted(urls.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    top = hot_pages_of(valid_requests(log)).collect()
    assert len(top) == len(expected)
    assert {(epoch(r["window_end"]) - BASE, *r[1:]) for r in top} == expected


def test_pages_without_a_chance_are_not_counted_out_per_window(spark):
    requests = valid_requests(_log(spark)[1])
    every = page_view_counts_drop_late_of(requests).count()
    assert page_view_counts_drop_late_of(requests, n=3).count() < every / 2
