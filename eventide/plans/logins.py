"""Login-failure alerts: failure bursts, adjacent failure pairs, runs of three
failures, and a success right after two failures.

``event_type`` exactly ``fail`` is a failure; anything else, null included,
is a success. The IP does not matter. Time order is (ts, seq); arrival order
is seq.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import from_micros, local_day, micros
from eventide.operators.episodes import episodes_by_arrival, episodes_in_time
from eventide.operators.lateness import prior_max
from eventide.operators.patterns import strict_sequence
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered


def _fail():
    return F.col("event_type") == "fail"


def _attempts(logins: DataFrame) -> DataFrame:
    return deliveries(logins.select("user_id", "event_type", "ts", "seq"))


def seconds_text(within) -> str:
    value = micros(within) / 1_000_000
    return f"{int(value)}" if value == int(value) else f"{value:g}"


def login_fail_bursts_of(logins: DataFrame, min_fails: int = 2, within="2 seconds",
                         order: str = "time", delay="3 seconds") -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, fail_count, msg, first_seq.

    ``order="time"``: an episode covers [first failure, first failure + within];
    a success inside cancels it. ``order="arrival"``: events in seq order, every
    failure joins while the episode is open, and it closes once the largest ts
    among all earlier rows, minus ``delay``, reaches the deadline.
    """
    rows = _attempts(logins)
    if order == "arrival":
        rows = prior_max(rows, "ts", "seq", name="wm")
        episodes = episodes_by_arrival(rows, "user_id", _fail(), within, min_fails, "wm", delay)
    else:
        episodes = episodes_in_time(rows, "user_id", _fail(), within, min_fails)
    msg = F.format_string(f"login fail in {seconds_text(within)}s for %d times.", F.col("fail_count"))
    return episodes.select(F.col("key").alias("user_id"),
                           from_micros(F.col("first_us")).alias("first_fail_ts"),
                           from_micros(F.col("last_us")).alias("last_fail_ts"),
                           "fail_count", msg.alias("msg"), "first_seq")


def login_fail_bursts_by_ip_of(logins: DataFrame, min_fails: int = 2, within="2 seconds") -> DataFrame:
    """ip, first_fail_ts, last_fail_ts, fail_count, users, msg, first_seq: bursts from one address over all accounts.

    Any account's success from the address within the deadline cancels its
    burst. Attempts without an address are left out; ``users`` counts the
    accounts that failed.
    """
    rows = deliveries(logins.where("ip IS NOT NULL").select("ip", "user_id", "event_type", "ts", "seq"))
    msg = F.format_string(f"login fail in {seconds_text(within)}s for %d times.", F.col("fail_count"))
    return episodes_in_time(rows, "ip", _fail(), within, min_fails, count="user_id").select(
        F.col("key").alias("ip"), from_micros(F.col("first_us")).alias("first_fail_ts"),
        from_micros(F.col("last_us")).alias("last_fail_ts"), "fail_count", F.col("user_ids").alias("users"), msg.alias("msg"), "first_seq")


def login_fail_pairs_of(logins: DataFrame, within="2 seconds", order: str = "time") -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, msg, seq for every failure directly
    after a failure less than ``within`` earlier (pairs overlap)."""
    rows = _attempts(logins)
    if order == "arrival":
        # In arrival order an earlier-timed failure arriving later passes the
        # test whatever the gap, so only the upper side of the bound applies.
        hits = strict_sequence(rows, "user_id", [_fail(), _fail()], within, order="arrival",
                               strict_bound=True)
    else:
        hits = strict_sequence(rows, "user_id", [_fail(), _fail()], within)
    msg = f"login fail 2 times in {seconds_text(within)}s"
    return hits.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                       F.col("ts").alias("last_fail_ts"), F.lit(msg).alias("msg"), "seq")


def login_fail_pattern_of(logins: DataFrame, times: int = 3, within="5 seconds") -> DataFrame:
    """user_id, first_fail_ts, last_fail_ts, msg, last_seq for every run of
    ``times`` consecutive failures spanning less than ``within``."""
    hits = strict_sequence(_attempts(logins), "user_id", [_fail()] * times, within)
    return hits.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                       F.col("ts").alias("last_fail_ts"), F.lit("login fail").alias("msg"),
                       F.col("seq").alias("last_seq"))


def login_success_after_fails_of(logins: DataFrame, within="5 seconds") -> DataFrame:
    """user_id, first_fail_ts, success_ts, success_seq: failure, failure, then
    directly a success less than ``within`` after the first failure."""
    success = F.coalesce(F.col("event_type") != "fail", F.lit(True))
    hits = strict_sequence(_attempts(logins), "user_id", [_fail(), _fail(), success], within)
    return hits.select("user_id", F.col("first_ts").alias("first_fail_ts"),
                       F.col("ts").alias("success_ts"), F.col("seq").alias("success_seq"))


def login_alerts_daily_of(logins: DataFrame) -> DataFrame:
    """day, bursts, pairs, patterns, users per UTC day of first_fail_ts."""
    kinds = [(login_fail_bursts_of(logins), "burst"), (login_fail_pairs_of(logins), "pair"),
             (login_fail_pattern_of(logins), "pattern")]
    alerts = None
    for df, kind in kinds:
        part = df.select(local_day("first_fail_ts").alias("day"), "user_id", F.lit(kind).alias("kind"))
        alerts = part if alerts is None else alerts.unionByName(part)
    return alerts.groupBy("day").agg(
        F.count_if(F.col("kind") == "burst").alias("bursts"),
        F.count_if(F.col("kind") == "pair").alias("pairs"),
        F.count_if(F.col("kind") == "pattern").alias("patterns"),
        F.count_distinct("user_id").alias("users"))


def new_address_logins_of(feeds: dict[str, DataFrame]) -> DataFrame:
    """user_id, ip, login_ts, feed, seq, known_ips and failures: first successes from addresses new to an account.

    The address of an account's very first success is no news. known_ips counts
    the addresses it had succeeded from before, failures its own failed attempts
    from the new one before that success. Events of all ``feeds`` are taken
    together by time, then feed, then seq; those without an address are left out.
    """
    parts = [deliveries(rows.where("ip IS NOT NULL").select("user_id", "ip", "event_type", "ts", "seq")).withColumn("feed", F.lit(name))
             for name, rows in feeds.items()]
    events = reduce(DataFrame.unionByName, parts).select(
        "user_id", "ip", F.struct("ts", "feed", "seq").alias("at"), F.coalesce(_fail(), F.lit(False)).alias("fail"))
    firsts = events.where("NOT fail").groupBy("user_id", "ip").agg(F.min("at").alias("first"))
    known = F.row_number().over(Window.partitionBy("user_id").orderBy("first")) - 1
    new = firsts.withColumn("known_ips", known.cast("long")).where("known_ips > 0")
    failed = events.where("fail").join(new, ["user_id", "ip"]).where(F.col("at") < F.col("first")).groupBy("user_id", "ip").agg(
        F.count("*").alias("failures"))
    return new.join(failed, ["user_id", "ip"], "left").select(
        "user_id", "ip", F.col("first.ts").alias("login_ts"), "first.feed", "first.seq", "known_ips",
        F.coalesce("failures", F.lit(0)).alias("failures"))


def new_address_logins(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Logins from addresses new to an account, at the site or the gateway, written to the new table ``output``."""
    feeds = {name: load_events(spark, base, name) for name in ("gateway_logins", "logins")}
    return delivered(new_address_logins_of(feeds), output, "new-address-logins")


def _logins(spark: SparkSession, base: str) -> DataFrame:
    return load_events(spark, base, "logins")


def login_fail_bursts(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Bursts of login failures per user, written to the new table ``output``."""
    return delivered(login_fail_bursts_of(_logins(spark, base), **params), output, "login-fail-bursts")


def login_fail_bursts_by_ip(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Bursts of failures at the gateway per address, a sign of password spraying, written to the table ``output``."""
    return delivered(login_fail_bursts_by_ip_of(load_events(spark, base, "gateway_logins")), output, "login-bursts-by-ip")


def login_fail_bursts_arrival(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """The same bursts with events in order of arrival, written to the new table ``output``."""
    return delivered(login_fail_bursts_of(_logins(spark, base), order="arrival", **params), output, "login-fail-bursts-arrival")


def login_fail_pairs(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Failures that directly follow another one, written to the new table ``output``."""
    return delivered(login_fail_pairs_of(_logins(spark, base), **params), output, "login-fail-pairs")


def login_fail_pairs_arrival(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """The same pairs with events in order of arrival, written to the new table ``output``."""
    return delivered(login_fail_pairs_of(_logins(spark, base), order="arrival", **params), output, "login-fail-pairs-arrival")


def login_fail_pattern(spark: SparkSession, base: str, output: str | None = None, **params) -> DataFrame:
    """Runs of consecutive failures, written to the new table ``output``."""
    return delivered(login_fail_pattern_of(_logins(spark, base), **params), output, "login-fail-pattern")


def login_success_after_fails(spark: SparkSession, base: str) -> DataFrame:
    return login_success_after_fails_of(_logins(spark, base))


def login_alerts_daily(spark: SparkSession, base: str) -> DataFrame:
    return login_alerts_daily_of(_logins(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

_ORDERED = """
WITH a AS (SELECT DISTINCT user_id, event_type, epoch_s, seq FROM logins),
o AS (SELECT *, coalesce(event_type = 'fail', false) AS f,
             lag(coalesce(event_type = 'fail', false)) OVER w AS f1,
             lag(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
             lag(epoch_s) OVER w AS t1, lag(epoch_s, 2) OVER w AS t2
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY {order}))
"""

ADJACENT_FAILURES_SQL = _ORDERED.format(order="epoch_s, seq") + """
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail 2 times in 2s' AS msg, seq FROM o WHERE f AND f1 AND epoch_s < t1 + 2
"""

ADJACENT_FAILURES_BY_ARRIVAL_SQL = _ORDERED.format(order="seq") + """
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail 2 times in 2s' AS msg, seq FROM o WHERE f AND f1 AND epoch_s < t1 + 2
"""

THREE_FAILURES_SQL = _ORDERED.format(order="epoch_s, seq") + """
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts,
       'login fail' AS msg, seq AS last_seq FROM o WHERE f AND f1 AND f2 AND epoch_s - t2 < 5
"""

SUCCESS_AFTER_TWO_FAILURES_SQL = _ORDERED.format(order="epoch_s, seq") + """
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS success_ts,
       seq AS success_seq FROM o WHERE NOT f AND f1 AND f2 AND epoch_s - t2 < 5
"""

# Burst episodes by a recursive scan over each user's events in (ts, seq) order:
# state (deadline, first, last, count) or none; a row past the deadline closes it.
FAILURE_BURSTS_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT user_id, event_type, epoch_s, seq FROM logins),
o AS (SELECT user_id, coalesce(event_type = 'fail', false) AS f, epoch_s AS t, seq,
             row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS i FROM a),
s(user_id, i, dl, ft, lt, n, fs, et, en, es) AS (
  SELECT user_id, i, CASE WHEN f THEN t + 2 END, CASE WHEN f THEN t END, CASE WHEN f THEN t END,
         CASE WHEN f THEN 1 END, CASE WHEN f THEN seq END, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.user_id, o.i,
    CASE WHEN s.dl IS NOT NULL AND o.t <= s.dl THEN (CASE WHEN o.f THEN s.dl END)
         ELSE (CASE WHEN o.f THEN o.t + 2 END) END,
    CASE WHEN s.dl IS NOT NULL AND o.t <= s.dl THEN (CASE WHEN o.f THEN s.ft END)
         ELSE (CASE WHEN o.f THEN o.t END) END,
    CASE WHEN s.dl IS NOT NULL AND o.t <= s.dl THEN (CASE WHEN o.f THEN o.t END)
         ELSE (CASE WHEN o.f THEN o.t END) END,
    CASE WHEN s.dl IS NOT NULL AND o.t <= s.dl THEN (CASE WHEN o.f THEN s.n + 1 END)
         ELSE (CASE WHEN o.f THEN 1 END) END,
    CASE WHEN s.dl IS NOT NULL AND o.t <= s.dl THEN (CASE WHEN o.f THEN s.fs END)
         ELSE (CASE WHEN o.f THEN o.seq END) END,
    CASE WHEN s.dl IS NOT NULL AND o.t > s.dl THEN s.ft END,
    CASE WHEN s.dl IS NOT NULL AND o.t > s.dl THEN s.n END,
    CASE WHEN s.dl IS NOT NULL AND o.t > s.dl THEN s.fs END
  FROM s JOIN o ON o.user_id = s.user_id AND o.i = s.i + 1),
closed AS (
  SELECT user_id, et AS ft, en AS n, es AS fs FROM s WHERE et IS NOT NULL
  UNION ALL
  SELECT s.user_id, s.ft, s.n, s.fs FROM s
  JOIN (SELECT user_id, max(i) AS i FROM o GROUP BY user_id) m ON m.user_id = s.user_id AND m.i = s.i
  WHERE s.dl IS NOT NULL)
SELECT c.user_id, make_timestamp(c.ft * 1000000) AS first_fail_ts,
       make_timestamp(max(o.t) * 1000000) AS last_fail_ts, c.n AS fail_count,
       'login fail in 2s for ' || c.n || ' times.' AS msg, c.fs AS first_seq
FROM closed c JOIN o ON o.user_id = c.user_id AND o.f AND o.t BETWEEN c.ft AND c.ft + 2
  AND (o.t, o.seq) >= (c.ft, c.fs)
WHERE c.n >= 2
GROUP BY c.user_id, c.ft, c.n, c.fs
"""

NEW_ADDRESS_LOGINS_SQL = """
WITH e AS (SELECT 'logins' AS feed, * FROM (SELECT DISTINCT * FROM logins)
           UNION ALL SELECT 'gateway_logins', * FROM (SELECT DISTINCT * FROM gateway_logins)),
a AS (SELECT user_id, ip, (epoch_s, feed, seq) AS moment, coalesce(event_type = 'fail', false) AS f FROM e WHERE ip IS NOT NULL),
s AS (SELECT user_id, ip, min(moment) AS first FROM a WHERE NOT f GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY first) - 1 AS known FROM s)
SELECT user_id, ip, make_timestamp(first[1] * 1000000) AS login_ts, first[2] AS feed, first[3] AS seq, known AS known_ips,
       (SELECT count(*) FROM a WHERE a.user_id = k.user_id AND a.ip = k.ip AND a.f AND a.moment < k.first) AS failures
FROM k WHERE known > 0
"""

# The same scan per address.
FAILURE_BURSTS_BY_IP_SQL = """
WITH RECURSIVE a AS (SELECT DISTINCT ip, user_id, event_type, epoch_s AS t, seq FROM gateway_logins WHERE ip IS NOT NULL),
o AS (SELECT ip, user_id, coalesce(event_type = 'fail', false) AS f, t, seq,
             row_number() OVER (PARTITION BY ip ORDER BY t, seq) AS i FROM a),
-- Each row carries the episode open after it: where it began and its deadline.
s(ip, i, fi, dl) AS (
  SELECT ip, i, CASE WHEN f THEN i END, CASE WHEN f THEN t + 2 END FROM o WHERE i = 1
  UNION ALL
  SELECT o.ip, o.i, CASE WHEN o.f THEN (CASE WHEN o.t <= s.dl THEN s.fi ELSE o.i END) END,
         CASE WHEN o.f THEN (CASE WHEN o.t <= s.dl THEN s.dl ELSE o.t + 2 END) END
  FROM s JOIN o ON o.ip = s.ip AND o.i = s.i + 1),
e AS (SELECT s.ip, s.fi, max(s.dl) AS dl, min(o.t) AS first, max(o.t) AS last, count(*) AS n,
             count(DISTINCT o.user_id) AS users, min_by(o.seq, o.i) AS first_seq, max(o.i) AS li
      FROM s JOIN o ON o.ip = s.ip AND o.i = s.i WHERE s.fi IS NOT NULL GROUP BY ALL)
SELECT e.ip, make_timestamp(first * 1000000) AS first_fail_ts, make_timestamp(last * 1000000) AS last_fail_ts,
       n AS fail_count, users, 'login fail in 2s for ' || n || ' times.' AS msg, first_seq
FROM e LEFT JOIN o ON o.ip = e.ip AND o.i = e.li + 1
WHERE n >= 2 AND (o.i IS NULL OR o.f OR o.t > e.dl)
"""

LOGIN_ALERTS_PER_DAY_SQL = f"""
SELECT first_fail_ts::DATE AS day, count(*) FILTER (kind = 'burst') AS bursts, count(*) FILTER (kind = 'pair') AS pairs,
       count(*) FILTER (kind = 'pattern') AS patterns, count(DISTINCT user_id) AS users
FROM (SELECT 'burst' AS kind, user_id, first_fail_ts FROM ({FAILURE_BURSTS_SQL})
      UNION ALL SELECT 'pair', user_id, first_fail_ts FROM ({ADJACENT_FAILURES_SQL})
      UNION ALL SELECT 'pattern', user_id, first_fail_ts FROM ({THREE_FAILURES_SQL})) GROUP BY ALL
"""
