"""Web-server log jobs: requests per URL over ten-minute windows sliding by
five seconds, hot pages with a one-minute lateness, late requests, daily top
URLs and distinct client IPs.

Lateness follows the feed's arrival order: ``M`` is the largest request time
among valid lines that arrived earlier (any method). With a one-second delay
and one minute of allowed lateness, a request still counts in a window whose
end is at least ``M - 60 s``; a request too late for all its windows is set
aside as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import floor_to, from_micros, local_day, micros
from eventide.operators.lateness import prior_max
from eventide.operators.ranking import leaderboard_report, top_n
from eventide.operators.windows import counts_over_ends, sliding_counts
from eventide.sources.access_log import classify_lines, parse_access_lines, valid_requests
from eventide.sources.feeds import deliveries, read_feed
from eventide.sources.outputs import read_output, write_run
from eventide.sources.sinks import delivered, new_output

REQUESTS = "ip string, user_id string, ts timestamp, method string, url string, seq long"
SIZE, SLIDE, LATENESS, TOP = "10 minutes", "5 seconds", "1 minute", 3


def gets_of(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("method") == "GET")


def with_watermark_before(requests: DataFrame) -> DataFrame:
    """Adds ``prior_max``: the largest ts among valid lines of smaller seq."""
    return prior_max(requests, "ts", "seq")


def page_view_counts_of(requests: DataFrame, size=SIZE, slide=SLIDE) -> DataFrame:
    """url, window_end, cnt over every GET request, however late."""
    out = sliding_counts(gets_of(requests).select("url", "ts"), ["url"], size, slide)
    return out.select("url", "window_end", "cnt")


def counted_windows(requests: DataFrame, size=SIZE, slide=SLIDE, lateness=LATENESS) -> DataFrame:
    """GET requests with the range of window ends they still count in.

    Adds ``lo`` and ``hi`` in epoch microseconds: the request lies in the
    windows ending at pane + slide ... pane + size, and counts only where the
    end is at least ``M - lateness``.
    """
    slide_us, size_us = micros(slide), micros(size)
    rows = with_watermark_before(requests)
    pane = floor_to("ts", slide_us / 1_000_000)
    bound = F.unix_micros("prior_max") - F.lit(micros(lateness))
    # Smallest multiple of the slide at or above the bound.
    bound_end = bound + F.pmod(-bound, F.lit(slide_us))
    lo = F.greatest(pane + F.lit(slide_us), F.coalesce(bound_end, F.lit(None).cast("long")))
    return gets_of(rows).select("*", lo.alias("lo"), (pane + F.lit(size_us)).alias("hi"))


def page_view_counts_drop_late_of(requests: DataFrame, size=SIZE, slide=SLIDE,
                                  lateness=LATENESS, n: int | None = None) -> DataFrame:
    """url, window_end, cnt counting each request only in windows it is not late for.

    Given ``n``, only the URLs that can be among a window's ``n`` most requested are sure to be there.
    """
    rows = counted_windows(requests, size, slide, lateness)
    out = counts_over_ends(rows, ["url"], "lo", "hi", micros(slide), n=n, span_us=micros(size))
    return out.select("url", from_micros(F.col("end_us")).alias("window_end"), "cnt")


def hot_pages_of(requests: DataFrame, n: int = TOP, size=SIZE, slide=SLIDE,
                 lateness=LATENESS) -> DataFrame:
    """window_end, rank, url, cnt: the n most requested URLs per window,
    ties to the smaller URL by code points."""
    counts = page_view_counts_drop_late_of(requests, size, slide, lateness, n)
    ranked = top_n(counts, ["window_end"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("window_end", "rank", "url", "cnt")


def hot_pages_report_of(requests: DataFrame, n: int = TOP) -> DataFrame:
    ranked = hot_pages_of(requests, n)
    header = F.concat(F.lit("window end: "), F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"))
    line = F.format_string("NO%d: url = %s, count = %d", "rank", "url", "cnt")
    return leaderboard_report(ranked, "window_end", line, header)


def tag_late_requests(requests: DataFrame, size=SIZE, slide=SLIDE,
                      lateness=LATENESS) -> DataFrame:
    """GET requests with ``late``: true if too late for every window they lie in."""
    rows = counted_windows(requests, size, slide, lateness)
    return rows.withColumn("late", F.coalesce(F.col("hi") < F.col("lo"), F.lit(False)))


def late_page_events_of(requests: DataFrame, **kw) -> DataFrame:
    late = tag_late_requests(requests, **kw).where("late")
    return late.select("ip", "user_id", "ts", "method", "url", "seq")


def late_page_share_by_url_of(requests: DataFrame, **kw) -> DataFrame:
    tagged = tag_late_requests(requests, **kw)
    out = tagged.groupBy("url").agg(F.count(F.lit(1)).alias("requests"),
                                    F.count_if("late").alias("late"))
    return out.withColumn("late_share", F.col("late") / F.col("requests"))


def top_urls_daily_of(requests: DataFrame, n: int = 10) -> DataFrame:
    counts = (gets_of(requests).groupBy(local_day("ts", "UTC").alias("day"), "url")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = top_n(counts, ["day"], [F.col("cnt").desc(), F.col("url")], n)
    return ranked.select("day", "rank", "url", "cnt")


def unique_ips_hourly_approx_of(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """window_end, ips: HyperLogLog++ estimate of distinct IPs per hour.

    ``rsd`` 0.01 keeps five standard errors within 5 % using a fixed-size
    register array per window (about 16 KiB), whatever the number of IPs.
    """
    end = from_micros(floor_to("ts", 3600) + F.lit(micros("1 hour")))
    return (requests.groupBy(end.alias("window_end"))
            .agg(F.approx_count_distinct("ip", rsd).alias("ips")))


# Jobs over a folder of raw feeds ------------------------------------------------

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_feed(spark, base, "access_lines")


def _requests(spark: SparkSession, base: str) -> DataFrame:
    return valid_requests(_lines(spark, base))


def ingest_access_log(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Typed request rows; these and the bad lines (``rejects``) are two outputs of one pass below ``output``."""
    folder = new_output(spark, output, "access-log")
    bad = F.col("reason").isNotNull()
    lines = classify_lines(deliveries(_lines(spark, base).select("line", "seq"))).withColumn("line", F.when(bad, F.col("line")))
    write_run(lines, folder, {"requests": ~bad, "rejects": bad})
    return read_output(spark, folder, "requests", REQUESTS)


def access_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    _, bad = parse_access_lines(_lines(spark, base), rejects=True)
    return bad


def page_view_counts(spark: SparkSession, base: str) -> DataFrame:
    return page_view_counts_of(_requests(spark, base))


def page_view_counts_drop_late(spark: SparkSession, base: str) -> DataFrame:
    return page_view_counts_drop_late_of(_requests(spark, base))


def hot_pages(spark: SparkSession, base: str, output: str | None = None, rejects: bool = True, **params) -> DataFrame:
    """The most requested URLs of each window, written to ``<output>/ranking``.

    Requests too late for all their windows go to ``<output>/late`` and bad
    lines to ``<output>/rejects``; with ``rejects=False`` a bad line fails the job.
    """
    folder = new_output(spark, output, "hot-pages")
    if rejects:
        requests, bad = parse_access_lines(_lines(spark, base), rejects=True)
        delivered(bad, f"{folder}/rejects", "rejects")
    else:
        requests = parse_access_lines(_lines(spark, base))
    windows = {name: value for name, value in params.items() if name != "n"}
    delivered(late_page_events_of(requests, **windows), f"{folder}/late", "late")
    return delivered(hot_pages_of(requests, **params), f"{folder}/ranking", "ranking")


def hot_pages_report(spark: SparkSession, base: str) -> DataFrame:
    return hot_pages_report_of(_requests(spark, base))


def late_page_events(spark: SparkSession, base: str) -> DataFrame:
    return late_page_events_of(_requests(spark, base))


def late_page_share_by_url(spark: SparkSession, base: str) -> DataFrame:
    return late_page_share_by_url_of(_requests(spark, base))


def top_urls_daily(spark: SparkSession, base: str) -> DataFrame:
    return top_urls_daily_of(_requests(spark, base))


def unique_ips_hourly_approx(spark: SparkSession, base: str) -> DataFrame:
    return unique_ips_hourly_approx_of(_requests(spark, base))


# DuckDB statements of the same results, used to test the jobs ------------------

# Valid lines: at least 7 space-separated fields, field 3 a real time.
_VALID_LINES = """
WITH d AS (SELECT DISTINCT line, seq FROM access_lines),
f AS (SELECT seq, line, string_split(line, ' ') AS p FROM d),
r AS (SELECT seq, line, p, CASE WHEN len(p) >= 7
        THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS t FROM f),
req AS (SELECT p[1] AS ip, p[2] AS user_id, t AS ts, p[6] AS method, p[7] AS url, seq,
               epoch(t)::BIGINT AS e
        FROM r WHERE len(p) >= 7 AND t IS NOT NULL)
"""

VALID_REQUESTS_SQL = _VALID_LINES + "SELECT ip, user_id, ts, method, url, seq FROM req"

REJECTED_LINES_SQL = _VALID_LINES + """
SELECT seq, line, CASE WHEN len(p) < 7 THEN 'fields' ELSE 'time' END AS reason
FROM r WHERE len(p) < 7 OR t IS NULL
"""

GET_REQUESTS_PER_WINDOW_SQL = _VALID_LINES + """
SELECT url, make_timestamp((e - e % 5 + 5 * k) * 1000000) AS window_end, count(*) AS cnt
FROM req, range(1, 121) t(k) WHERE method = 'GET' GROUP BY ALL
"""

# M: max epoch second of valid lines with smaller seq; windows end at multiples
# of 5 s, and a request counts where the end is at least M - 60.
_COUNTED = _VALID_LINES + """,
m AS (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM req),
g AS (SELECT * FROM m WHERE method = 'GET'),
c AS (SELECT url, e - e % 5 + 5 * k AS end_s, count(*) AS cnt
      FROM g, range(1, 121) t(k)
      WHERE mx IS NULL OR e - e % 5 + 5 * k >= mx - 60 GROUP BY ALL)
"""

GET_REQUESTS_PER_WINDOW_ON_TIME_SQL = _COUNTED + """
SELECT url, make_timestamp(end_s * 1000000) AS window_end, cnt FROM c
"""

TOP_URLS_PER_WINDOW_SQL = _COUNTED + """
SELECT make_timestamp(end_s * 1000000) AS window_end, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url) AS rank FROM c)
WHERE rank <= 3
"""

TOP_URLS_REPORT_SQL = _COUNTED + """,
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url)
        AS rank FROM c) WHERE rank <= 3)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       'window end: ' || strftime(make_timestamp(end_s * 1000000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO' || rank || ': url = ' || url || ', count = ' || cnt, chr(10) ORDER BY rank)
       AS report
FROM top GROUP BY end_s
"""

_LATE = _VALID_LINES + """,
m AS (SELECT *, max(e) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
      FROM req),
g AS (SELECT *, coalesce(e - e % 5 + 600 < mx - 60, false) AS late FROM m WHERE method = 'GET')
"""

LATE_GET_REQUESTS_SQL = _LATE + "SELECT ip, user_id, ts, method, url, seq FROM g WHERE late"

LATE_SHARE_PER_URL_SQL = _LATE + """
SELECT url, count(*) AS requests, count(*) FILTER (WHERE late) AS late,
       (count(*) FILTER (WHERE late)) / count(*) AS late_share
FROM g GROUP BY url
"""

TOP_URLS_PER_DAY_SQL = _VALID_LINES + """
SELECT day, rank, url, cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY cnt DESC, url) AS rank FROM (
    SELECT CAST(ts AS DATE) AS day, url, count(*) AS cnt FROM req WHERE method = 'GET' GROUP BY ALL))
WHERE rank <= 10
"""

DISTINCT_IPS_PER_HOUR_SQL = _VALID_LINES + """
SELECT make_timestamp((e - e % 3600 + 3600) * 1000000) AS window_end, count(DISTINCT ip) AS ips
FROM req GROUP BY ALL
"""


def url_error_rates_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Per url: requests, answered, client_errors, server_errors, error_rate and bytes.

    A response answers the request with its seq. The rate is the share of
    answered requests with a status of 400 to 599, null if none was answered.
    """
    answers = deliveries(responses.select("seq", "status", "bytes"))
    status = F.col("status")
    counted = requests.select("url", "seq").join(answers, "seq", "left").groupBy("url").agg(
        F.count("*").alias("requests"), F.count("status").alias("answered"),
        F.count_if(status.between(400, 499)).alias("client_errors"),
        F.count_if(status.between(500, 599)).alias("server_errors"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"))
    failed = F.col("client_errors") + F.col("server_errors")
    return counted.select("url", "requests", "answered", "client_errors", "server_errors",
                          F.when(F.col("answered") > 0, failed / F.col("answered")).alias("error_rate"), "bytes")


def url_error_rates(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Which URLs fail, how often, and what they send, written to the new table ``output``."""
    requests, _ = parse_access_lines(read_feed(spark, sf_dir, "access_lines"), rejects=True)
    return delivered(url_error_rates_of(requests, read_feed(spark, sf_dir, "access_responses")), output, "url-error-rates")


ERRORS_PER_URL_SQL = """
WITH lines AS (SELECT DISTINCT line, seq FROM access_lines),
fields AS (SELECT seq, string_split(line, ' ') AS f FROM lines),
requests AS (SELECT seq, f[7] AS url FROM fields
  WHERE len(f) >= 7 AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL),
answers AS (SELECT DISTINCT seq, status, bytes FROM access_responses)
SELECT url, count(*) AS requests, count(status) AS answered,
  count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (status BETWEEN 400 AND 599) / nullif(count(status), 0) AS error_rate,
  coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM requests LEFT JOIN answers USING (seq) GROUP BY url
"""


def page_flows_of(requests: DataFrame, gap="30 minutes") -> DataFrame:
    """from_url, to_url, moves, visitors and share: which page visitors request after each page.

    to_url is null where a visit ends, that is where the address sends no further
    request within `gap`. Each hour of an address is ordered by itself and then
    led on to the address's next busy hour, so a crawler is spread over many tasks.
    """
    rows = gets_of(requests).select("ip", F.unix_micros("ts").alias("us"), "seq", "url",
                                    F.floor(F.unix_seconds("ts") / 3600).alias("hour"))
    request = F.struct("us", "seq", "url")
    hours = rows.groupBy("ip", "hour").agg(F.min(request).alias("first"))
    onward = hours.select("ip", "hour", F.lead("first").over(Window.partitionBy("ip").orderBy("hour")).alias("onward"))
    within = F.lead(request).over(Window.partitionBy("ip", "hour").orderBy("us", "seq"))
    moves = rows.withColumn("within", within).join(onward, ["ip", "hour"]).withColumn("next", F.coalesce("within", "onward")).select(
        "ip", F.col("url").alias("from_url"), F.when(F.col("next.us") - F.col("us") <= micros(gap), F.col("next.url")).alias("to_url"))
    counts = moves.groupBy("from_url", "to_url").agg(F.count("*").alias("moves"), F.count_distinct("ip").alias("visitors"))
    return counts.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_url")))


def page_flows(spark: SparkSession, sf_dir: str, output: str | None = None, **params) -> DataFrame:
    """Where visitors go from each page, written to the new table `output`."""
    return delivered(page_flows_of(_requests(spark, sf_dir), **params), output, "page-flows")


PAGE_FLOWS_SQL = """
WITH l AS (SELECT DISTINCT seq, string_split(line, ' ') AS f FROM access_lines),
r AS (SELECT seq, f[1] AS ip, f[7] AS url, epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS t FROM l
      WHERE len(f) >= 7 AND f[6] = 'GET' AND try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL),
n AS (SELECT ip, url, CASE WHEN lead(t) OVER w - t <= 1800 THEN lead(url) OVER w END AS next
      FROM r WINDOW w AS (PARTITION BY ip ORDER BY t, seq))
SELECT url AS from_url, next AS to_url, count(*) AS moves, count(DISTINCT ip) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY url) AS share
FROM n GROUP BY url, next
"""
