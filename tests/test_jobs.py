"""Jobs write what they return, with their side outputs, and can be run from the command line."""

import pytest

from eventide.__main__ import jobs, main
from eventide.compare import diff, spark_rows
from eventide.plans import ads, payments, trending, weblog

SINGLE = [name for name, job in jobs().items() if not name.endswith("_stream") and name not in (
    "hot_pages", "ad_clicks_by_province", "ingest_access_log", "order_settlement",
    "publish_behavior_lines", "unique_visitors_rollup")]


@pytest.mark.parametrize("name", SINGLE)
def test_the_output_table_holds_the_result(spark, sf0001, scratch, name):
    result = jobs()[name](spark, sf0001, f"{scratch}/out")
    written = spark.read.parquet(f"{scratch}/out").select(result.columns)
    assert written.count() > 0 and diff(spark_rows(result), spark_rows(written)) == ""
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        jobs()[name](spark, sf0001, f"{scratch}/out")


def test_side_outputs(spark, sf0001, scratch):
    read = lambda path: spark_rows(spark.read.parquet(f"{scratch}/{path}"))
    weblog.hot_pages(spark, sf0001, f"{scratch}/pages", n=2)
    assert max(r[1] for r in read("pages/ranking")) == 2
    assert diff(read("pages/late"), spark_rows(weblog.late_page_events(spark, sf0001))) == ""
    assert diff(read("pages/rejects"), spark_rows(weblog.access_log_rejects(spark, sf0001))) == ""
    with pytest.raises(Exception, match="bad access log line"):
        weblog.hot_pages(spark, sf0001, f"{scratch}/strict", rejects=False)
    ads.ad_clicks_by_province(spark, sf0001, f"{scratch}/clicks", max_clicks=3)
    assert diff(read("clicks/warnings"), spark_rows(ads.ad_blacklist_of(ads._clicks(spark, sf0001), max_clicks=3))) == ""
    payments.order_timeouts(spark, sf0001, f"{scratch}/orders")
    assert spark.read.parquet(f"{scratch}/orders/status=timeout").count() > 0


def test_jobs_run_from_the_command_line(spark, sf0001, scratch):
    main(["hot_items", sf0001, f"{scratch}/items", "n=2", "size=2 hours"])
    expected = trending.hot_items_of(trending._behavior(spark, sf0001), n=2, size="2 hours")
    assert diff(spark_rows(spark.read.parquet(f"{scratch}/items")), spark_rows(expected)) == ""
    with pytest.raises(SystemExit, match="hot_items"):
        main(["unknown"])
