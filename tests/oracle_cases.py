from eventide.plans import ads, customers, lateness, logins, marketing, payments, publishing, traffic, trending, weblog

# (job, DuckDB statement of its result)
CASES = [
    (trending.hot_items, trending.TOP_ITEMS_PER_WINDOW_SQL),
    (trending.hot_items_sql, trending.TOP_ITEMS_PER_WINDOW_SQL),
    (trending.item_view_counts, trending.ITEM_VIEWS_PER_WINDOW_SQL),
    (trending.hot_items_report, trending.TOP_ITEMS_REPORT_SQL),
    (trending.item_mean_event_time, trending.ITEM_MEAN_VIEW_TIME_SQL),
    (trending.hot_items_by_category, trending.TOP_ITEMS_PER_CATEGORY_SQL),
    (trending.hot_categories, trending.TOP_CATEGORIES_PER_WINDOW_SQL),
    (trending.bot_filtered_hot_items, trending.TOP_ITEMS_CAPPED_PER_USER_SQL),
    (weblog.ingest_access_log, weblog.VALID_REQUESTS_SQL),
    (weblog.access_log_rejects, weblog.REJECTED_LINES_SQL),
    (weblog.page_view_counts, weblog.GET_REQUESTS_PER_WINDOW_SQL),
    (weblog.page_view_counts_drop_late, weblog.GET_REQUESTS_PER_WINDOW_ON_TIME_SQL),
    (weblog.hot_pages, weblog.TOP_URLS_PER_WINDOW_SQL),
    (weblog.late_page_events, weblog.LATE_GET_REQUESTS_SQL),
    (weblog.hot_pages_report, weblog.TOP_URLS_REPORT_SQL),
    (weblog.late_page_share_by_url, weblog.LATE_SHARE_PER_URL_SQL),
    (weblog.top_urls_daily, weblog.TOP_URLS_PER_DAY_SQL),
    (weblog.url_error_rates, weblog.ERRORS_PER_URL_SQL),
    (marketing.channel_funnel_daily, marketing.CHANNEL_FUNNEL_PER_DAY_SQL),
    (payments.order_pay_delay_hourly, payments.PAY_DELAY_PER_HOUR_SQL),
    (customers.user_sessions, customers.VISITS_PER_USER_SQL),
    (customers.user_retention_daily, customers.RETENTION_PER_FIRST_DAY_SQL),
    (customers.category_conversion, customers.CONVERSION_PER_CATEGORY_SQL),
    (customers.items_bought_together, customers.ITEMS_BOUGHT_TOGETHER_SQL),
    (lateness.feed_lateness_report, lateness.FEED_LATENESS_SQL),
    (customers.abandoned_carts, customers.ABANDONED_CARTS_SQL),
    (marketing.install_attribution, marketing.INSTALL_ATTRIBUTION_SQL),
    (weblog.page_flows, weblog.PAGE_FLOWS_SQL),
    (logins.new_address_logins, logins.NEW_ADDRESS_LOGINS_SQL),
    (trending.ranking_changes_job, trending.RANKING_CHANGES_SQL),
    (logins.login_alerts_daily, logins.LOGIN_ALERTS_PER_DAY_SQL),
    (traffic.page_views, traffic.VIEWS_PER_HOUR_SQL),
    (traffic.unique_visitors, traffic.VISITORS_PER_HOUR_SQL),
    (traffic.unique_visitors_bitmap, traffic.BITMAP_VISITORS_PER_HOUR_SQL),
    (traffic.hourly_traffic_summary, traffic.TRAFFIC_PER_HOUR_SQL),
    (traffic.behavior_counts_hourly, traffic.BEHAVIOR_ROWS_PER_HOUR_SQL),
    (marketing.market_channel_counts, marketing.CHANNEL_BEHAVIOR_PER_DAY_WINDOW_SQL),
    (marketing.market_channel_daily_totals, marketing.CHANNEL_BEHAVIOR_PER_DAY_SQL),
    (marketing.unique_users_by_channel, marketing.USERS_PER_DAY_AND_CHANNEL_SQL),
    (ads.filter_ad_clicks, ads.PASSING_CLICKS_SQL),
    (ads.filter_ad_clicks_arrival, ads.PASSING_CLICKS_BY_ARRIVAL_SQL),
    (ads.ad_blacklist, ads.CLICK_CAP_WARNINGS_SQL),
    (ads.ad_clicks_by_province, ads.PASSING_CLICKS_PER_PROVINCE_WINDOW_SQL),
    (ads.hot_ads_by_province, ads.TOP_ADS_PER_PROVINCE_DAY_SQL),
    (ads.blacklist_daily_summary, ads.CLICK_CAP_PER_DAY_SQL),
    (logins.login_fail_bursts, logins.FAILURE_BURSTS_SQL),
    (logins.login_fail_bursts_by_ip, logins.FAILURE_BURSTS_BY_IP_SQL),
    (payments.order_settlement, payments.ORDER_SETTLEMENT_SQL),
    (logins.login_fail_pairs, logins.ADJACENT_FAILURES_SQL),
    (logins.login_fail_pairs_arrival, logins.ADJACENT_FAILURES_BY_ARRIVAL_SQL),
    (logins.login_fail_pattern, logins.THREE_FAILURES_SQL),
    (logins.login_success_after_fails, logins.SUCCESS_AFTER_TWO_FAILURES_SQL),
    (payments.order_timeouts, payments.ORDER_TIMEOUTS_SQL),
    (payments.order_payment_status, payments.ORDER_STATUS_SQL),
    (payments.order_funnel_hourly, payments.ORDER_FUNNEL_PER_HOUR_SQL),
    (payments.match_payments, payments.PAYMENT_RECEIPT_PAIRS_SQL),
    (payments.reconcile_payments, payments.RECONCILED_PAYMENTS_SQL),
    (payments.unmatched_payments, payments.PAYMENTS_WITHOUT_RECEIPT_SQL),
    (payments.unmatched_receipts, payments.RECEIPTS_WITHOUT_PAYMENT_SQL),
    (payments.payment_reconciliation_summary, payments.RECEIPTS_MATCHED_PER_DAY_SQL),
    (publishing.publish_behavior_lines, publishing.BEHAVIOR_LINES_SQL),
]
