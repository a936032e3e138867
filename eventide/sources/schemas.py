"""Fixed schemas of the seven raw feeds, as delivered.

Each feed carries ``seq``, the position at which a record was delivered.
A record delivered twice repeats with the same ``seq`` and content.
"""

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*fields):
    return StructType([StructField(name, kind, True) for name, kind in fields])


USER_BEHAVIOR = _schema(("user_id", LongType()), ("item_id", LongType()),
                        ("category_id", IntegerType()), ("behavior", StringType()),
                        ("epoch_s", LongType()), ("seq", LongType()))
ACCESS_LINES = _schema(("line", StringType()), ("seq", LongType()))
APP_EVENTS = _schema(("user_id", StringType()), ("behavior", StringType()),
                     ("channel", StringType()), ("epoch_ms", LongType()),
                     ("seq", LongType()))
AD_CLICKS = _schema(("user_id", LongType()), ("ad_id", LongType()),
                    ("province", StringType()), ("city", StringType()),
                    ("epoch_s", LongType()), ("seq", LongType()))
LOGINS = _schema(("user_id", LongType()), ("ip", StringType()),
                 ("event_type", StringType()), ("epoch_s", LongType()),
                 ("seq", LongType()))
ORDER_EVENTS = _schema(("order_id", LongType()), ("event_type", StringType()),
                       ("tx_id", StringType()), ("epoch_s", LongType()),
                       ("seq", LongType()))
RECEIPTS = _schema(("tx_id", StringType()), ("pay_channel", StringType()),
                   ("epoch_s", LongType()), ("seq", LongType()))

ACCESS_RESPONSES = _schema(("seq", LongType()), ("status", IntegerType()), ("bytes", LongType()))

FEEDS = {
    "access_responses": ACCESS_RESPONSES,
    "user_behavior": USER_BEHAVIOR,
    "access_lines": ACCESS_LINES,
    "app_events": APP_EVENTS,
    "ad_clicks": AD_CLICKS,
    "logins": LOGINS,
    "gateway_logins": LOGINS,
    "order_events": ORDER_EVENTS,
    "receipts": RECEIPTS,
}
