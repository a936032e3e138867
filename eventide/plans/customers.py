"""What users do over time: visits, returns on later days, and purchases after views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.timecols import from_micros, local_day, micros, ts_micros
from eventide.operators.ranking import top_n
from eventide.session import stored
from eventide.sources.feeds import deliveries, load_events
from eventide.sources.sinks import delivered

SESSION_GAP = "30 minutes"


def user_sessions_of(events: DataFrame, gap=SESSION_GAP) -> DataFrame:
    """user_id, session_start, session_end, actions, views, buys and items (distinct) per visit.

    An action more than `gap` after the user's previous one starts a visit.
    Each day of a user is first cut into visits by itself, then visits that run
    on across midnight are joined, so a very active user is sorted by many tasks.
    Rows without a user count as one user.
    """
    length = micros(gap)
    rows = deliveries(events.select("user_id", "item_id", "behavior", "ts", "seq")).withColumn("us", ts_micros("ts"))

    def starts(by: list[str]):
        """Start time of each row that opens a visit within the partition `by`, otherwise null."""
        before = F.lag("end").over(Window.partitionBy(*by).orderBy("us", "end"))
        return F.when(before.isNull() | (F.col("us") - before > length), F.col("us"))

    def latest(by: list[str]):
        return F.max("opened").over(Window.partitionBy(*by).orderBy("us").rangeBetween(
            Window.unboundedPreceding, Window.currentRow))

    by_day = ["user_id", "day"]
    parts = (rows.withColumns({"day": local_day("ts"), "end": F.col("us")})
             .withColumn("opened", starts(by_day)).withColumn("part", latest(by_day)))
    visits = (parts.groupBy("user_id", F.col("part").alias("us")).agg(F.max("end").alias("end"))
              .withColumn("opened", starts(["user_id"])).withColumn("start", latest(["user_id"]))
              .select(F.col("user_id").alias("visitor"), F.col("us").alias("visit_part"), "start"))
    same = F.col("user_id").eqNullSafe(F.col("visitor")) & (F.col("part") == F.col("visit_part"))
    return parts.join(visits, same).groupBy("user_id", "start").agg(
        F.max("ts").alias("session_end"), F.count("*").alias("actions"),
        F.count_if(F.col("behavior") == "pv").alias("views"), F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.count_distinct("item_id").alias("items")).select(
        "user_id", from_micros(F.col("start")).alias("session_start"), "session_end", "actions", "views", "buys", "items")


def user_sessions(spark: SparkSession, sf_dir: str, output: str | None = None, gap=SESSION_GAP) -> DataFrame:
    """Each user's visits, written to the new table `output`."""
    return delivered(user_sessions_of(load_events(spark, sf_dir, "user_behavior"), gap), output, "user-sessions")


def user_retention_daily_of(events: DataFrame) -> DataFrame:
    """cohort_day, day_number, cohort_users, active_users and retention: new users of a day, and who comes back when.

    Rows without a user are left out.
    """
    active = events.where("user_id IS NOT NULL").select("user_id", local_day("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = active.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(F.count("*").alias("active_users"))
    new_users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_users", new_users).select(
        "cohort_day", "day_number", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def user_retention_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many users of each first-visit day return on later days."""
    return user_retention_daily_of(load_events(spark, sf_dir, "user_behavior"))


def category_conversion_of(events: DataFrame) -> DataFrame:
    """category_id, viewers, buyers, converted (bought after a view) and conversion (their share of viewers).

    A user converts if their last purchase comes after their first view, so
    one aggregate per category and user replaces a sort of their events.
    """
    moment = F.struct("ts", "seq")
    per_user = events.where("category_id IS NOT NULL AND behavior IN ('pv', 'buy')").groupBy("category_id", "user_id").agg(
        F.min(F.when(F.col("behavior") == "pv", moment)).alias("viewed"),
        F.max(F.when(F.col("behavior") == "buy", moment)).alias("bought"))
    known = F.col("user_id").isNotNull()
    counts = per_user.groupBy("category_id").agg(
        F.count_if(known & F.col("viewed").isNotNull()).alias("viewers"),
        F.count_if(known & F.col("bought").isNotNull()).alias("buyers"),
        F.count_if(known & (F.col("bought") > F.col("viewed"))).alias("converted"))
    return counts.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers")))


def category_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many users who view a category go on to buy in it."""
    return category_conversion_of(load_events(spark, sf_dir, "user_behavior"))


def abandoned_carts_of(events: DataFrame, after="24 hours") -> DataFrame:
    """user_id, item_id, cart_ts and cart_actions: items put in the cart and not bought since, `after` or more before the newest event.

    cart_ts is the latest cart action; cart_actions are those later than the
    last purchase. A purchase in the same second settles a cart action.
    """
    rows = deliveries(events.where(F.col("behavior").isin("cart", "buy")).select("user_id", "item_id", "behavior", "ts", "seq"))
    carts = rows.where("behavior = 'cart'")
    pairs = rows.groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("behavior") == "cart", F.col("ts"))).alias("cart_ts"),
        F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("bought"))
    newest = events.agg(F.max(F.unix_micros("ts"))).first()[0]
    left = pairs.where(F.col("bought").isNull() | (F.col("bought") < F.col("cart_ts"))).where(
        F.unix_micros("cart_ts") <= F.lit(newest) - micros(after))
    since = carts.join(left, ["user_id", "item_id"]).where(F.col("bought").isNull() | (F.col("ts") > F.col("bought")))
    return since.groupBy("user_id", "item_id", "cart_ts").agg(F.count("*").alias("cart_actions"))


def abandoned_carts(spark: SparkSession, sf_dir: str, output: str | None = None, **params) -> DataFrame:
    """Reminders of items left in the cart, written to the new table `output`."""
    return delivered(abandoned_carts_of(load_events(spark, sf_dir, "user_behavior"), **params), output, "abandoned-carts")


ABANDONED_CARTS_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, epoch_s AS t, seq FROM user_behavior),
p AS (SELECT user_id, item_id, max(t) FILTER (behavior = 'cart') AS cart, max(t) FILTER (behavior = 'buy') AS buy FROM e GROUP BY ALL)
SELECT user_id, item_id, make_timestamp(cart * 1000000) AS cart_ts,
       (SELECT count(*) FROM e WHERE e.user_id = p.user_id AND e.item_id = p.item_id AND e.behavior = 'cart' AND e.t > coalesce(buy, -1))
         AS cart_actions
FROM p WHERE cart IS NOT NULL AND coalesce(buy, -1) < cart AND cart <= (SELECT max(t) FROM e) - 86400
"""

ITEMS_PER_BLOCK = 256


def items_bought_together_of(events: DataFrame, n: int = 10) -> DataFrame:
    """item_id, rank, other_item_id and users: the `n` items that most buyers of an item have bought too.

    Ties go to the smaller other_item_id. A user's items are cut into blocks and
    the blocks paired, so the pairs of one heavy buyer are formed by many tasks;
    each task adds its pairs up before they are shuffled. Rows without a user are left out.
    """
    bought = events.where("behavior = 'buy' AND user_id IS NOT NULL").select("user_id", "item_id").distinct()
    blocks = bought.groupBy("user_id").agg(F.ceil(F.count("*") / ITEMS_PER_BLOCK).alias("blocks"))
    dealt = stored(bought.join(blocks, "user_id").withColumn("block", F.pmod(F.xxhash64("item_id"), F.col("blocks"))))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    pairs = dealt.select("user_id", F.col("item_id").alias("low"), every).join(
        dealt.select("user_id", F.col("item_id").alias("high"), "block"), ["user_id", "block"]).where("low < high")
    counts = pairs.groupBy("low", "high").agg(F.count("*").alias("users"))
    both = F.inline(F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item_id")),
                            F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item_id"))))
    return top_n(counts.select("users", both), ["item_id"], [F.desc("users"), F.col("other_item_id")], n).select(
        "item_id", "rank", "other_item_id", "users")


def items_bought_together(spark: SparkSession, sf_dir: str, output: str | None = None, **params) -> DataFrame:
    """What buyers of an item also buy, written to the new table `output`."""
    return delivered(items_bought_together_of(load_events(spark, sf_dir, "user_behavior"), **params), output, "items-bought-together")


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id FROM user_behavior WHERE behavior = 'buy'),
p AS (SELECT a.item_id, o.item_id AS other_item_id, count(*) AS users
      FROM b AS a JOIN b AS o ON a.user_id = o.user_id AND a.item_id != o.item_id GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item_id))::INT AS rank, other_item_id, users
FROM p QUALIFY rank <= 10
"""

VISITS_PER_USER_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id, behavior, epoch_s, seq FROM user_behavior),
g AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap FROM e),
n AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit FROM g)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start,
  make_timestamp(max(epoch_s) * 1000000) AS session_end, count(*) AS actions,
  count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
  count(DISTINCT item_id) AS items
FROM n GROUP BY user_id, visit
"""

RETENTION_PER_FIRST_DAY_SQL = """
WITH d AS (SELECT DISTINCT user_id, make_timestamp(epoch_s * 1000000)::DATE AS day FROM user_behavior
  WHERE user_id IS NOT NULL),
c AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id),
s AS (SELECT cohort_day, count(*) AS cohort_users FROM c GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS day_number, cohort_users, count(*) AS active_users,
  count(*) / max(cohort_users) AS retention
FROM d JOIN c USING (user_id) JOIN s USING (cohort_day) GROUP BY ALL
"""

CONVERSION_PER_CATEGORY_SQL = """
WITH e AS (SELECT * FROM user_behavior WHERE category_id IS NOT NULL),
v AS (SELECT category_id, user_id, epoch_s, seq FROM e WHERE behavior = 'pv'),
b AS (SELECT category_id, user_id, epoch_s, seq FROM e WHERE behavior = 'buy'),
c AS (SELECT b.category_id, count(DISTINCT b.user_id) AS converted FROM b JOIN v
  ON b.category_id = v.category_id AND b.user_id = v.user_id AND (b.epoch_s, b.seq) > (v.epoch_s, v.seq) GROUP BY ALL),
n AS (SELECT category_id, count(DISTINCT user_id) FILTER (behavior = 'pv') AS viewers,
  count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers FROM e WHERE behavior IN ('pv', 'buy') GROUP BY ALL)
SELECT category_id, viewers, buyers, coalesce(converted, 0) AS converted,
  coalesce(converted, 0) / nullif(viewers, 0) AS conversion
FROM n LEFT JOIN c USING (category_id)
"""
