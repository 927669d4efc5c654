"""What customers do in the app, what they buy together, and whom to invite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.config import EVENT_CONTACT_ADD, EVENT_REGISTER, RunConfig
from campaignlens.functions.columns import member_id, net_amount, utc_day
from campaignlens.operators.attribution import Calendar, cal, match_calendar
from campaignlens.operators.identity import member_lookup, union_lookup
from campaignlens.operators.ranking import equal_share_score
from campaignlens.sources.workspace import materialize

VIEWS = ("page_view", "product_view")
COUNTS = ("event_count", "views", "contact_adds", "registrations")


def _sessions(df: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Rows (start, end, counts) of each key joined where at most ``gap`` seconds lie between."""
    in_order = Window.partitionBy(*keys).orderBy("start")
    apart = F.col("start") - F.lag("end").over(in_order) > gap
    marked = df.withColumn("first", F.when(F.coalesce(apart, F.lit(True)), F.col("start")))
    marked = marked.withColumn("session", F.max("first").over(in_order))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    return marked.groupBy(*keys, "session").agg(F.min("start").alias("start"), F.max("end").alias("end"), *sums).drop("session")


def app_sessions(app_events: DataFrame, cfg: RunConfig = RunConfig(), gap: int = 1800) -> DataFrame:
    """Every tracker's app events before today, grouped into visits.

    A visit ends where the next event comes more than ``gap`` seconds later.
    Repeated and re-delivered events count once, in whatever order they arrived;
    events without a time are left out.

    Visits are found within single days first and then joined across midnight,
    where a day has at most one row per ``gap``. So a kiosk whose tracker id
    stands on a large part of all events fills no task."""
    events = app_events.where(F.col("event_time") < cfg.cutoff_epoch_seconds).select("gio_id", "event_key", F.col("event_time").alias("start"), "attributes").distinct()
    of = lambda *names: F.count(F.when(F.col("event_key").isin(*names), 1))
    seconds = events.groupBy("gio_id", "start").agg(
        F.count(F.lit(1)).alias("event_count"), of(*VIEWS).alias("views"), of(EVENT_CONTACT_ADD).alias("contact_adds"), of(EVENT_REGISTER).alias("registrations")
    )
    seconds = seconds.withColumns({"end": F.col("start"), "day": F.floor(F.col("start") / 86_400)})
    visits = _sessions(_sessions(seconds, ["gio_id", "day"], gap), ["gio_id"], gap)
    return visits.select("gio_id", F.timestamp_seconds("start").alias("session_start"), F.timestamp_seconds("end").alias("session_end"), *COUNTS)


def products_bought_together(order_lines: DataFrame, campaigns: Calendar) -> DataFrame:
    """Pairs of products in one effective order at list price, with their lift:
    how much more often they meet than if orders chose products independently.

    Orders with a line in a campaign at its store are told from all others, and
    each group has counts of its own. An order counts once for a pair, whatever
    its quantities, repeated lines or overlapping campaigns."""
    lines = order_lines.where((F.col("is_rrp_sales_type") == 1) & F.col("if_eff_order_tag") & (F.col("sales_qty") > 0))
    lines = lines.select("original_order_id", "sku_code", "lego_store_code", "original_store_code", "date_id").distinct()
    codes = [("lego_store_code", "lego_store_code"), ("original_store_code", "original_store_code")]
    matched = match_calendar(lines, campaigns, codes=codes, day="date_id", how="left")
    orders = matched.groupBy("original_order_id").agg(
        F.max(cal("sub_event_name").isNotNull()).alias("in_campaign"), F.sort_array(F.collect_set("sku_code")).alias("skus")
    )
    single = orders.select("in_campaign", F.explode("skus").alias("sku")).groupBy("in_campaign", "sku").agg(F.count(F.lit(1)).alias("n"))
    totals = orders.groupBy("in_campaign").agg(F.count(F.lit(1)).alias("all_orders"))  # two rows at most
    pairs = orders.select("in_campaign", "skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = pairs.select("in_campaign", "sku_a", F.explode(F.expr("slice(skus, at + 2, size(skus))")).alias("sku_b"))
    pairs = pairs.groupBy("in_campaign", "sku_a", "sku_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(single.select("in_campaign", F.col("sku").alias(f"sku_{side}"), F.col("n").alias(f"orders_{side}")), ["in_campaign", f"sku_{side}"])
    lift = F.col("orders_both").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(F.broadcast(totals), "in_campaign").select("in_campaign", "sku_a", "sku_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def reachable_members(identities: DataFrame, contact_tags: DataFrame) -> DataFrame:
    """Member ids with a tracker that also belongs to a known chat contact."""
    chats = union_lookup(identities, "union_id").join(contact_tags.select("union_id"), "union_id", "left_semi")
    members = member_lookup(identities, "text").join(chats.select("gio_id"), "gio_id", "left_semi")
    return members.select(member_id("text").alias("member_detail_id")).where("member_detail_id is not null").distinct()


def campaign_audience(members: DataFrame, order_lines: DataFrame, identities: DataFrame, contact_tags: DataFrame, cfg: RunConfig = RunConfig()) -> DataFrame:
    """Every member's last purchase, orders and net sales before today, each with
    a score from 1 to 5 among all buyers, and whether staff chat can reach them.
    Members who never bought score 0. Only effective list-price orders count."""
    lines = order_lines.where((F.col("is_rrp_sales_type") == 1) & F.col("if_eff_order_tag") & (F.col("date_id") < F.lit(cfg.today)))
    sold = F.col("sales_qty") > 0
    bought = lines.withColumn("member_detail_id", member_id("crm_member_id")).where("member_detail_id is not null").groupBy("member_detail_id").agg(
        F.max(F.when(sold, utc_day("order_paid_time"))).alias("last_paid_day"),
        F.count_distinct(F.when(sold, F.col("original_order_id"))).alias("orders"),
        net_amount("order_rrp_amt", "sales_qty").alias("sales"),
    )
    reachable = reachable_members(identities, contact_tags).withColumn("reachable", F.lit(1))
    people = members.select("member_detail_id").distinct().join(bought, "member_detail_id", "left").join(reachable, "member_detail_id", "left")
    people = people.fillna(0, ["orders", "reachable"]).withColumn("sales", F.coalesce("sales", F.lit(0)).cast("decimal(38,2)"))
    people = materialize(people)
    buyers = people.where("orders > 0")
    score = lambda column: F.when(F.col("orders") > 0, equal_share_score(buyers, column)).otherwise(0)
    return people.select(
        "member_detail_id", "last_paid_day", "orders", "sales",
        score("last_paid_day").alias("recency_score"), score("orders").alias("frequency_score"), score("sales").alias("sales_score"), "reachable",
    )
