"""Person-level views across ids, and a conversion propensity score."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.config import OFFSITE
from campaignlens.functions.columns import member_id, utc_day

def _node() -> F.Column:
    return F.concat_ws(":", F.col("node_type"), F.col("node_value"))


def _steps(facts: DataFrame, step: str, time: F.Column, member_col: str, union_col: str | None = None) -> DataFrame:
    """One row per fact with a member or chat id: the member id if there is one, else the chat id."""
    ids = [F.concat(F.lit("member:"), member_id(member_col).cast("string"))]
    if union_col:
        ids.append(F.concat(F.lit("union:"), F.col(union_col)))
    steps = facts.select(F.coalesce(*ids).alias("node"), "sub_event_name", time.alias("t"), F.lit(step).alias("step"))
    return steps.where(F.col("node").isNotNull())


def person_campaign_journey(groups: DataFrame, adds: DataFrame, registrations: DataFrame, orders: DataFrame) -> DataFrame:
    """Per resolved person and sub-campaign: first contact add, registration
    and purchase, their counts, and the order the steps happened in. ``orders``
    carry the time of payment, ``paid_at``. Ids with no tracker in the identity
    map stand for themselves."""
    a = _steps(adds, "add", F.col("event_time"), "crm_member_id", "unionid")
    r = _steps(registrations, "register", F.coalesce("event_time", "join_time"), "member_detail_id", "union_id")
    o = _steps(orders, "purchase", F.col("paid_at"), "crm_member_id")
    # all steps meet the groups at once, and only the kinds of id that steps carry
    people = groups.where(F.col("node_type").isin("member", "union")).select(_node().alias("node"), "person")
    steps = a.unionByName(r).unionByName(o).join(people, "node", "left").withColumn("person", F.coalesce("person", "node"))

    def first(step: str) -> F.Column:
        return F.min(F.when(F.col("step") == step, F.col("t")))

    def n(step: str) -> F.Column:
        return F.count(F.when(F.col("step") == step, 1))

    agg = steps.groupBy("person", "sub_event_name").agg(
        first("add").alias("first_add_time"),
        first("register").alias("first_registration_time"),
        utc_day(first("purchase")).alias("first_paid_day"),
        first("purchase").alias("__paid_at"),
        n("add").alias("add_rows"),
        n("register").alias("registration_rows"),
        n("purchase").alias("order_rows"),
    )
    ordered = F.array_sort(
        F.filter(
            F.array(
                F.struct(F.col("first_add_time").alias("t"), F.lit(1).alias("k"), F.lit("add").alias("step")),
                F.struct(F.col("first_registration_time").alias("t"), F.lit(2).alias("k"), F.lit("register").alias("step")),
                F.struct(F.col("__paid_at").alias("t"), F.lit(3).alias("k"), F.lit("purchase").alias("step")),
            ),
            lambda s: s["t"].isNotNull(),
        )
    )
    return agg.withColumn("journey", F.array_join(F.transform(ordered, lambda s: s["step"]), ">")).drop("__paid_at")


def propensity_features(registrations: DataFrame, adds: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per registrant, sub-campaign and venue with the signals known
    at registration and whether they bought inside the window."""
    regs = registrations.where(F.col("member_detail_id").isNotNull()).groupBy(
        "sub_event_name", "event_store_type", "event_start_dt", "event_end_dt", "member_detail_id",
        F.upper("event_original_store_code").alias("store"),
    ).agg(
        F.max("is_event_new_member").alias("is_event_new_member"),
        F.max(F.col("union_id").isNotNull().cast("int")).alias("has_chat_id"),
        F.min(utc_day("join_time")).alias("join_day"),
        F.min(F.coalesce("event_time", "join_time")).alias("registered_at"),
        F.max("is_0_1_shopper").alias("bought"),
    )
    added = (
        adds.select("sub_event_name", member_id("crm_member_id").alias("member_detail_id"), "event_time")
        .where(F.col("member_detail_id").isNotNull())
        .groupBy("sub_event_name", "member_detail_id")
        .agg(F.min("event_time").alias("first_add_time"))
    )
    # Past effective purchase days per member, reduced before meeting the registrants.
    paid_days = (
        order_lines.where(F.col("if_eff_order_tag").eqNullSafe(True) & (F.col("sales_qty") > 0))
        .select(member_id("crm_member_id").alias("pd_mid"), utc_day("order_paid_time").alias("paid_day"), F.upper("original_store_code").alias("pd_store"))
        .where(F.col("pd_mid").isNotNull())
        .groupBy("pd_mid", "paid_day")
        .agg(F.collect_set("pd_store").alias("pd_stores"))
    )
    with_add = regs.join(added, ["sub_event_name", "member_detail_id"], "left")
    history = with_add.join(
        paid_days, (with_add["member_detail_id"] == paid_days["pd_mid"]) & (paid_days["paid_day"] < with_add["event_start_dt"]), "left"
    )
    recent = F.col("paid_day") >= F.date_sub("event_start_dt", 30)
    history = history.groupBy(*with_add.columns).agg(
        F.count("paid_day").alias("prior_paid_days"),
        F.count(F.when(recent, 1)).alias("recent_paid_days"),
        F.count(F.when(F.array_contains("pd_stores", F.col("store")), 1)).alias("store_paid_days"),
    )
    return history.select(
        "sub_event_name",
        "event_store_type",
        "event_start_dt",
        "event_end_dt",
        "member_detail_id",
        (F.col("event_store_type") == OFFSITE).cast("double").alias("offsite"),
        F.col("is_event_new_member").cast("double").alias("new_member"),
        F.col("has_chat_id").cast("double").alias("has_chat_id"),
        F.coalesce(F.col("first_add_time") < F.col("registered_at"), F.lit(False)).cast("double").alias("added_contact"),
        F.log1p("prior_paid_days").alias("log_prior_paid_days"),
        F.log1p("recent_paid_days").alias("log_recent_paid_days"),
        F.log1p("store_paid_days").alias("log_store_paid_days"),
        F.log1p(F.greatest(F.lit(0), F.datediff("event_start_dt", "join_day"))).alias("log_member_days"),
        F.col("bought").cast("double").alias("bought"),
    )


FEATURES = [
    "offsite",
    "new_member",
    "has_chat_id",
    "added_contact",
    "log_prior_paid_days",
    "log_recent_paid_days",
    "log_store_paid_days",
    "log_member_days",
]


def conversion_propensity(features: DataFrame, holdout_from: date) -> DataFrame:
    """Fit a logistic regression on sub-campaigns ending before
    ``holdout_from`` and score every registrant; ``sample`` tells training
    rows from held-out ones. Training is distributed by Spark ML."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(
        features.fillna(0.0, subset=FEATURES)
    )
    sample = F.when(F.col("event_end_dt") < F.lit(holdout_from), "train").otherwise("holdout")
    data = assembled.withColumn("sample", sample)
    model = LogisticRegression(featuresCol="features", labelCol="bought", maxIter=50, regParam=0.01).fit(
        data.where(F.col("sample") == "train")
    )
    scored = model.transform(data)
    return scored.select(
        "sub_event_name",
        "event_store_type",
        "member_detail_id",
        *FEATURES,
        vector_to_array("probability")[1].alias("score"),
        F.col("bought").cast("int").alias("bought"),
        "sample",
    )
