"""Person journeys and the conversion score."""

from pyspark.sql import functions as F

from campaignlens import jobs
from campaignlens.plans.journeys import person_campaign_journey


def test_journey_steps_follow_their_times(spark, data_dir, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    root = str(data_dir / "sf0.01")
    rows = jobs.person_campaign_journey(spark, root).collect()
    assert rows
    keys = [(r.person, r.sub_event_name) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        steps = r.journey.split(">")
        assert ("add" in steps) == (r.first_add_time is not None) == (r.add_rows > 0)
        assert ("register" in steps) == (r.first_registration_time is not None)
        assert ("purchase" in steps) == (r.first_paid_day is not None) == (r.order_rows > 0)


def test_every_registered_member_has_a_journey(spark, data_dir, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    root = str(data_dir / "sf0.01")
    regs = jobs.registrations(spark, root).where(F.col("member_detail_id").isNotNull()).select("sub_event_name").distinct()
    journeys = jobs.person_campaign_journey(spark, root).where(F.col("registration_rows") > 0).select("sub_event_name").distinct()
    assert regs.subtract(journeys).count() == 0


def test_propensity_is_calibrated_on_held_out_registrants(spark, data_dir, tmp_path):
    """On held-out sub-campaigns the mean score tracks the observed purchase
    rate, and the score's Brier error is no worse than always predicting the
    training purchase rate."""
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    scored = jobs.conversion_propensity(spark, str(data_dir / "sf0.1")).cache()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    base = scored.where(F.col("sample") == "train").agg(F.avg("bought")).first()[0]
    held = scored.where(F.col("sample") == "holdout")
    assert held.count() > 100
    mean_score, rate, brier, brier_base = held.agg(
        F.avg("score"),
        F.avg("bought"),
        F.avg((F.col("score") - F.col("bought")) ** 2),
        F.avg((F.lit(base) - F.col("bought")) ** 2),
    ).first()
    assert abs(mean_score - rate) < 0.05
    assert brier <= brier_base + 0.005


def test_a_purchase_takes_its_place_by_the_time_of_payment(spark):
    """Made-up steps on one day: member 1 pays between add and registration, member 2 before both."""
    groups = spark.createDataFrame([("member", "1", "p1"), ("member", "2", "p2")], "node_type string, node_value string, person string")
    day = "timestamp'2024-05-01 {}:00:00'"
    members = spark.range(1, 3).withColumn("sub_event_name", F.lit("s"))
    adds = members.select("sub_event_name", F.col("id").cast("string").alias("crm_member_id"), F.lit(None).cast("string").alias("unionid"), F.expr(day.format("10")).alias("event_time"))
    registered = members.select(
        "sub_event_name", F.col("id").alias("member_detail_id"), F.lit(None).cast("string").alias("union_id"), F.expr(day.format("12")).alias("event_time"), F.expr(day.format("00")).alias("join_time")
    )
    paid = F.when(F.col("id") == 1, F.expr(day.format("11"))).otherwise(F.expr(day.format("09")))
    orders = members.select("sub_event_name", F.col("id").cast("string").alias("crm_member_id"), paid.alias("paid_at"))
    got = {r.person: r.journey for r in person_campaign_journey(groups, adds, registered, orders).collect()}
    assert got == {"p1": "add>purchase>register", "p2": "purchase>add>register"}


def test_all_steps_meet_the_groups_in_one_join(spark):
    """Made-up ids: a member id, a chat id of the same person, and a chat id that no group holds."""
    groups = spark.createDataFrame([("gio", "p1", "p1"), ("member", "1", "p1"), ("union", "u1", "p1")], "node_type string, node_value string, person string")
    at = F.expr("timestamp'2024-05-01 10:00:00'")
    adds = spark.createDataFrame([("s", None, "u1"), ("s", "01", "u9"), ("s", None, "u2"), ("s", None, None)], "sub_event_name string, crm_member_id string, unionid string").withColumn("event_time", at)
    registered = spark.createDataFrame([("s", 1, None)], "sub_event_name string, member_detail_id long, union_id string").withColumn("event_time", at).withColumn("join_time", at)
    orders = spark.createDataFrame([("s", "1"), ("s", None)], "sub_event_name string, crm_member_id string").withColumn("paid_at", at)
    journey = person_campaign_journey(groups, adds, registered, orders)
    assert {(r.person, r.add_rows, r.registration_rows, r.order_rows) for r in journey.collect()} == {("p1", 2, 1, 1), ("union:u2", 1, 0, 0)}
    plan = journey._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 1
