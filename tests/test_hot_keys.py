"""Splitting off hot tracker ids changes nothing in the result."""

from collections import Counter

from campaignlens.operators.identity import attach_by_tracker


def test_hot_tracker_split_equals_plain_join(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    # Made-up events: one kiosk id holds most rows, some ids have no identity, one row has no id.
    events = [("kiosk", i) for i in range(300)] + [(f"g{i}", i) for i in range(50)] + [(None, 999)]
    ev = spark.createDataFrame(events, "gio_id string, n int")
    members = spark.createDataFrame([("kiosk", "1"), ("kiosk", "2"), ("kiosk", "3"), ("g1", "7"), ("g2", None)], "gio_id string, m string")
    unions = spark.createDataFrame([("kiosk", "u"), ("g1", "u1"), ("g1", "u1")], "gio_id string, u string")
    got = attach_by_tracker(ev, [members, unions])
    plain = ev.join(members, "gio_id", "left").join(unions, "gio_id", "left")
    assert Counter(map(tuple, got.select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))
    # kiosk 300 x 3 members; g1 one member x two union rows; g2; 48 other ids; the row without an id
    assert got.count() == 300 * 3 + 2 + 1 + 48 + 1
