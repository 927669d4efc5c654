"""Identity groups equal a union-find over the same links."""

import random
from collections import Counter

import pyarrow.parquet as pq

from campaignlens.operators.graph import connected_components, connected_groups
from campaignlens.sources import workspace
from campaignlens.sources.tables import Inputs


def _union_find(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for gio, key, value in rows:
        if gio is None:
            continue
        find(("gio", gio))
        node = None
        if key == "id_CRM_memberid" and value is not None and value.strip().isdigit():
            node = ("member", str(int(value.strip())))
        elif key == "id_WMP_unionid" and value is not None:
            node = ("union", value)
        if node:
            a, b = find(("gio", gio)), find(node)
            if a != b:
                parent[a] = b
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        person = min(v for t, v in members if t == "gio")
        for t, v in members:
            out[(t, v)] = (person, len(members))
    return out


def test_groups_match_union_find(spark, data_dir, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    identities = Inputs(spark, str(data_dir / "odd")).identities
    expected = _union_find(identities.collect())
    got = {(r.node_type, r.node_value): (r.person, r.group_size) for r in connected_groups(identities).collect()}
    assert got == expected


def test_small_graph_built_by_the_test(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    # Made-up identity rows: a shared kiosk joins two people; a zero-padded id equals its plain form.
    rows = [
        ("g1", "id_CRM_memberid", "007"),
        ("g2", "id_CRM_memberid", "7"),
        ("g2", "id_WMP_unionid", "u2"),
        ("kiosk", "id_WMP_unionid", "u2"),
        ("kiosk", "id_CRM_memberid", "9"),
        ("g3", "id_WMP_unionid", None),
        ("g4", "id_WMP_openid", "x"),
        ("g1", "id_CRM_memberid", "007"),
    ]
    df = spark.createDataFrame(rows, "gio_id string, prop_key string, prop_value string")
    got = {(r.node_type, r.node_value): (r.person, r.group_size) for r in connected_groups(df).collect()}
    assert got == _union_find(rows)
    assert got[("member", "9")] == ("g1", 6)
    assert got[("gio", "g3")] == ("g3", 1)
    assert Counter(v[0] for v in got.values())["g1"] == 6


def test_long_chain_is_one_person(spark):
    # made-up trackers, each sharing a chat id with the next
    rows = [(f"g{k + i:03d}", "id_WMP_unionid", f"u{k}") for k in range(200) for i in (0, 1)]
    df = spark.createDataFrame(rows, "gio_id string, prop_key string, prop_value string")
    assert {r.person for r in connected_groups(df).collect()} == {"g000"}


def test_much_shared_ids_match_union_find(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    # Made-up trackers that share ids at random, in groups of all sizes, and one id that 100 trackers carry.
    draw = random.Random(5)
    rows = [(f"g{draw.randrange(600)}", draw.choice(["id_WMP_unionid", "id_CRM_memberid"]), str(draw.randrange(500))) for _ in range(650)]
    rows += [(f"g{i}", "id_WMP_unionid", "shared") for i in range(500, 600)]
    df = spark.createDataFrame(rows, "gio_id string, prop_key string, prop_value string")
    assert {(r.node_type, r.node_value): (r.person, r.group_size) for r in connected_groups(df).collect()} == _union_find(rows)


def _rows_written(folder):
    return sum(pq.read_metadata(f).num_rows for f in folder.rglob("*.parquet"))


def test_ids_of_one_tracker_are_written_few_times(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "base_location", lambda spark: str(tmp_path))
    # Made-up people with one tracker, chat id and member id each.
    rows = [(f"g{i}", key, str(i)) for i in range(1000) for key in ("id_WMP_unionid", "id_CRM_memberid")]
    df = spark.createDataFrame(rows, "gio_id string, prop_key string, prop_value string")
    assert connected_groups(df).where("group_size = 3").count() == 3000
    assert 0 < _rows_written(tmp_path) <= 4 * len(rows)


def test_finished_components_leave_the_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "base_location", lambda spark: str(tmp_path))
    # 2,000 pairs are done at once; a chain of 100 nodes needs several rounds
    edges = [(10_000 + 2 * i, 10_001 + 2 * i) for i in range(2000)] + [(i, i + 1) for i in range(99)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert found == {n: 0 if n < 100 else n - n % 2 for e in edges for n in e}
    assert 0 < _rows_written(tmp_path) <= 8 * len(edges)
