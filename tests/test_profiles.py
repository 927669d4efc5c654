"""Profiles and payload inventories equal a plain Python count of the same rows."""

import json
from collections import Counter, defaultdict

from campaignlens import jobs
from campaignlens.sources.tables import INPUT_TABLES, Inputs


def test_source_profile_counts(spark, data_dir):
    root = str(data_dir / "odd")
    got = {(r.table_name, r.column_name): (r.row_count, r.null_rows, r.distinct_values) for r in jobs.source_profile(spark, root).collect()}
    expected = {}
    for name in INPUT_TABLES:
        rows = Inputs(spark, root).table(name).collect()
        for i, col in enumerate(Inputs(spark, root).table(name).columns):
            values = [r[i] for r in rows]
            expected[(name, col)] = (len(values), sum(v is None for v in values), len({v for v in values if v is not None}))
    assert got == expected


def _strict_object(text):
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except ValueError:
        return None
    return pairs if isinstance(pairs, list) and text.strip().startswith("{") else None


def test_event_payload_keys(spark, data_dir):
    root = str(data_dir / "odd")
    expected = defaultdict(lambda: [0, 0])
    for key, text in Inputs(spark, root).app_events.select("event_key", "attributes").collect():
        pairs = _strict_object(text)
        if pairs is None:
            expected[(key, None)][0] += 1
            continue
        seen = {}
        for k, v in pairs:
            seen[k] = seen.get(k, False) or isinstance(v, str)
        for k, is_text in seen.items():
            expected[(key, k)][0] += 1
            expected[(key, k)][1] += int(is_text)
    got = {(r.event_key, r.json_key): [r.row_count, r.text_values] for r in jobs.event_payload_keys(spark, root).collect()}
    assert got == dict(expected)


def test_clean_and_rejected_events_are_the_whole_table(spark, data_dir, tmp_path):
    from campaignlens.plans import quality

    events = Inputs(spark, str(data_dir / "odd")).app_events
    quality.write_checked_events(events, str(tmp_path))
    clean, rejected = quality.clean_payload_events(spark, str(tmp_path)), quality.payload_quarantine(spark, str(tmp_path))
    rows = lambda df: Counter(map(tuple, df.select(*events.columns).collect()))
    assert clean.columns == events.columns and rows(clean) + rows(rejected) == rows(events)
    assert {r.reason for r in rejected.collect()} == {"null_payload", "invalid_json"}
    assert {r.event_key for r in rejected.collect()} <= {"external_user_add", "registerSuccess"}
