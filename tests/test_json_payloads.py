"""Which texts count as one JSON object; the payloads are made up."""

import pytest
from pyspark.sql import functions as F

from campaignlens.functions.columns import json_fields


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ('{"a":"b"}', "b"),
        (' {"a":"b"}\n', "b"),
        ('{"a":"b"}\t\r\n ', "b"),
        ('{"a":"b"}]}', None),
        ('{"a":"b"}] }', None),
        ('{"a":"b"} x', None),
        ('{"a":"b"},{"a":"c"}', None),
        ('[{"a":"b"}]', None),
        ('{"a":"b"', None),
        ("", None),
        (None, None),
    ],
)
def test_only_one_whole_object_decodes(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(json_fields("t", ["a"])["a"].alias("a")).first()
    assert row.a == value
