"""The shuffle join used for calendars too large to broadcast gives the same
reports as the broadcast join."""

from collections import Counter

import pytest

from campaignlens import jobs
from campaignlens.config import DEFAULT_AS_OF, RunConfig

SHUFFLED = RunConfig(DEFAULT_AS_OF, calendar_broadcast_rows=1)


@pytest.mark.parametrize(
    "name",
    ["traffic_daily", "transaction_campaign", "contact_adds", "registrations", "campaign_sales_lift", "returns_by_campaign"],
)
def test_shuffled_calendar_join_matches_broadcast(spark, data_dir, name):
    root = str(data_dir / "odd")
    job = getattr(jobs, name)
    broadcast, shuffled = job(spark, root), job(spark, root, SHUFFLED)
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, broadcast.collect()))
    # The calendar is expanded to one row per store code and day and joined on
    # equality; whether Spark then broadcasts that side is its own size-based choice.
    assert "explode(sequence(" in shuffled._jdf.queryExecution().executedPlan().toString()
