"""Attribution of facts to campaign calendar rows.

Every report attaches facts (a store day, an order line, an event) to the
calendar rows whose store code matches, ignoring case, and whose inclusive
window holds the fact's day; off-site attribution also needs the contact's
channel to equal the campaign tag. A fact inside two overlapping windows
belongs to both.

The calendar is a small dimension. When its row count is proven small it is
broadcast and each fact finds its rows through a hash lookup on the store
code with the window as a residual test, so the fact table is never
shuffled. A calendar over the limit is expanded to one row per store code
and day and joined on (code, day) equality, a plain shuffle join whose keys
spread evenly even when one store carries much of the traffic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import in_window

CALENDAR_COLUMNS = (
    "event_name",
    "sub_event_name",
    "event_store_type",
    "wecom_tag",
    "event_start_dt",
    "event_end_dt",
    "lego_store_code",
    "original_store_code",
    "reg_store_code",
    "city_cn",
    "distributor_name",
)

PREFIX = "cal_"


@dataclass(frozen=True)
class Calendar:
    """A campaign calendar with its broadcast decision made once per run.

    Calendar columns carry the ``cal_`` prefix so they never clash with
    fact columns of the same name.
    """

    rows: DataFrame
    broadcastable: bool

    @classmethod
    def of(cls, calendar: DataFrame, max_broadcast_rows: int) -> "Calendar":
        rows = calendar.select(*[F.col(c).alias(PREFIX + c) for c in CALENDAR_COLUMNS])
        # Counting at most max_broadcast_rows + 1 rows bounds the cost of the check.
        small = calendar.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows
        return cls(rows, small)

    def venue(self, venue: str | None) -> "Calendar":
        if venue is None:
            return self
        return Calendar(self.rows.where(F.col(PREFIX + "event_store_type") == venue), self.broadcastable)


def cal(name: str) -> Column:
    return F.col(PREFIX + name)


def match_calendar(
    facts: DataFrame,
    calendar: Calendar,
    *,
    codes: list[tuple[str, str]],
    day: str,
    how: str = "inner",
    channel: str | None = None,
) -> DataFrame:
    """Attach calendar rows to facts.

    ``codes`` pairs fact columns with calendar columns compared ignoring case;
    ``day`` is the fact's (date) column tested against the window; ``channel``
    is a fact column that must equal the campaign's ``wecom_tag`` exactly.
    ``how`` is ``inner`` (unmatched facts dropped) or ``left`` (kept once with
    NULL calendar columns). Result: fact columns plus ``cal_*`` columns.
    """
    if calendar.broadcastable:
        cond = F.lit(True)
        for fact_col, cal_col in codes:
            cond = cond & (F.upper(F.col(fact_col)) == F.upper(cal(cal_col)))
        cond = cond & in_window(F.col(day), cal("event_start_dt"), cal("event_end_dt"))
        if channel is not None:
            cond = cond & (F.col(channel) == cal("wecom_tag"))
        return facts.join(F.broadcast(calendar.rows), cond, how)

    # Large calendar: one row per (code, day), equi-joined on upper-cased codes and day.
    key_cols = [f"__k{i}" for i in range(len(codes))]
    expanded = (
        calendar.rows.where(cal("event_start_dt") <= cal("event_end_dt"))
        .withColumn("__day", F.explode(F.sequence(cal("event_start_dt"), cal("event_end_dt"))))
        .withColumns({k: F.upper(cal(c)) for k, (_, c) in zip(key_cols, codes)})
    )
    keyed = facts.withColumns({k: F.upper(F.col(f)) for k, (f, _) in zip(key_cols, codes)}).withColumn(
        "__day", F.col(day)
    )
    cond = [keyed[k] == expanded[k] for k in key_cols] + [keyed["__day"] == expanded["__day"]]
    if channel is not None:
        cond.append(keyed[channel] == expanded[PREFIX + "wecom_tag"])
    joined = keyed.join(expanded, cond, how)
    drop = [keyed[k] for k in key_cols] + [keyed["__day"]] + [expanded[k] for k in key_cols] + [expanded["__day"]]
    return joined.drop(*drop)
