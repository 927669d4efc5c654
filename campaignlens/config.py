"""Run parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta, timezone

# Venue labels used by the campaign calendar and every report.
INSTORE = "内场"
OFFSITE = "外场"
ALL_VENUES = "all"

# Tracked event keys the reports read.
EVENT_CONTACT_ADD = "external_user_add"
EVENT_REGISTER = "registerSuccess"

# Identity map keys.
ID_MEMBER = "id_CRM_memberid"
ID_UNION = "id_WMP_unionid"

# Traffic report filters: aggregation type kept, distributor excluded, first day kept.
TRAFFIC_AGG_TYPE = "LEGO"
TRAFFIC_EXCLUDED_DISTRIBUTOR = "LBR"
TRAFFIC_FIRST_DAY = date(2023, 1, 1)

DEFAULT_AS_OF = datetime(2024, 12, 20, 8, 30, tzinfo=timezone.utc)

# Largest calendar (rows) that is broadcast to every task; larger calendars
# are joined by store and day through a shuffle instead.
CALENDAR_BROADCAST_ROWS = 200_000


def _as_utc(value: datetime | str) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


@dataclass(frozen=True)
class RunConfig:
    """The moment a refresh runs as.

    ``as_of`` stamps every output row (``dl_batch_date``, ``dl_load_time``)
    and sets "today": tracked events from its UTC midnight on are left for
    the next refresh, so two runs with the same ``as_of`` give the same rows.
    """

    as_of: datetime = field(default=DEFAULT_AS_OF)
    calendar_broadcast_rows: int = CALENDAR_BROADCAST_ROWS

    def __post_init__(self):
        object.__setattr__(self, "as_of", _as_utc(self.as_of))

    @property
    def as_of_epoch_seconds(self) -> int:
        return int(self.as_of.timestamp())

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def cutoff_epoch_seconds(self) -> int:
        """Epoch seconds of as_of's UTC midnight; events must be earlier."""
        midnight = datetime.combine(self.today, datetime.min.time(), tzinfo=timezone.utc)
        return int(midnight.timestamp())

    @property
    def batch_date(self) -> str:
        return self.as_of.strftime("%Y%m%d")

    def shifted(self, days: int) -> "RunConfig":
        return RunConfig(self.as_of + timedelta(days=days), self.calendar_broadcast_rows)
