"""Load parameters shared by every operator: audit column names, load time and batch id."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = timezone.utc

# Open end of a current version: the greatest timestamp a version can carry.
OPEN_END = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)

CURRENT_FLAG = "Y"
HISTORY_FLAG = "N"


def utc(year: int, month: int = 1, day: int = 1, hour: int = 0, minute: int = 0, second: int = 0) -> datetime:
    """A timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, second, tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    """Microseconds since the epoch of an aware datetime (naive values are taken as UTC)."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=UTC)
    delta = moment - datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def timestamp_lit(moment: datetime) -> Column:
    """A timestamp literal that does not depend on the session or Python time zone."""
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


@dataclass(frozen=True)
class AuditColumns:
    """Names of the six audit columns a versioned table carries after its business columns."""

    fingerprint: str = "md5value"
    batch: str = "batchid"
    flag: str = "currind"
    start: str = "startdate"
    end: str = "enddate"
    updated: str = "updatedate"

    def names(self) -> list[str]:
        return [self.fingerprint, self.batch, self.flag, self.start, self.end, self.updated]

    def lowered(self) -> set[str]:
        return {n.lower() for n in self.names()}

    @classmethod
    def from_mapping(cls, mapping: dict[str, str]) -> "AuditColumns":
        """Build from {default name: new name}, e.g. {'md5value': 'row_hash'}."""
        default = cls()
        by_default = dict(zip(default.names(), ["fingerprint", "batch", "flag", "start", "end", "updated"]))
        return cls(**{by_default[k]: v for k, v in mapping.items()})


@dataclass(frozen=True)
class LoadContext:
    """Parameters of one load run.

    ``as_of`` is the single load time of the run (every version opened or closed by the run
    carries it); ``batch_id`` is stored on every version the run opens. ``century_start`` is the
    first year of the hundred-year window that two-digit years fall into; by default it is
    80 years before ``as_of``.
    """

    as_of: datetime
    batch_id: str
    audit: AuditColumns = field(default_factory=AuditColumns)
    open_end: datetime = OPEN_END
    century_start: int | None = None

    def __post_init__(self):
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=UTC))

    @property
    def window_start(self) -> int:
        return self.century_start if self.century_start is not None else self.as_of.year - 80

    def as_of_lit(self) -> Column:
        return timestamp_lit(self.as_of)

    def open_end_lit(self) -> Column:
        return timestamp_lit(self.open_end)

    def with_(self, **changes) -> "LoadContext":
        return replace(self, **changes)
