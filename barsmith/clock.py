"""The job clock: "today", "yesterday" and "now" are arguments, always UTC."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def as_utc(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


@dataclass(frozen=True)
class Clock:
    """A UTC clock. History owns the days before ``today``; live data owns today."""

    today: dt.date
    now: dt.datetime

    @classmethod
    def at(cls, now: dt.datetime | str) -> Clock:
        moment = as_utc(now)
        return cls(today=moment.date(), now=moment)

    @classmethod
    def current(cls) -> Clock:
        return cls.at(dt.datetime.now(dt.timezone.utc))

    @property
    def yesterday(self) -> dt.date:
        return self.today - dt.timedelta(days=1)


# The capture time of the sample tables the jobs are tested on; jobs default to
# it so that their results do not depend on the wall clock. Pass your own.
SNAPSHOT_CLOCK = Clock.at("2025-05-30T23:52:00+00:00")
