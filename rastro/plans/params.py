"""Request parameters shared by the plans.

Every date the jobs depend on ("today", the run instant, the report year or
month, typed search terms) is a parameter, never the wall clock inside a
query, so a run is reproducible. ``RunParams()`` holds the values of the
example run that ships with the tables (as of 2026-10-20, business zone
UTC-4); ``RunParams.now()`` gives the values for a live run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

UTC = dt.timezone.utc
BUSINESS_ZONE = dt.timezone(dt.timedelta(hours=-4))


@dataclass(frozen=True)
class RunParams:
    today: dt.date = dt.date(2026, 10, 20)
    run_time: dt.datetime = dt.datetime(2026, 10, 20, 16, 30, tzinfo=UTC)
    refresh_stamp: dt.datetime = dt.datetime(2026, 10, 20, 12, 30, tzinfo=BUSINESS_ZONE)
    year: int = 2026
    month: str = "2026-09"
    search_term: str = "4417"
    exact_term: str = "4500001234"
    doc_number: str = "3200010"
    invoice_number: str = "1580558"
    po_digits: str = "45-0001"
    collections_text: str = "22"
    collections_from: dt.date = dt.date(2026, 9, 1)
    collections_to: dt.date = dt.date(2026, 9, 30)
    dunning_days: int = 5
    dunning_business_days: bool = False
    page_size: int = 50
    export_chunk: int = 1000
    #: Folder that the scheduled run publishes to; requests then read its unified base and do not build their own.
    published_dir: str | None = None
    #: Filters of the order indicators; a period of its own replaces the request's year, month or weeks.
    seller: str | None = None
    uf: str | None = None
    carrier: str | None = None
    orders_from: dt.date | None = None
    orders_to: dt.date | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.orders_from and self.orders_to and self.orders_from > self.orders_to:
            raise ValueError(f"the period ends before it begins: {self.orders_from} to {self.orders_to}")

    def with_period(self, first: str, last: str) -> "RunParams":
        """These values with a period as typed (yyyy-mm-dd, both days included); a malformed or reversed one is an error."""
        return replace(self, orders_from=dt.date.fromisoformat(first), orders_to=dt.date.fromisoformat(last))

    @staticmethod
    def now() -> "RunParams":
        instant = dt.datetime.now(UTC).replace(microsecond=0)
        today = instant.astimezone(BUSINESS_ZONE).date()
        prev = (today.replace(day=1) - dt.timedelta(days=1))
        return RunParams(today=today, run_time=instant, refresh_stamp=instant.astimezone(BUSINESS_ZONE),
                         year=today.year, month=prev.strftime("%Y-%m"))
