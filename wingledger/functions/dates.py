"""Strict date parsing, plus age and staleness calculations."""

import re
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
_FIXED_WIDTH = re.compile(r"(?:(?:yyyy|MM|dd)[-/.]?){3}")


@dataclass(frozen=True)
class DateFormat:
    """A Spark datetime ``pattern`` and a regex (``shape``) that the entire string must match.

    The regex is needed because a pattern alone also accepts signs and longer years. Strings shorter than
    ``width`` are left-padded with zeros before parsing.
    """

    pattern: str
    shape: str
    width: int = 0

    def read(self, text: Column | str) -> Column:
        """Parse ``text`` as a date. Return null unless it matches this format and is a valid calendar date."""
        padded = F.lpad(text, self.width, "0") if self.width else text
        return F.when(F.rlike(text, F.lit(rf"\A{self.shape}\z")), self._day(padded))

    def _day(self, text: Column | str) -> Column:
        if not _FIXED_WIDTH.fullmatch(self.pattern):
            return F.try_to_date(text, self.pattern)
        # Reordering the digits to ISO format and casting is three times as fast as Spark's pattern parser.
        parts = (
            F.substring(text, self.pattern.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return F.concat_ws("-", *parts).try_cast("date")


# Date formats used by the feeds.
ISO = DateFormat("yyyy-MM-dd", _YEAR + "-[0-9]{2}-[0-9]{2}")
YEAR_FIRST = DateFormat("yyyyMMdd", _YEAR + "[0-9]{4}")
DAY_FIRST = DateFormat("ddMMyyyy", "[0-9]{4}" + _YEAR)
MONTH_FIRST = DateFormat("MMddyyyy", "[0-9]{3,4}" + _YEAR, width=8)
MONTH_FIRST_SLASHED = DateFormat("M/d/yyyy", "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR)


def age_in_years(as_of_date: date, dob: Column | str) -> Column:
    """Return the age in completed years on ``as_of_date``, negative before birth.

    A 29 February birthday falls on the 28th in non-leap years.
    """
    years = F.lit(as_of_date.year) - F.year(dob)
    is_before_birthday = F.add_months(dob, years * 12) > F.lit(as_of_date)
    return (years - is_before_birthday.cast("int")).cast("long")


def days_before(as_of_date: date, start_date: Column | str) -> Column:
    """Return the number of days from ``start_date`` to ``as_of_date``, negative if ``start_date`` is later."""
    return F.datediff(F.lit(as_of_date), start_date).cast("long")


def run_timestamp(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a ``timestamp_ntz`` literal in UTC.

    Unlike ``current_timestamp``, a literal gives every write and every retried task the same value.
    """
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), run_timestamp(datetime(1970, 1, 1))
    )
