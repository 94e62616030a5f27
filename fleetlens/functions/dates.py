"""Date parsing for the fleet feeds.

Every feed writes dates its own way: day-first with or without a time,
ISO, and month-first in the trip workbook and some score sheets. A date is
read only when the whole text matches one of the feed's layouts, and it is
built from its parts with ``try_make_timestamp_ntz``, so impossible dates
such as 31/02/2025 become NULL and the result never depends on the session
time zone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import strip


@dataclass(frozen=True)
class Layout:
    """A whole-text regular expression and the group number of each part (0 = absent)."""

    pattern: str
    year: int
    month: int
    day: int = 0
    hour: int = 0
    minute: int = 0
    second: int = 0


_TIME_HM = r"(?: ([0-9]{1,2}):([0-9]{2}))"
_TIME_HMS_OPT_S = r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)"

# d/m/yyyy, optionally followed by H:mm or H:mm:ss.
DAY_FIRST = Layout(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME_HMS_OPT_S + "?$", 3, 2, 1, 4, 5, 6)
# d/m/yyyy, optionally followed by H:mm.
DAY_FIRST_HM = Layout(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME_HM + "?$", 3, 2, 1, 4, 5)
# dd/mm/yyyy followed by H:mm or H:mm:ss.
DAY_FIRST_TIMED = Layout(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})" + _TIME_HMS_OPT_S + "$", 3, 2, 1, 4, 5, 6)
# yyyy-mm-dd, optionally followed by HH:mm:ss.
ISO = Layout(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-9]{2}))?$", 1, 2, 3, 4, 5, 6)
# yyyy-mm-dd only.
ISO_DATE = Layout(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3)
# mm/dd/yyyy, month first.
MONTH_FIRST = Layout(r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3, 1, 2)
# m/d/yyyy, month first, for score sheets that fail the day-first reading.
MONTH_FIRST_LOOSE = Layout(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 1, 2)
# d/m/yyyy without a time.
DAY_FIRST_DATE = Layout(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 3, 2, 1)
# yyyy-mm, a month.
YEAR_MONTH = Layout(r"^([0-9]{4})-([0-9]{2})$", 1, 2)

# Layouts accepted by each feed, tried in order.
TELEMETRY_LAYOUTS = (DAY_FIRST, ISO)
SPEED_LAYOUTS = (DAY_FIRST_TIMED, ISO)
TRIP_LAYOUTS = (ISO, MONTH_FIRST)
REPAIR_LAYOUTS = (DAY_FIRST_HM, ISO_DATE)
FUEL_LAYOUTS = (DAY_FIRST,)
SCORE_MONTH_LAYOUTS = (YEAR_MONTH, ISO_DATE, DAY_FIRST_DATE, MONTH_FIRST_LOOSE)


def date_text(c: Column) -> Column:
    """The trimmed date text."""
    return strip(c)


def date_numbers(text: Column) -> Column:
    """The runs of digits of the date text, in order; every layout's parts are such runs."""
    return F.regexp_extract_all(text, F.lit("([0-9]+)"), 1)


def _part(numbers: Column, group: int, default: int) -> Column:
    if group == 0:
        return F.lit(default)
    return F.coalesce(F.try_element_at(numbers, F.lit(group)).try_cast("int"), F.lit(default))


def from_parts(text: Column, numbers: Column, layouts: tuple[Layout, ...]) -> Column:
    """First layout matching the whole text, built from its digit runs; NULL if none or invalid."""
    options = []
    for lay in layouts:
        ts = F.try_make_timestamp_ntz(
            _part(numbers, lay.year, 0),
            _part(numbers, lay.month, 0),
            _part(numbers, lay.day, 1),
            _part(numbers, lay.hour, 0),
            _part(numbers, lay.minute, 0),
            _part(numbers, lay.second, 0),
        )
        options.append(F.when(text.rlike(lay.pattern), ts))
    return F.coalesce(*options)


def parse_timestamp(c: Column, layouts: tuple[Layout, ...]) -> Column:
    """First layout that reads the trimmed text as a valid timestamp, else NULL."""
    text = date_text(c)
    return from_parts(text, date_numbers(text), layouts)


def with_timestamp(df: DataFrame, source: str, out: str, layouts: tuple[Layout, ...]) -> DataFrame:
    """Add column ``out`` parsed from ``source``, trimming and splitting the text only once per row.

    The helper columns sit in their own projections, which Spark keeps
    separate rather than repeating the text functions inside every layout test.
    """
    staged = df.withColumn("_date_text", date_text(F.col(source)))
    staged = staged.withColumn("_date_numbers", date_numbers(F.col("_date_text")))
    parsed = staged.withColumn(out, from_parts(F.col("_date_text"), F.col("_date_numbers"), layouts))
    return parsed.drop("_date_text", "_date_numbers")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return F.timestamp_diff("DAY", start, end)
