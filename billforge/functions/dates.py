"""Billing dates and periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the billing files and reports.
FILE_DATE = "ddMMyyyy"
SLASH_DATE = "dd/MM/yyyy"
MANIFEST_DATE = "dd MMM yyyy"
FEED_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSS"

OPEN_END = "2099-12-31"


def parse_date(col: Column | str, fmt: str) -> Column:
    """Parse text with ``fmt``; text that does not parse gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return _try_date(c, fmt)


def _try_date(c: Column, fmt: str) -> Column:
    # try_to_timestamp tolerates unparsable text under ANSI mode; the strict
    # pattern match rejects partial matches such as trailing junk.
    return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))


def billing_period(start: Column) -> Column:
    """The billing period is the first day of the month after the invoice start."""
    return F.add_months(F.trunc(start, "month"), 1)


def period_ref(period_start: Column) -> Column:
    """``MMyy`` reference of a period, as voice bills carry it."""
    return F.date_format(period_start, "MMyy")


def period_code(period: Column) -> Column:
    """``yyMM`` code of a period."""
    return F.date_format(period, "yyMM")


def period_end(period_start: Column, months: Column | int) -> Column:
    """Last day of a month or quarter that starts at ``period_start``."""
    m = F.lit(months) if isinstance(months, int) else months
    return F.date_sub(F.add_months(period_start, m), 1)


def feed_timestamp(col: Column) -> Column:
    """Dates and times in the feed end with milliseconds: ``.000``."""
    return F.date_format(col, FEED_TIMESTAMP)


def english_month_first_day(month_name: Column, year: Column) -> Column:
    """First day of an English month name (any case) and a year."""
    text = F.concat_ws(" ", F.lit("01"), F.initcap(F.lower(F.trim(month_name))), F.trim(year))
    return F.to_date(F.try_to_timestamp(text, F.lit("dd MMMM yyyy")))
