"""Date and time parsing of the raw feeds, and day arithmetic against the reference date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.constants import MINUTE_FEED, MINUTE_PATTERN, REFERENCE_DATE_TEXT, SECOND_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_fault_time(dtc, text, patterns: dict[str, str] | None = None) -> Column:
    """Parse an alert time with the pattern of its feed; NULL for junk and impossible dates.

    `patterns` maps a feed code to its pattern; feeds not listed use the seconds pattern.
    """
    patterns = patterns or {MINUTE_FEED: MINUTE_PATTERN}
    dtc, text = _col(dtc), _col(text)
    expr = None
    for code, pattern in sorted(patterns.items()):
        branch = F.try_to_timestamp(text, F.lit(pattern))
        expr = F.when(dtc == code, branch) if expr is None else expr.when(dtc == code, branch)
    default = F.try_to_timestamp(text, F.lit(SECOND_PATTERN))
    return default if expr is None else expr.otherwise(default)


def parse_claim_date(text) -> Column:
    """Claim registration date: 'M/d/yyyy' (zero padding accepted), else 'yyyy-MM-dd', else NULL."""
    text = _col(text)
    return F.coalesce(F.try_to_date(text, "M/d/yyyy"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_service_date(text) -> Column:
    """In-service date: 'yyyy-MM-dd', else 'M/d/yyyy', else NULL."""
    text = _col(text)
    return F.coalesce(F.try_to_date(text, "yyyy-MM-dd"), F.try_to_date(text, "M/d/yyyy"))


def reference_date() -> Column:
    return F.to_date(F.lit(REFERENCE_DATE_TEXT))


def days_before(date_col) -> Column:
    """Whole days from a date to the reference date (negative after it)."""
    return F.datediff(reference_date(), _col(date_col))


def reference_epoch() -> Column:
    """The reference date at midnight, in epoch seconds."""
    return F.unix_timestamp(F.to_timestamp(F.lit(REFERENCE_DATE_TEXT)))
