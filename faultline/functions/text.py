"""Text cleaning and number parsing: every raw business column arrives as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "no value" in the fault feeds, besides NULL (exact, no trimming).
MISSING_TEXTS = ["", "NA"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c) -> Column:
    """True when the text is NULL, '' or 'NA' (exact match)."""
    c = _col(c)
    return c.isNull() | c.isin(MISSING_TEXTS)


def blank_to_null(c) -> Column:
    """NULL for NULL or '' text, the text unchanged otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def parse_decimal(c) -> Column:
    """Decimal text with an optional decimal comma, as double; NULL when it does not parse."""
    return F.regexp_replace(_col(c), ",", ".").try_cast("double")


def parse_amount(c) -> Column:
    """Money or hours text: decimal comma read as a point, only the text before the first white space."""
    first = F.regexp_extract(F.regexp_replace(_col(c), ",", "."), r"^[^\s]*", 0)
    return F.when(_col(c).isNotNull(), first.try_cast("double"))
