"""Vehicle id rules: normal form, validity and repair of a trailing ' 1' suffix."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.constants import VIN_LENGTH, VIN_PATTERN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vin_norm(c) -> Column:
    """upper(trim(vin))."""
    return F.upper(F.trim(_col(c)))


def vin_valid(c) -> Column:
    """True when the normal form is 17 characters of A-H, J-N, P, R-Z, 0-9; NULL for NULL."""
    return vin_norm(c).rlike(VIN_PATTERN)


def vin_key(c) -> Column:
    """The normal form when it is valid, else NULL: the key that reconciles ids across tables."""
    n = vin_norm(c)
    return F.when(n.rlike(VIN_PATTERN), n)


def vin_repaired(c) -> Column:
    """For ids of at least 17 characters, drop one trailing white space plus digit; keep 17-character results."""
    c = _col(c)
    stripped = F.regexp_replace(c, r"\s[0-9]$", "")
    return F.when((F.length(c) >= VIN_LENGTH) & (F.length(stripped) == VIN_LENGTH), stripped)
