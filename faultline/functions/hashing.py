"""Portable hashes for reproducible splits and numeric option codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_order(*parts, seed: str | None = None) -> Column:
    """Lower-case hex md5 of the parts joined by ':' (with the seed last): a stable sort key."""
    cols = [_col(p).cast("string") for p in parts]
    if seed is not None:
        cols.append(F.lit(seed))
    return F.md5(F.concat_ws(":", *cols))


def md5_fold(c, folds: int = 10) -> Column:
    """Fold number from the first 8 hex digits of md5(text), read unsigned, modulo `folds`."""
    head = F.substring(F.md5(_col(c)), 1, 8)
    return F.pmod(F.conv(head, 16, 10).cast("bigint"), F.lit(folds)).cast("int")


def crc_unit(c) -> Column:
    """CRC-32 of the UTF-8 text, as an unsigned number scaled into [0, 1)."""
    return F.crc32(_col(c).cast("binary")).cast("double") / F.lit(4294967296.0)
