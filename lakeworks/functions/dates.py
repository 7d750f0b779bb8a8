"""Date and time expressions.

SAS files store dates as days since 1960-01-01; text dates arrive as ``yyyyMMdd`` or ``MMddyyyy``
(sometimes without the month's leading zero). Everything here is a native expression, so it stays
inside whole-stage code generation and never throws on bad input: junk gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = "1960-01-01"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sas_date(c: str | Column, fallback: str | None = None) -> Column:
    """Days since 1960-01-01 → date. Null, NaN or out-of-range values give null (or ``fallback``)."""
    days = _col(c).try_cast("int")
    out = F.date_add(F.lit(SAS_EPOCH).cast("date"), days)
    if fallback is not None:
        out = F.coalesce(out, F.lit(fallback).cast("date"))
    return out


def parse_date(c: str | Column, fmt: str, digits: int | None = None, pad_from: int | None = None) -> Column:
    """Parse date text with a pattern; anything else (blank, ``D/S``, impossible days) gives null.

    ``digits`` requires exactly that many digits before parsing; ``pad_from`` left-pads texts of that
    many digits with zeros up to ``digits`` (a month written without its leading zero).
    """
    text = _col(c)
    if digits is not None:
        if pad_from is not None:
            text = F.when(F.length(text) == pad_from, F.lpad(text, digits, "0")).otherwise(text)
        text = F.when(text.rlike(f"^[0-9]{{{digits}}}$"), text)
    return F.try_to_date(text, fmt)


def epoch_seconds(c: str | Column) -> Column:
    """Zone-free timestamp, read as UTC → epoch seconds as a double, keeping the fraction."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, _col(c).cast("timestamp_ntz")) / F.lit(1_000_000.0)
