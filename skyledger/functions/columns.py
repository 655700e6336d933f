"""Column-level building blocks used by the operators.

Every function returns a Spark ``Column`` built from built-in expressions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schemas import (
    DAYTIME_FIRST_HOUR,
    DAYTIME_LAST_HOUR,
    PRECIPITATION_EDGES,
    PRECIPITATION_LABELS,
    WIND_EDGES,
    WIND_LABELS,
)

# Minute-precision ISO local time as the API sends it, e.g. 2026-06-01T06:00.
API_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double with NaN turned into NULL, so aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def null_or_nan(c: str | Column, numeric: bool = True) -> Column:
    """True when a cell counts as missing: NULL, or NaN for a double."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def bucketize(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: bool = False,
) -> Column:
    """Label a value by half-open classes (edges[i], edges[i+1]].

    Values at or below the first edge, above the last one, NaN and NULLs get
    NULL. With ``include_lowest`` the first class also takes the first edge
    itself (so wind of exactly 0 is 'Calm'). ``ml.feature.Bucketizer``
    closes the other side, so a ``when`` chain is used instead.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = _col(c)
    expr = None
    for i, (lo, hi, label) in enumerate(zip(edges[:-1], edges[1:], labels)):
        cond = (c >= F.lit(lo)) if (include_lowest and i == 0) else (c > F.lit(lo))
        if hi != float("inf"):
            cond = cond & (c <= F.lit(hi))
        else:
            cond = cond & ~F.isnan(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def wind_category(c: str | Column, include_lowest: bool = False) -> Column:
    return bucketize(c, WIND_EDGES, WIND_LABELS, include_lowest)


def precipitation_category(c: str | Column, include_lowest: bool = False) -> Column:
    return bucketize(c, PRECIPITATION_EDGES, PRECIPITATION_LABELS, include_lowest)


def fahrenheit(celsius: str | Column) -> Column:
    """Celsius to Fahrenheit as (c * 9 / 5) + 32, in that order of operations."""
    return (_col(celsius) * 9 / 5) + 32


def day_name(ts: str | Column) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_col(ts), "EEEE")


def is_daytime(hour: str | Column) -> Column:
    return _col(hour).between(DAYTIME_FIRST_HOUR, DAYTIME_LAST_HOUR)


def valid_api_time(text: str | Column) -> Column:
    """True when the text is a real minute-precision local time."""
    text = _col(text)
    return text.rlike(API_TIME_PATTERN) & _try_ntz(text).isNotNull()


def _try_ntz(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def parse_api_time(text: str | Column) -> Column:
    """API time text to a naive timestamp; anything malformed gives NULL."""
    text = _col(text)
    return F.when(text.rlike(API_TIME_PATTERN), _try_ntz(text))


def round_half_away(c: str | Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` decimals, as a double.

    The value first passes through DECIMAL(38, 9), so summation-order noise
    in the last bits of a mean (…4999999 vs …5) cannot flip the rounding.
    """
    return F.round(_col(c).cast("decimal(38,9)"), places).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of a double column that does not depend on summation order.

    Values are summed as exact decimals (10 fractional digits) and only the
    mean is turned back into a double, so equal true means compare equal
    however the rows were partitioned. Ranks and thresholds use it.
    """
    return F.avg(_col(c).cast("decimal(38,10)")).cast("double")


def utc_date(instant: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(instant)) / F.lit(86_400_000_000))
    return F.date_from_unix_date(days.cast("int"))


def date_window(anchor: str | Column, lag: str | Column, days: int = 7) -> tuple[Column, Column]:
    """Inclusive (start, end) of a trailing window ending ``lag`` days before anchor.

    lag 0 gives anchor-6 .. anchor; lag 1 gives anchor-7 .. anchor-1.
    """
    anchor, lag = _col(anchor), _col(lag)
    end = F.date_sub(anchor, lag)
    start = F.date_sub(end, F.lit(days - 1))
    return start, end
