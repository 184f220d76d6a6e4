"""Scalar column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage code generation
and behave the same in batch and streaming plans. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and digits, surrounding white space allowed: the accepted integer text.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number with optional sign, fraction and exponent; white space allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, carriage returns)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def strip_trailing_cr(c: Column | str) -> Column:
    """Drop one carriage return at the very end of a line, as left by CRLF files."""
    c = _col(c)
    return F.when(c.endswith("\r"), F.substring(c, 1, F.length(c) - 1)).otherwise(c)


def clean_int(c: Column | str, default: int | None = None) -> Column:
    """Integer value of a text field, else ``default``.

    Accepted: an optional sign and digits within int range, white space around it ignored
    (`` 12``, ``+12``, ``012``). Rejected: ``12.0``, ``1e1``, ``M``, the empty string and
    values beyond int range.
    """
    c = _col(c)
    # The cast itself ignores surrounding white space; the pattern admits only sign and digits.
    value = F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def clean_wind(c: Column | str, default: int | None = None) -> Column:
    """Wind speed of a raw field: :func:`clean_int` under the name used by the jobs."""
    return clean_int(c, default)


def decimal_or_null(c: Column | str) -> Column:
    """A finite decimal number as a double, white space ignored; null for anything else.

    ``34.1`` and ``34.10`` give the same double; ``M``, ``N/A``, ``NaN``, the empty string and
    numbers too large for a double (``1e999``) give null.
    """
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def instant_from_text(date: Column | str, time: Column | str) -> Column:
    """The UTC instant of an 8-digit ``yyyyMMdd`` date and a 6-digit ``HHmmss`` time.

    Null when either text has the wrong shape or they name no real instant (``20170230``,
    hour ``24``, second ``60``). The explicit ``+0000`` offset makes the result independent of
    the session time zone.
    """
    date, time = _col(date), _col(time)
    well_formed = date.rlike(r"^[0-9]{8}$") & time.rlike(r"^[0-9]{6}$")
    parsed = F.try_to_timestamp(F.concat(date, time, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ"))
    return F.when(well_formed, parsed)


def stamp_date_time(ts: Column | str) -> tuple[Column, Column]:
    """The UTC ``yyyyMMdd`` date and ``HHmmss`` time of an instant, fractions dropped."""
    # From epoch seconds: a wall-clock time can be missing in the session's zone.
    seconds = F.floor(F.unix_micros(_col(ts)) / 1_000_000)
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    second = F.pmod(seconds, F.lit(86400))
    parts = [F.floor(second / 3600), F.floor(second / 60) % 60, second % 60]
    return (F.regexp_replace(day.cast("string"), "-", ""),
            F.concat(*[F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts]))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def epoch_window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` that holds ``ts`` (UTC hours etc.)."""
    micros = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / micros) * micros)


# The stoke polynomial: a = (-0.25 * mean)^2 + 15 * mean - 125, i.e. 0.0625 mean^2 + 15 mean - 125.
STOKE_SQUARE = 0.0625
STOKE_LINEAR = 15.0
STOKE_OFFSET = -125.0


def stoke_score(mean: Column | str, sd: Column | str) -> Column:
    """How strong and steady the wind is: ``a / (1 + sd)`` when ``a > 0``, else 0.

    ``a = 0.0625 * mean^2 + 15 * mean - 125``. Null when the mean or the standard deviation is
    null (fewer than two readings), so a missing score is never mistaken for calm.
    """
    mean, sd = _col(mean), _col(sd)
    a = F.lit(STOKE_SQUARE) * mean * mean + F.lit(STOKE_LINEAR) * mean + F.lit(STOKE_OFFSET)
    return (F.when(mean.isNull() | sd.isNull(), F.lit(None).cast("double"))
            .when(a > 0, a / (F.lit(1.0) + sd))
            .otherwise(F.lit(0.0)))
