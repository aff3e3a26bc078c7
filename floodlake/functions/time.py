"""Time parsing and calendar arithmetic, all as built-in column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from floodlake.params import TIME_FORMATS

DAY_MICROS = 86_400_000_000
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shape_guess(c: Column) -> Column:
    """The one default layout a text can match, judged from its length and
    separators (each layout needs a shape no earlier layout accepts)."""
    n, ch = F.length(c), (lambda pos: F.substring(c, pos, 1))
    fmt = TIME_FORMATS
    return F.when((n == 19) & (ch(11) == " "), F.try_to_timestamp(c, F.lit(fmt[0]))) \
        .when((n >= 21) & (n <= 26) & (ch(11) == " ") & (ch(20) == "."), F.try_to_timestamp(c, F.lit(fmt[1]))) \
        .when((n == 19) & (ch(11) == "T"), F.try_to_timestamp(c, F.lit(fmt[2]))) \
        .when((n == 10) & (ch(5) == "-"), F.try_to_timestamp(c, F.lit(fmt[3]))) \
        .when((n == 16) & (ch(5) == "/"), F.try_to_timestamp(c, F.lit(fmt[4]))) \
        .when((n >= 8) & (n <= 10) & (ch(5) != "-"), F.try_to_timestamp(c, F.lit(fmt[5])))


def parse_timestamp(c: Column | str, formats: Sequence[str] = TIME_FORMATS) -> Column:
    """Lenient parse: the first format that matches the whole text wins.

    Text matching no format, impossible dates, empty text and null give null;
    each row is parsed on its own, so mixed layouts in one column are fine.
    For the default layouts, the text's shape picks the one layout it can match
    so a typical row is parsed once; texts that fail it still go through the
    whole list, so the result is the same as trying every layout in order.
    """
    c = _col(c)
    every = F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])
    if tuple(formats) != TIME_FORMATS:
        return every
    return F.coalesce(_shape_guess(c), every)


def parse_date(c: Column | str, formats: Sequence[str] = TIME_FORMATS) -> Column:
    return F.to_date(parse_timestamp(c, formats))


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp; null outside years 0001 to 9999."""
    c = _col(c)
    return F.when(c.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(c))


def week_start(c: Column | str) -> Column:
    """The Monday on or before a date or timestamp (UTC)."""
    return F.trunc(F.to_date(_col(c)), "week")


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored, from the exact microsecond gap."""
    gap = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return ((gap - F.pmod(gap, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("bigint")


def year_between(c: Column | str, first_year: int, last_year: int) -> Column:
    """Inclusive year range as a timestamp range, so it can be pushed down."""
    c = _col(c)
    return (c >= F.lit(f"{first_year}-01-01").cast("timestamp")) & (
        c < F.lit(f"{last_year + 1}-01-01").cast("timestamp"))


def sql_parse_timestamp(column: str) -> str:
    """The same lenient parse in DuckDB SQL, for reference queries in tests."""
    layouts = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d", "%Y/%m/%d %H:%M",
               "%m/%d/%Y"]
    return "coalesce(" + ", ".join(f"try_strptime({column}, '{fmt}')" for fmt in layouts) + ")"
