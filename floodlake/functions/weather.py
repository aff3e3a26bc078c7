"""Meteorological unit conversions and derived quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KELVIN_OFFSET = 273.15
METRES_TO_MM = 1000.0
# Magnus-type saturation vapour pressure coefficients (hPa, degrees Celsius).
MAGNUS_A = 6.1078
MAGNUS_B = 7.5
MAGNUS_C = 237.3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def kelvin_to_celsius(c: Column | str) -> Column:
    return nan_to_null(c) - F.lit(KELVIN_OFFSET)


def metres_to_mm(c: Column | str) -> Column:
    return nan_to_null(c) * F.lit(METRES_TO_MM)


def saturation_vapour_pressure(celsius: Column) -> Column:
    return F.lit(MAGNUS_A) * F.pow(F.lit(10.0), F.lit(MAGNUS_B) * celsius / (F.lit(MAGNUS_C) + celsius))


def relative_humidity(temp_c: Column | str, dew_c: Column | str) -> Column:
    """100·e(dew)/e(temp) clipped to [0, 100]; null when either input is null.

    ``least`` and ``greatest`` skip nulls, so the null guard comes first.
    """
    t, d = nan_to_null(temp_c), nan_to_null(dew_c)
    rh = F.lit(100.0) * saturation_vapour_pressure(d) / saturation_vapour_pressure(t)
    return F.when(t.isNotNull() & d.isNotNull(), F.least(F.lit(100.0), F.greatest(F.lit(0.0), rh)))
