"""Derived measures: temperature choice, warming, condition, pressure and its check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farcast.functions.dates import elapsed_months
from farcast.settings import DEFAULT_SETTINGS, ReportSettings

# Barometric formula constants: gravity (m/s²), molar mass of dry air (kg/mol), universal
# gas constant (J/(mol·K)), temperature lapse rate (K/m), sea-level standard temperature (K),
# sea-level standard pressure (Pa) and the Celsius-to-Kelvin offset.
GRAVITY = 9.80665
MOLAR_MASS = 0.0289644
GAS_CONSTANT = 8.31447
LAPSE_RATE = 0.0065
SEA_LEVEL_TEMPERATURE = 288.15
SEA_LEVEL_PRESSURE = 101325.0
KELVIN = 273.15
EXPONENT = (GRAVITY * MOLAR_MASS) / (GAS_CONSTANT * LAPSE_RATE)


def first_temperature(tavg: Column, tmax: Column, tmin: Column) -> Column:
    """Average, else maximum, else minimum; never a mean of the extremes."""
    return F.coalesce(tavg, tmax, tmin)


def temperature_source(tavg: Column, tmax: Column, tmin: Column) -> Column:
    return (
        F.when(tavg.isNotNull(), F.lit("TAVG"))
        .when(tmax.isNotNull(), F.lit("TMAX"))
        .when(tmin.isNotNull(), F.lit("TMIN"))
    )


def rescale(t: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Divide by ten, once, when strictly beyond the plausible limit. Not a clamp."""
    return F.when(F.abs(t) > F.lit(settings.rescale_limit), t / F.lit(10.0)).otherwise(t)


def flat_warming(t: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    return t * F.lit(settings.factor)


def final_temperature(
    raw: Column, date: Column | None = None, settings: ReportSettings = DEFAULT_SETTINGS
) -> Column:
    """The report temperature from a raw reading, under the configured scenario."""
    base = raw / F.lit(10.0) if settings.temperature_unit == "tenths" else raw
    if settings.warming == "progressive":
        if date is None:
            raise ValueError("progressive warming needs the report date")
        return progressive_temperature(raw, date, settings)
    warmed = flat_warming(base, settings)
    return warmed if settings.temperature_unit == "tenths" else rescale(warmed, settings)


def progressive_temperature(
    raw: Column, date: Column, settings: ReportSettings = DEFAULT_SETTINGS
) -> Column:
    """No factor: the rescued reading plus a rise proportional to the months elapsed."""
    base = raw / F.lit(10.0) if settings.temperature_unit == "tenths" else rescale(raw, settings)
    total = F.lit(float(_window_months(settings)))
    return base + F.lit(settings.total_rise) * elapsed_months(date, settings) / total


def _window_months(settings: ReportSettings) -> int:
    """Whole months from the window start to its end (36 for the default window)."""
    import calendar

    s, e = settings.window_start, settings.window_end
    m = (e.year - s.year) * 12 + e.month - s.month
    year, month = divmod(s.month - 1 + m, 12)
    day = min(s.day, calendar.monthrange(s.year + year, month + 1)[1])
    return m - 1 if (s.year + year, month + 1, day) > (e.year, e.month, e.day) else m


def condition(prcp: Column, snow: Column, snwd: Column, settings: ReportSettings = DEFAULT_SETTINGS) -> Column:
    """Snow when snowfall or snow depth is above 0, else Rain when rain is, else Sunny.

    Missing values count as not above 0, so a day without data is Sunny.
    """
    by_code = {"SNOW": snow, "SNWD": snwd}
    snowy = F.lit(False)
    for code in settings.snow_elements:
        snowy = snowy | F.coalesce(by_code[code] > 0, F.lit(False))
    return (
        F.when(snowy, F.lit("Snow"))
        .when(F.coalesce(prcp > 0, F.lit(False)), F.lit("Rain"))
        .otherwise(F.lit("Sunny"))
    )


def pressure_pa(elevation: Column, temperature: Column) -> Column:
    """Barometric pressure in pascals at an elevation (m) for a temperature (°C).

    Null when the elevation is unknown; NaN when the elevation is above the height where
    the formula's base turns negative.
    """
    base = F.lit(1.0) - F.lit(LAPSE_RATE) * elevation / F.lit(SEA_LEVEL_TEMPERATURE)
    return F.try_divide(
        F.lit(SEA_LEVEL_PRESSURE) * F.pow(base, F.lit(EXPONENT)) * F.lit(SEA_LEVEL_TEMPERATURE),
        F.lit(KELVIN) + temperature,
    )


def pressure_ok(p: Column) -> Column:
    """A pressure must be a positive number: not null, not NaN and above zero."""
    return F.coalesce(p.isNotNull() & ~F.isnan(p) & (p > 0), F.lit(False))
