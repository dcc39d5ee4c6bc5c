"""Settings shared by every report job.

The defaults reproduce the published report: a flat warming factor of 1.2, readings treated
as degrees Celsius with a divide-by-ten rescue for implausible values, -999 as the missing
marker, and a seed of 42 for the reproducible draws.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The six element codes a report uses, in report order: three temperatures, then
# precipitation, snowfall and snow depth.
REPORT_ELEMENTS = ("TAVG", "TMAX", "TMIN", "PRCP", "SNOW", "SNWD")
TEMPERATURE_ELEMENTS = ("TAVG", "TMAX", "TMIN")

# Header line of the place list, compared exactly.
PLACE_HEADER = "name,place,longitude,latitude,elevation"


@dataclass(frozen=True)
class ReportSettings:
    """Parameters of a report run.

    warming: "flat" multiplies every temperature by ``factor``; "progressive" adds up to
        ``total_rise`` degrees in proportion to the months elapsed inside the window.
    temperature_unit: "heuristic" keeps values as read and divides a warmed value by ten
        when it lies beyond ``rescale_limit``; "tenths" divides every observed value by ten
        first and skips the rescue.
    on_invalid_pressure: "quarantine" leaves rows whose pressure is not a positive number
        out of the daily report; "fail" ends its run before anything is published.
    """

    seed: int = 42
    baseline_year: int = 2015
    window_start: dt.date = dt.date(3018, 9, 23)
    window_end: dt.date = dt.date(3021, 9, 29)
    warming: str = "flat"
    factor: float = 1.2
    total_rise: float = 5.0
    rescale_limit: float = 50.0
    temperature_unit: str = "heuristic"
    missing_values: tuple[float, ...] = (-999.0,)
    snow_elements: tuple[str, ...] = ("SNOW", "SNWD")
    impute_low: int = 15
    impute_span: int = 20
    humidity_low: int = 20
    humidity_span: int = 70
    minutes_span: int = 720
    era_prefix: str = "T.A."
    elevation_label: str = "mts"
    temperature_label: str = "Celsius"
    pressure_label: str = "hPa"
    humidity_label: str = "Percent"
    on_invalid_pressure: str = "quarantine"
    elements: tuple[str, ...] = field(default=REPORT_ELEMENTS)

    @property
    def window_days(self) -> int:
        """Days from the window start up to, but excluding, its end."""
        return (self.window_end - self.window_start).days


DEFAULT_SETTINGS = ReportSettings()
DEFAULT_REPORT_DATE = dt.date(3020, 9, 20)
DEFAULT_DAY_KEY = "20150920"
