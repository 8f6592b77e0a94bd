"""Column functions: time handling, unit conversion and compass labels."""

from seastate.functions.compass import COMPASS_POINTS, degrees_to_compass
from seastate.functions.time import (
    DEFAULT_LOCAL_ZONE, epoch_micros, format_pull_stamp, hour_floor, hours_between, instant_to_utc_ntz, lead_hours,
    minutes_between, month_start, parse_pull_stamp, utc_to_local,
)
from seastate.functions.units import (
    FEET_PER_METRE, celsius_to_fahrenheit, metres_to_feet, round1,
)

__all__ = [
    "COMPASS_POINTS", "DEFAULT_LOCAL_ZONE", "FEET_PER_METRE", "celsius_to_fahrenheit",
    "degrees_to_compass", "epoch_micros", "format_pull_stamp", "hours_between", "hour_floor", "instant_to_utc_ntz",
    "lead_hours", "metres_to_feet", "minutes_between", "month_start", "parse_pull_stamp",
    "round1", "utc_to_local",
]
