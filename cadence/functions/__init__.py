"""Column expressions shared by the operators."""

from cadence.functions.numeric import exact_rate, large_rate, mean_half_up, ratio_half_up
from cadence.functions.text import first_present, first_present_number, is_json_object, utf8_bytes, utf8_text
from cadence.functions.timeparse import is_strict_iso_instant, parse_iso_instant, utc_wall_time

__all__ = [
    "exact_rate",
    "first_present",
    "first_present_number",
    "is_json_object",
    "is_strict_iso_instant",
    "large_rate",
    "mean_half_up",
    "parse_iso_instant",
    "ratio_half_up",
    "utc_wall_time",
    "utf8_bytes",
    "utf8_text",
]
