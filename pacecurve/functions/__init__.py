"""Column expressions shared by the operators: dates, rounding, text, colours."""

from pacecurve.functions.colours import heat_colour, ramp_positions
from pacecurve.functions.dates import day_month_text, header_date
from pacecurve.functions.numbers import is_finite, not_in, round_half_even
from pacecurve.functions.text import replace_all, trim_spaces

__all__ = ["day_month_text", "header_date", "heat_colour", "ramp_positions",
           "is_finite", "not_in", "round_half_even", "replace_all", "trim_spaces"]
