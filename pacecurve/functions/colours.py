"""Heat colours: a score on [0, 1] mapped onto a biased multi-stop ramp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ramp of the report's heat cells, low score first: green, pink, blue.
HEAT_STOPS = ("#D5E9C1", "#FCD8DD", "#CCE1F4")
# Ramp of the Spanish page's heat cells, low score first: teal, off-white, orange.
HEAT_STOPS_ES = ("#3ADCC6", "#f8fcf8", "#ef8a62")
HEAT_BIAS = 1.3


def ramp_positions(n: int, bias: float) -> list[float]:
    """Stop positions (i / (n - 1)) ** bias; a bias above 1 pulls inner stops down."""
    return [(i / (n - 1)) ** bias for i in range(n)]


def _rgb(hex_colour: str) -> tuple[int, int, int]:
    h = hex_colour.lstrip("#")
    return int(h[0:2], 16), int(h[2:4], 16), int(h[4:6], 16)


def heat_colour(score: Column, stops: Sequence[str] = HEAT_STOPS, bias: float = HEAT_BIAS,
                reverse: bool = False) -> Column:
    """'#RRGGBB' for ``score``: channels interpolated linearly between the two
    surrounding stops and truncated to integers.  NULL score gives NULL."""
    colours = [_rgb(c) for c in (list(reversed(stops)) if reverse else list(stops))]
    pos = ramp_positions(len(colours), bias)
    channels = [_segment_channel(score, pos, [c[ch] for c in colours]) for ch in range(3)]
    text = F.format_string("#%02X%02X%02X", *channels)
    return F.when(score.isNotNull(), text)


def _segment_channel(score: Column, pos: list[float], values: list[int]) -> Column:
    """One colour channel: the segment whose upper stop is the first >= score."""
    expr = None
    for i in range(len(values) - 1, 0, -1):
        lo, hi = pos[i - 1], pos[i]
        a, b = values[i - 1], values[i]
        seg = F.floor(F.lit(float(a)) + (score - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(b - a))).cast("int")
        expr = seg if expr is None else F.when(score <= F.lit(hi), seg).otherwise(expr)
    return expr
