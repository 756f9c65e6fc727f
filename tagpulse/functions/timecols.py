"""Time expressions.  Ticks and panes are reported as whole epoch seconds.

A pane of length ``slide`` ending at ``T`` holds arrivals in ``[T - slide, T)``
with ``T`` a multiple of ``slide`` since the epoch.  Arithmetic is done on
epoch microseconds with ``pmod`` so it is exact, independent of the session
time zone, and correct before 1970 too.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_seconds(name: str, value: int) -> int:
    if not isinstance(value, int) or isinstance(value, bool) or value <= 0:
        raise ValueError(f"{name} must be a positive whole number of seconds, got {value!r}")
    return value


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    us = F.unix_micros(_col(ts))
    return ((us - F.pmod(us, F.lit(MICROS))) / F.lit(MICROS)).cast("long")


def pane_end_seconds(ts, slide_s: int) -> Column:
    """End of the ``slide_s`` pane holding ``ts``, in epoch seconds."""
    _check_seconds("slide", slide_s)
    step = slide_s * MICROS
    us = F.unix_micros(_col(ts))
    start_us = us - F.pmod(us, F.lit(step))
    return (start_us / F.lit(MICROS)).cast("long") + F.lit(slide_s)


def validate_horizons(horizons: Iterable[int], slide_s: int) -> list[int]:
    """Horizons must be positive multiples of the slide, as a sliding window requires."""
    _check_seconds("slide", slide_s)
    out = []
    for h in horizons:
        _check_seconds("horizon", h)
        if h % slide_s:
            raise ValueError(f"horizon {h}s is not a multiple of the {slide_s}s slide")
        out.append(h)
    if not out:
        raise ValueError("at least one horizon is needed")
    if len(set(out)) != len(out):
        raise ValueError(f"horizons repeat: {out}")
    return out
