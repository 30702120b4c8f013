"""Service clocks: ``H:MM:SS`` text whose hours may pass 23 (service after midnight).

Clocks are split by hand, never parsed as timestamps, so hour 25 stays valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed clock: one or two hour digits, then minutes and seconds below 60.
CLOCK_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]$"


def _parts(clock: Column) -> tuple[Column, Column, Column]:
    return tuple(F.split_part(clock, F.lit(":"), F.lit(i)).cast("int") for i in (1, 2, 3))


def clock_number(clock: Column) -> Column:
    """``H:M:S`` as the number ``H*10000 + M*100 + S``; null stays null.

    This is the warehouse's historical duration unit: differences of these
    numbers are not seconds (08:58:30 to 09:01:00 gives 4270).
    """
    h, m, s = _parts(clock)
    return h * 10000 + m * 100 + s


def clock_seconds(clock: Column) -> Column:
    """``H:M:S`` as seconds after the service day's midnight; null stays null."""
    h, m, s = _parts(clock)
    return h * 3600 + m * 60 + s


def is_well_formed(clock: Column) -> Column:
    """True when a non-null clock matches :data:`CLOCK_PATTERN`."""
    return clock.rlike(CLOCK_PATTERN)
