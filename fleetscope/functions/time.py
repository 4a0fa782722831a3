"""Epoch-millisecond and grid arithmetic as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.schemas import DAY_MS


def epoch_ms(col: Column | str) -> Column:
    """Milliseconds since the epoch; sub-millisecond digits are truncated."""
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def from_epoch_ms(col: Column | str) -> Column:
    return F.timestamp_millis(F.col(col) if isinstance(col, str) else col)


def grid_floor(ms: Column, resolution_ms: int) -> Column:
    """Start of the epoch-aligned grid cell holding ``ms`` (floor, also before 1970)."""
    return ms - F.pmod(ms, F.lit(resolution_ms))


def grid_index(ms: Column, resolution_ms: int) -> Column:
    """Index of the epoch-aligned grid cell holding ``ms``, by floor division."""
    return F.floor(ms / F.lit(resolution_ms)).cast("long")


def check_resolution(resolution_ms: int) -> int:
    """A grid resolution must be positive and shorter than one day."""
    if not 0 < resolution_ms < DAY_MS:
        raise ValueError(f"grid resolution must be above 0 and below one day, got {resolution_ms} ms")
    return resolution_ms


def next_grid_boundary(ms: Column, resolution_ms: int) -> Column:
    """The first epoch-aligned grid boundary strictly after ``ms``."""
    check_resolution(resolution_ms)
    return grid_floor(ms, resolution_ms) + F.lit(resolution_ms)
