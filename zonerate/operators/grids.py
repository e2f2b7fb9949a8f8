"""Regular grid cells for heat maps: squares and pointy-top hexagons.

Cells are pure column arithmetic on each point, so gridding needs no join;
the aggregation after it is the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def square_cell(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    """(floor(x / size), floor(y / size)), each quotient taken once in doubles."""
    s = F.lit(float(size))
    return F.floor(x / s).cast("bigint"), F.floor(y / s).cast("bigint")


def hex_cell(x: Column, y: Column, size: float) -> tuple[Column, Column]:
    """Axial (q, r) of the pointy-top hexagon of the given size holding (x, y).

    Fractional cube coordinates are rounded with floor(f + 0.5); the
    coordinate with the largest rounding error is then rebuilt from the other
    two so that q + r + s = 0.
    """
    s = F.lit(float(size))
    fq = (F.sqrt(F.lit(3.0)) / F.lit(3.0) * x - y / F.lit(3.0)) / s
    fr = (F.lit(2.0) / F.lit(3.0) * y) / s
    fs = -fq - fr
    q = F.floor(fq + F.lit(0.5))
    r = F.floor(fr + F.lit(0.5))
    s_ = F.floor(fs + F.lit(0.5))
    dq, dr, ds = F.abs(q - fq), F.abs(r - fr), F.abs(s_ - fs)
    q_final = F.when((dq > dr) & (dq > ds), -r - s_).otherwise(q)
    r_final = F.when((dq > dr) & (dq > ds), r).when(dr > ds, -q - s_).otherwise(r)
    return q_final.cast("bigint"), r_final.cast("bigint")
