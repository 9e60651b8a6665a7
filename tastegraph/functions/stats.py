"""Numeric column expressions shared by the matrix and similarity operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_half_sum(a: Column, b: Column) -> Column:
    """``floor((a + b) / 2)``, rounding toward negative infinity.

    Arithmetic shifts floor negative numbers too, where integer division would
    truncate toward zero. Halving first keeps any two 64-bit numbers in range.
    """
    return F.shiftright(a, 1) + F.shiftright(b, 1) + a.bitwiseAND(b).bitwiseAND(F.lit(1))


def centred_moments(n: Column, sx: Column, sy: Column, sxy: Column,
                    sxx: Column, syy: Column) -> tuple[Column, Column, Column]:
    """Exact scaled co-moments from integer sums.

    Returns ``C = nΣxy − ΣxΣy``, ``Vx = nΣx² − (Σx)²`` and
    ``Vy = nΣy² − (Σy)²``. They equal ``n·Sxy``, ``n·Sxx`` and ``n·Syy``, and
    are exact integers, so a zero variance is detected exactly whatever the
    row order. The products are taken in ``decimal(38,0)`` so that a pair
    with a very large audience cannot overflow 64 bits.
    """
    d = "decimal(38,0)"
    n, sx, sy, sxy, sxx, syy = (x.cast(d) for x in (n, sx, sy, sxy, sxx, syy))
    c = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return c, vx, vy


def guarded_pearson(c: Column, vx: Column, vy: Column) -> Column:
    """Pearson correlation from scaled co-moments; 0 where it is undefined.

    Undefined means a zero variance on either side (a single co-rater or
    constant ratings). The result is never null or NaN and is clamped to
    [-1, 1] against rounding in the last bit.
    """
    r = c.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double"))
    return (F.when((vx == 0) | (vy == 0), F.lit(0.0))
            .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
