"""Geohash cells as a pure column expression.

Each axis is cut into 2^20 equal steps (longitude over [-180, 180], latitude over [-90, 90]);
a value on a step edge falls in the upper step and the maximum falls in the top step. The
two 20-bit step numbers are interleaved from the top bit, longitude first, and the 40 bits are
written as eight base-32 characters. Being arithmetic and bit operations only, it runs inside
whole-stage code generation with no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The geohash base-32 alphabet, in digit order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_STEPS = 1 << 20
_BITS = 20


def _step(value: Column, low: float, span: float) -> Column:
    s = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(_STEPS)).cast("long")
    bounded = F.least(F.greatest(s, F.lit(0).cast("long")), F.lit(_STEPS - 1).cast("long"))
    return F.when(s.isNotNull(), bounded)


def _bit(steps: Column, index: int) -> Column:
    return F.shiftright(steps, index).bitwiseAND(F.lit(1).cast("long"))


def geohash(lon: Column, lat: Column) -> Column:
    """The 8-character geohash of numeric longitude and latitude columns (NULL in, NULL out).

    Bit ``k`` of the 40-bit code (from the top) is longitude bit ``19 - k/2`` for even ``k``
    and latitude bit ``19 - (k-1)/2`` for odd ``k``; each character takes five of them. For
    coordinates that cost more than a column, put ``geohash_steps`` in a projection of its own.
    """
    return geohash_of_steps(*geohash_steps(lon, lat))


def geohash_steps(lon: Column, lat: Column) -> tuple[Column, Column]:
    """The step numbers of longitude and latitude."""
    return _step(lon, -180.0, 360.0), _step(lat, -90.0, 180.0)


def geohash_of_steps(x: Column, y: Column) -> Column:
    """The cell's text; give it plain columns, or every bit computes the steps again."""
    return F.when(x.isNotNull() & y.isNotNull(), _characters(x, y))


def _characters(x: Column, y: Column) -> Column:
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = []
    for i in range(8):
        value = None
        for j in range(5):
            k = 5 * i + j
            source = x if k % 2 == 0 else y
            term = F.shiftleft(_bit(source, _BITS - 1 - k // 2), 4 - j)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substring(alphabet, (value + 1).cast("int"), 1))
    return F.concat(*chars)
