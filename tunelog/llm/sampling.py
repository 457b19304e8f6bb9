"""Samples of about a given size from tables of any size."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASHES = 1 << 62


def share(rows: int, most: int) -> int:
    """Hashes below this one, of 2**62, belong to about ``most`` of ``rows`` rows; never none."""
    return _HASHES if rows <= most else math.ceil(_HASHES * most / rows)


def sampled(key: Column | str, rows: int, most: int) -> Column:
    """Whether a row belongs to a sample of about ``most`` of ``rows`` rows, by a hash of its key.

    A table of up to ``most`` rows is taken whole.
    """
    return F.pmod(F.xxhash64(key), F.lit(_HASHES)) < F.lit(share(rows, most))


def check_sample(found: int, rows: int, most: int) -> None:
    """Refuse to learn from nothing where a table has more rows than the sample takes."""
    if not found and rows > most:
        raise ValueError(f"none of {rows} rows was sampled to learn from")
