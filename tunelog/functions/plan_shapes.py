"""Small plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """Evaluate ``df``'s projection once, before any filter placed on top of it.

    The optimizer copies projected expressions into the filters it pushes
    below a projection. For a projection that parses JSON, each copy parses
    the text again. A one-element ``inline`` is a generator, which filters on
    its output are not pushed through, so the projection runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
