"""Top-k selection with an explicit position column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int | None, position: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based position.

    The order must be total (end it with a key) so that the result is
    deterministic.  With a ``k`` the plan is a ``TakeOrderedAndProject``: each
    task keeps its own best ``k`` rows and only those reach the final merge,
    so the numbering window sees at most ``k`` rows.  ``k=None`` numbers every
    row; use it only on inputs already reduced to a bounded size.
    """
    ranked = df.orderBy(*order)
    if k is not None:
        ranked = ranked.limit(k)
    w = Window.orderBy(*order)
    return ranked.withColumn(position, F.row_number().over(w).cast("int"))
