"""Array expressions evaluated once per row.

Catalyst inlines a projected column into the next projection when it is
referenced once, even if that one reference sits inside a lambda that runs
for every array element. ``let`` binds a value to a lambda variable, so a
score vector or a sorted term list is computed once per row however often
the body reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, which is evaluated once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def softmax(scores: Column) -> Column:
    """exp(s - max) / sum, with each intermediate array computed once."""
    return let(scores, lambda s: let(F.array_max(s), lambda m: let(
        F.transform(s, lambda v: F.exp(v - m)),
        lambda e: let(F.aggregate(e, F.lit(0.0), lambda a, x: a + x),
                      lambda z: F.transform(e, lambda x: x / z)))))
