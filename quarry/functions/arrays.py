"""Array helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    The optimizer inlines projected columns into every reference, which would repeat an
    expensive expression (such as tokenising a line) inside a per-element lambda; binding
    it through a one-element ``transform`` evaluates it exactly once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)
