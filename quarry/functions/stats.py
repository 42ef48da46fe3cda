"""Moments from exact sums."""

from pyspark.sql import Column


def mean_of(n: Column, total: Column) -> Column:
    """mean = total / n."""
    return total.cast("double") / n.cast("double")


def variance_of(n: Column, total: Column, squares: Column) -> Column:
    """Population variance from count, sum and sum of squares: squares/n - mean^2."""
    mean = mean_of(n, total)
    return squares.cast("double") / n.cast("double") - mean * mean
