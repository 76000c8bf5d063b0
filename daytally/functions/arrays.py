"""Helpers for Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference inside a lambda, once per array element.
    Binding it to a lambda variable turns each reference into a lookup.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]
