"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    Reusing a Python variable duplicates the expression, and Spark does not eliminate common subexpressions
    across ``when`` branches. A parsed document referenced ten times would be parsed ten times.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
