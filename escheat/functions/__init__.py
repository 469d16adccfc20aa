"""Column expressions for names, dates, labels and geometries, all evaluated in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in ``select`` or ``withColumn`` so that predicate pushdown can't duplicate it.

    Spark inlines an expression into every filter it pushes down, including the null checks it
    infers from joins. It can't do so through a generator, even one that emits a single row.
    """
    return F.explode(F.array(expr))
