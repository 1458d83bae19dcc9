"""An optimisation barrier that prevents an expensive expression from being evaluated more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(expression: Column) -> Column:
    """Wrap the expression in a generator, preserving its value but making it opaque to the optimiser.

    Predicate pushdown inlines projected expressions into the filter, which would re-parse a line for
    every field that the filter references. Constraint propagation can also double the number of inferred
    constraints with each aliased input of a model's formula. Spark applies neither through a generator.
    """
    return explode(array(expression))
