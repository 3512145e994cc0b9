"""Column expressions. All use built-in Spark functions and run in the JVM."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quote_identifier(name: str) -> str:
    """Quote a column name that comes from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def least_of(values: Sequence[Column]) -> Column:
    """Return the smallest non-null value. Unlike `least`, this accepts any number of columns."""
    return F.least(*values, F.lit(None), F.lit(None))


def greatest_of(values: Sequence[Column]) -> Column:
    """Return the largest non-null value. Unlike `greatest`, this accepts any number of columns."""
    return F.greatest(*values, F.lit(None), F.lit(None))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive `withColumn` expression so that downstream filters and joins do not recompute it.

    The optimiser inlines a column's expression into every predicate it pushes down, but it cannot push
    a predicate past the generator that produces the column.
    """
    return F.explode(F.array(value))
