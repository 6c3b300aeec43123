"""User functions applied to Arrow batches, in which 64-bit integers stay exact beside nulls.

``scalar_udf`` wraps a plain Python function of one value. Values travel to Python in Arrow
batches; the function is called only on non-null values and nulls pass through, so a function
need not handle missing input. ``row_predicate`` does the same for a predicate over several
columns, for filters that cannot be written as a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corvid

# Functions of this package are shipped to Python workers by value, so the workers need not
# have the package installed.
cloudpickle.register_pickle_by_value(corvid)


def scalar_udf(fn: Callable, return_type: T.DataType | str) -> Callable[..., Column]:
    """A column function applying ``fn`` to each non-null value; nulls stay null."""
    return F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)


def row_predicate(fn: Callable[..., bool], *cols: str) -> Column:
    """A boolean column that is ``fn(*row_values)``, with null fields passed as ``None``."""
    return F.udf(lambda *values: bool(fn(*values)), T.BooleanType(), useArrow=True)(*cols)


# Largest dictionary, in entries, that lookup_udf ships to executors.
LOOKUP_UDF_MAX_ENTRIES = 1_000_000


def lookup_udf(spark, mapping: dict, return_type: T.DataType | str,
               max_entries: int = LOOKUP_UDF_MAX_ENTRIES, required: bool = False) -> Callable[..., Column]:
    """A column function mapping keys to values through a broadcast dictionary.

    The dictionary is sent once per executor as a broadcast variable; keys without an entry
    give null, or fail the job if ``required``. Its size is checked against ``max_entries``, since every executor holds it in
    memory. For large or distributed lookup tables, join with ``corvid.operators.joins.lookup``.
    """
    if len(mapping) > max_entries:
        raise ValueError(f"lookup dictionary has {len(mapping)} entries, more than {max_entries}")
    shared = spark.sparkContext.broadcast(dict(mapping))

    def found(key):
        if required and key is not None and key not in shared.value:
            raise KeyError(f"no entry for {key}")
        return shared.value.get(key)

    return F.udf(found, return_type, useArrow=True)
