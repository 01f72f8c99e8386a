"""The bridge to Python, for the few helpers that Spark has no expression for."""

from collections.abc import Callable
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def arrow_batched(
    returns: DataType,
) -> Callable[[Callable[[Any], Any]], Callable[[Column], Column]]:
    """Turn a function of one value into a column function over Arrow batches. Null stays null."""
    arrow_type = to_arrow_type(returns)

    def decorate(function: Callable[[Any], Any]) -> Callable[[Column], Column]:
        def over_batch(values: pa.Array) -> pa.Array:
            results = [
                None if value is None else function(value)
                for value in values.to_pylist()
            ]
            return pa.array(results, arrow_type)

        # A Spark UDF stays tied to the context of its first use, so each use gets its own.
        @wraps(function)
        def over_column(values: Column) -> Column:
            return arrow_udf(over_batch, returns)(values)

        over_batch.__name__ = function.__name__
        return over_column

    return decorate
