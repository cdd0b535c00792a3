"""Python UDF helpers for logic that built-in expressions cannot express."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def make_arrow_udf(
    func: Callable[[Any], Any], return_type: DataType | str
) -> Callable[[Column | str], Column]:
    """Wrap the pure, single-argument function `func` in an Arrow UDF.

    For non-nested types, `func` runs once per distinct value in each Arrow batch, which saves most
    calls on low-cardinality columns such as codes and date strings. Nulls are passed as None.
    """
    spark_type = (
        DataType.fromDDL(return_type) if isinstance(return_type, str) else return_type
    )
    arrow_type = to_arrow_type(spark_type)

    def convert_all(values: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in values.to_pylist()], arrow_type)

    def convert_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_nested(values.type):
            return convert_all(values)
        distinct = pc.unique(values)
        return convert_all(distinct).take(pc.index_in(values, distinct))

    return arrow_udf(convert_batch, spark_type)
