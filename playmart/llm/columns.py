"""Column and batching helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, transform
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

T = TypeVar("T")

# Word separators, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

# Maximum number of Arrow rows converted to Python objects at a time.
_ROWS_PER_BATCH = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def unpack_row_struct(df: DataFrame, *added_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and include ``added_cols``, replacing fields of the same name.

    Operators nest their input columns in this struct to avoid collisions with internal columns.
    """
    row = col("row")
    for name in added_cols:
        row = row.withField(name, col(name))
    return df.select(row.alias("row")).select("row.*")


def apply_row_udf(func: Callable, return_ddl: str, *columns: Column | str) -> Column:
    """Apply a Python function to each row's values, transferring rows in Arrow batches."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def process_batch(*arrays):
        chunks = [pa.array([], arrow_type)]
        for offset in range(0, len(arrays[0]), _ROWS_PER_BATCH):
            values = (
                array.slice(offset, _ROWS_PER_BATCH).to_pylist() for array in arrays
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return arrow_udf(process_batch, result_type)(*columns)


def batch_by_size(
    items: Iterable[T], size_of: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield batches of items, ending each once its total size reaches or exceeds ``limit``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_of(item)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
