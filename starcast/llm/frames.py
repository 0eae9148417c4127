"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    lit,
    lpad,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starcast.llm.arrays import slice_by_size

SLICE_BYTES = 1 << 19
MAX_BROADCAST_IDS = 1_000_000

_ROW_OVERHEAD_BYTES = 256
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def slice_texts(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of about ``slice_bytes`` bytes to bound a kernel's memory usage. Texts are never split."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        slice_bytes,
    )


def with_arrow_columns(
    df: DataFrame,
    kernel: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``kernel`` receives the ``inputs`` as Arrow arrays and returns one sequence of values per output
    column. The first input must be a text column. Columns not in ``inputs`` never leave the JVM.
    """
    return_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(return_type))

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        results = []
        for chunk in slice_texts(arrays[0], slice_bytes):
            columns = kernel(*(array[chunk] for array in arrays))
            outputs = [
                _as_array(values, field.type)
                for values, field in zip(columns, arrow_fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(outputs, fields=arrow_fields))
        return pa.chunked_array(results, pa.struct(arrow_fields)).combine_chunks()

    # Catalyst would inline a deterministic UDF into a downstream filter and evaluate it twice.
    kernel_udf = arrow_udf(apply_kernel, return_type).asNondeterministic()
    temp_column = f"result_{uuid.uuid4().hex}"
    new_columns = {name: col(temp_column)[name] for name in return_type.names}
    return (
        df.withColumn(temp_column, kernel_udf(*inputs))
        .withColumns(new_columns)
        .drop(temp_column)
    )


def _as_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def nest_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unnest_columns(nested: DataFrame, *extra_columns: str) -> DataFrame:
    """Reverse :func:`nest_columns`, keeping the top-level columns named in ``extra_columns``."""
    original_columns = [
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return nested.select(
        *(col("row")[name].alias(name) for name in original_columns), *extra_columns
    )


def filter_by_ids(df: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi- or anti-join ``df`` to ``ids``, which should be distinct and cheap to compute.

    Up to ``MAX_BROADCAST_IDS`` ids are broadcast to avoid shuffling wide rows.
    """
    return df.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, ids.columns, how
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a uniform number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def digest128(*columns: Column | str) -> Column:
    """Return a 128-bit digest of the columns; a 64-bit hash would collide across billions of rows."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in (1, 2))
        )
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: Column | str) -> DataFrame:
    """Sample up to ``max_rows`` rows for model fitting, taking those with the lowest hash of ``keys``."""
    sample_key = deterministic_uniform(*keys)
    return (
        df.where(sample_key < (1.2 * max_rows + 100) / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


@contextmanager
def without_leftovers(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
