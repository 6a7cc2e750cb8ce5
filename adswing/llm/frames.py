"""DataFrame helpers that work regardless of how the caller's other columns are named."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adswing.llm.kernels.arrays import SLICE_BYTES, bounded_slices, release_memory
from adswing.relational.broadcasts import materialize_for_join
from adswing.relational.frames import look_up
from adswing.relational.sieve import BloomFilter

# Each batch and its result are held off-heap twice: in the executor and in its Python worker.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Kernel = Callable[[pa.Array], Sequence]
Batches = Iterator[pa.RecordBatch]


def quote_column_name(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote_column_name(name))


def sanitized_text_col(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2**53


def sample_by_hash(materialized_df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the smallest hashes of their unique ``key``, ordered by hash.

    Rows are prefiltered because a limit alone would send ``size`` rows from every partition to a single task.
    """
    key_hash = uniform(quoted_col(key))
    return (
        materialized_df.where(key_hash * materialized_df.count() < 2 * size + 100)
        .orderBy(key_hash, quoted_col(key))
        .limit(size)
    )


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    kernel: Kernel,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
    by_length: bool = False,
) -> DataFrame:
    """Add the columns in ``schema`` using ``kernel``, which maps a slice of ``input_col`` to one array per column.

    Only ``input_col`` is serialized to Python, and kernel memory scales with ``slice_bytes``, not Spark's batch size.
    With ``by_length``, each slice holds texts of similar length, which suits kernels that process them in lockstep.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(values: pa.Array) -> pa.Array:
        outputs = (kernel(values[rows]) for rows in bounded_slices(values, slice_bytes))
        result = pa.concat_arrays(
            [
                pa.record_batch(list(cols), schema=arrow_schema).to_struct_array()
                for cols in outputs
            ]
        )
        release_memory()
        return result

    def apply_by_length(texts: pa.Array) -> pa.Array:
        order = pc.sort_indices(pc.binary_length(texts))
        return apply(texts.take(order)).take(pc.sort_indices(order))

    _reduce_memory_usage(df)
    # A generator blocks predicate pushdown on its output. Pushdown through a projection would run the kernel twice.
    output_cols = F.inline(
        F.array(
            F.arrow_udf(apply_by_length if by_length else apply, spark_schema)(
                input_col
            )
        )
    )
    return df.select(*_columns_except(df, spark_schema.names), output_cols)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over small batches and release unused worker memory afterwards."""

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    _reduce_memory_usage(df)
    return df.mapInArrow(transform_and_release, schema)


def null_safe_join(
    df: DataFrame, join_key: str, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on null-safe equality of ``join_key`` and the first column of ``lookup_df``."""
    lookup_key, *value_cols = lookup_df.columns
    condition = F.col(f"_frame.{quote_column_name(join_key)}").eqNullSafe(
        F.col(f"_table.{lookup_key}")
    )
    joined = df.alias("_frame").join(lookup_df.alias("_table"), condition, how)
    return joined.select(
        *(f"_frame.{name}" for name in _columns_except(df, value_cols)),
        *(f"_table.{name}" for name in value_cols),
    )


def null_safe_anti_join(
    df: DataFrame, join_key: str, excluded_keys: DataFrame
) -> DataFrame:
    """Return rows whose ``join_key`` is not in the single-column ``excluded_keys``, using null-safe equality.

    If the keys are too large to broadcast, ``df`` is scanned twice and only rows that pass a Bloom filter are shuffled.
    """
    excluded_keys, can_broadcast = materialize_for_join(excluded_keys.toDF("key"))
    if can_broadcast:
        return null_safe_join(df, join_key, excluded_keys, "left_anti")
    keyed_df = df.select(
        quoted_col(join_key).alias("key"), F.struct("*").alias("given")
    )
    bloom = BloomFilter(excluded_keys, ["key"])
    false_positives = look_up(
        bloom.passed(keyed_df), excluded_keys, ["key"], "left_anti"
    )
    return bloom.rejected(keyed_df).union(false_positives).select("given.*")


def _reduce_memory_usage(df: DataFrame) -> None:
    """Release driver memory left over from model fitting, and cap the Arrow batch size unless already configured."""
    release_memory()
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [
        quote_column_name(name)
        for name in df.columns
        if name.lower() not in excluded_lower
    ]
