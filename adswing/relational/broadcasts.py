"""Join helpers that broadcast a table only if its measured size is within the threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from adswing.session import materialize

BROADCAST_BYTES = 32 << 20
# Hash table overhead per row, excluding the row's values.
ENTRY_BYTES = 32


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a table used as one side of a join."""
    size_exprs = [f"{ENTRY_BYTES}L", *map(_field_size_expr, df.schema)]
    return df.selectExpr(f"ifnull(sum({' + '.join(size_exprs)}), 0)").first()[0]


def materialize_for_join(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize a table, adding a broadcast hint if it fits the threshold. Return the table and whether it fits."""
    df = materialize(df)
    if not (size_bytes := estimate_table_bytes(df)):
        # A side that is known to be empty lets the optimiser eliminate the join.
        return df.limit(0), True
    return (F.broadcast(df), True) if size_bytes <= BROADCAST_BYTES else (df, False)


def measured(df: DataFrame) -> DataFrame:
    """Return only the table from :func:`materialize_for_join`, for joins that can fall back to a shuffle."""
    return materialize_for_join(df)[0]


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so the next join broadcasts neither side. Use when both sides grow with the input.

    Spark estimates a table's size from its compressed source files, even after materialization, and ignores rows
    added by an explode. It may therefore try to build a hash table 100 times the estimated size on the driver.
    """
    return df.hint("merge")


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"ifnull(octet_length({field.name}), 0)"
    return (
        "8"
        if isinstance(field.dataType, AtomicType)
        else f"ifnull(octet_length(to_json({field.name})), 0)"
    )
