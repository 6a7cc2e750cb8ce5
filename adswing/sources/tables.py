"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import time
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adswing.functions.dates import between
from adswing.periods import Periods
from adswing.session import run_concurrently
from adswing.sources.commits import is_file
from adswing.sources.footers import read_file_schema, find_missing_column
from adswing.sources.schemas import (
    DATE_COLUMNS,
    SCHEMAS,
    SchemaError,
    check_columns,
    check_schema,
    declared_schema,
)

Tables = Mapping[str, DataFrame]

# A file may arrive this long after its modification time because of a slow upload or clock skew.
_ARRIVAL_GRACE_SECONDS = 3600


class TableFolder(Tables):
    """A mapping of the input tables in a folder, each stored as a Parquet file or folder named ``NAME.parquet``.

    Tables are opened lazily and raise ``SchemaError`` if a file doesn't match the declared schema. A job that reads
    only certain ``periods`` can pass them to skip validation of the date partitions outside that range.
    """

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods | None = None
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._periods = periods
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            expected_schema = declared_schema(name)
            try:
                df = _open_validated_table(
                    self.spark, table_path(self._folder, name), name, self._periods
                )
            except AnalysisException as error:
                raise SchemaError(f"table {name} can't be opened: {error}") from error
            self._opened[name] = (
                df if df.schema == expected_schema else df.to(expected_schema)
            )
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def unopened(self, names: Sequence[str]) -> list[str]:
        """Return the distinct ``names`` whose tables haven't been opened yet."""
        return [name for name in dict.fromkeys(names) if name not in self._opened]


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in an input folder."""
    return f"{folder}/{name}.parquet"


def open_tables(tables: Tables, names: Sequence[str]) -> list[DataFrame]:
    """Return the named tables. Those in a ``TableFolder`` are opened concurrently, since each may run short jobs."""
    if isinstance(tables, TableFolder):
        run_concurrently(tables.spark, tables.__getitem__, tables.unopened(names))
    return [tables[name] for name in names]


def read_validated_tables(
    spark: SparkSession,
    source: str | Tables,
    names: Sequence[str],
    periods: Periods | None = None,
) -> Tables:
    """Open and validate all of a job's input tables up front, so that it fails fast.

    ``source`` is an input folder or a mapping of tables opened elsewhere, for example with ``spark.table``.
    """
    tables = (
        source if isinstance(source, Mapping) else TableFolder(spark, source, periods)
    )
    try:
        return {
            name: check_schema(name, df)
            for name, df in zip(names, open_tables(tables, names))
        }
    except KeyError as error:
        raise SchemaError(f"table {error} is missing") from error


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a table's folder. The schema is validated if files already exist."""
    path = table_path(folder, name)
    try:
        _open_validated_table(spark, path, name)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise SchemaError(f"table {name} can't be opened: {error}") from error
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class NewFileValidator:
    """Validates files that arrive in the given tables' folders while a stream is running.

    Each call reads, on the executors, only the footers of files modified since the previous call minus a grace period.
    A file moved in with an older modification time isn't validated until :func:`read_stream` runs on the next start.
    """

    def __init__(self, spark: SparkSession, folder: str, *names: str) -> None:
        self._spark = spark
        self._paths = {name: table_path(folder, name) for name in names}
        self._checked_at = time.time()

    def __call__(self) -> None:
        """Raise ``SchemaError`` if a new file is missing a column."""
        started_at = time.time()
        modified_since = int(self._checked_at) - _ARRIVAL_GRACE_SECONDS
        for name, path in self._paths.items():
            df = self._spark.read.schema(declared_schema(name)).parquet(path)
            _require_columns(
                name,
                df,
                f"_metadata.file_modification_time >= timestamp_seconds({modified_since})",
            )
        self._checked_at = started_at


def _require_columns(name: str, df: DataFrame, predicate: str) -> None:
    if missing := find_missing_column(df, predicate):
        raise SchemaError("table {}: column {} is missing in {}".format(name, *missing))


def _open_validated_table(
    spark: SparkSession, path: str, name: str, periods: Periods | None = None
) -> DataFrame:
    """Open a table, checking every selected file for missing columns and one sample file for type mismatches.

    A type mismatch in any other file raises an error at read time.
    """
    expected_schema = declared_schema(name)
    df = spark.read.schema(expected_schema).parquet(path)
    if is_file(spark, path):
        check_columns(name, read_file_schema(spark, path))
        return df

    date_col = next(
        (column for column in DATE_COLUMNS if column in expected_schema.names), None
    )
    predicate = (
        between(date_col, periods.prev_start, periods.curr_end)
        if date_col and periods
        else "true"
    )
    _require_columns(name, df, predicate)
    if sample := df.filter(predicate).select("_metadata.file_path").first():
        # After the check above, any column absent from the file must be a partition column.
        file_fields = {
            field.name: field
            for field in read_file_schema(spark, unquote(sample.file_path))
        }
        check_columns(
            name,
            StructType(
                [file_fields.get(field.name, field) for field in expected_schema]
            ),
        )
    elif df.isEmpty():
        check_schema(name, spark.read.parquet(path))
    return df
