"""Read column metadata from Parquet footers. PySpark has no API for this, so the JVM APIs are called directly."""

from __future__ import annotations

import json
import re

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from adswing.sources.commits import to_hadoop_path

_FILE_READER = "org.apache.parquet.hadoop.ParquetFileReader"
_SCHEMA_CONVERTER = (
    "org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter"
)
_MISSING_COLUMN_PATTERN = re.compile(
    r"reading file (\S+?)\.\s.*?Required column is missing in data file\. Col: \[(.*?)\]",
    re.DOTALL,
)
_MIN_VALUES_BY_TYPE = {"bigint": -(2**63), "int": -(2**31), "string": "''"}


def read_file_schema(spark: SparkSession, path: str) -> StructType:
    """Read a single file's schema from its footer, without running a schema inference job."""
    reader = getattr(spark._jvm, _FILE_READER).open(
        spark._jsc.hadoopConfiguration(), to_hadoop_path(spark, path)
    )
    try:
        converter = getattr(spark._jvm, _SCHEMA_CONVERTER)(
            spark._jsparkSession.sessionState().conf()
        )
        return _schema_from_jvm(converter.convert(reader.getFileMetaData().getSchema()))
    finally:
        reader.close()


def find_missing_column(
    df: DataFrame, predicate: str = "true"
) -> tuple[str, str] | None:
    """Return ``(column, path)`` if a file scanned for ``predicate`` is missing a column of ``df``, otherwise None.

    Spark silently reads a missing column as null unless it is non-nullable. So ``df``, which must come directly from
    ``spark.read``, is scanned with a non-nullable schema and a filter that skips every row group by its statistics.
    The scan reuses the DataFrame's file listing, and the executors read only footers.
    """
    # DataFrameReader would make the columns nullable again, so copy the underlying relation instead.
    jvm_session = df.sparkSession._jsparkSession
    relation = df._jdf.queryExecution().analyzed().relation()
    strict_schema = _as_non_nullable(_schema_from_jvm(relation.dataSchema()))
    layout = (
        relation.location(),
        relation.partitionSchema(),
        jvm_session.parseDataType(strict_schema.json()),
        relation.bucketSpec(),
    )
    strict_relation = relation.copy(
        *layout, relation.fileFormat(), relation.options(), jvm_session
    )
    strict_df = DataFrame(
        jvm_session.baseRelationToDataFrame(strict_relation), df.sparkSession
    )

    bounded_cols = [
        (name, dtype)
        for name, dtype in strict_df.dtypes
        if name in strict_schema.names and dtype in _MIN_VALUES_BY_TYPE
    ]
    skip_all_filter = " AND ".join(
        f"{name} < {_MIN_VALUES_BY_TYPE[dtype]}" for name, dtype in bounded_cols
    )
    try:
        strict_df.filter(predicate).filter(skip_all_filter).write.format("noop").mode(
            "append"
        ).save()
    except (Py4JJavaError, PySparkException) as error:
        if match := _MISSING_COLUMN_PATTERN.search(str(error)):
            return match[2].replace(", ", "."), match[1]
        raise
    return None


def _as_non_nullable(dtype: DataType) -> DataType:
    if not isinstance(dtype, StructType):
        return dtype
    return StructType(
        [
            StructField(field.name, _as_non_nullable(field.dataType), nullable=False)
            for field in dtype
        ]
    )


def _schema_from_jvm(schema: JavaObject) -> StructType:
    return StructType.fromJson(json.loads(schema.json()))
