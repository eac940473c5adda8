"""Helpers for embedding constants in a query plan efficiently.

Every ``Column`` operation is a round trip to the JVM, so expressions with hundreds of constants,
such as a scorecard, are built as a single SQL string or nested literal.
"""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to an array, map or struct column that Spark constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the plan, so reading it starts no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def to_sql_double(value: float) -> str:
    """Return a SQL expression for the exact double value, including infinities."""
    return f"double('{float(value)!r}')"


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"
