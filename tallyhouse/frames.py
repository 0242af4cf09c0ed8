"""Utilities for working with collections of DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

type Tables = Mapping[str, DataFrame]


def union_all(dfs: Iterable[DataFrame], *, allow_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("There are no tables to combine")
    if len(dfs) == 1:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is cheaper than a chain.
    middle = len(dfs) // 2
    left = union_all(dfs[:middle], allow_missing=allow_missing)
    right = union_all(dfs[middle:], allow_missing=allow_missing)
    return left.unionByName(right, allowMissingColumns=allow_missing)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a local relation from config or metadata rows, so reading it needs no Spark job."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def computed(metrics: DataFrame) -> DataFrame:
    """Eagerly collect a DataFrame into a local relation to avoid recomputing it on reuse.

    Only use for results whose size is fixed by configuration, such as one row per column or check.
    """
    return create_literal_df(metrics.sparkSession, metrics.collect(), metrics.schema)


def count_rows[K](dfs: Mapping[K, DataFrame]) -> dict[K, int]:
    """Count the rows of each DataFrame in a single Spark job."""
    if not dfs:
        return {}
    tagged_dfs = (
        df.selectExpr(f"{index} AS frame") for index, df in enumerate(dfs.values())
    )
    counts = dict(union_all(tagged_dfs).groupBy("frame").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(dfs)}


def get_spark_session(tables: Tables) -> SparkSession:
    """Return the tables' SparkSession, or the active session if there are no tables."""
    return (
        next((df.sparkSession for df in tables.values()), None) or SparkSession.active()
    )


def has_columns(tables: Tables, table_name: str, columns: Iterable[str]) -> bool:
    """Return whether the table exists and has all of the given columns."""
    return table_name in tables and set(columns) <= set(tables[table_name].columns)
