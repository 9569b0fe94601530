"""Read the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chairside import schemas
from chairside.session import size_tables_by_rows


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema.

    Parquet binds columns by name, so a reordered file reads the same way;
    the declared schema keeps types fixed whatever the writer inferred.
    """
    size_tables_by_rows(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def require_columns(spark: SparkSession, path: str, columns: list[str]) -> None:
    """Fail fast when a stored table lacks a required column.

    A declared schema alone would fill a missing column with nulls; this reads
    only the file footer.
    """
    present = set(spark.read.parquet(path).columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{path} lacks required columns: {', '.join(missing)}")
