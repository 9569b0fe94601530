"""Hands rows to Python functions in batches that fit a worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS = 500

# Rows that Spark sends to Python at once where rows hold whole texts.
TEXTS_AT_ONCE = 1_000


def send_few_texts(spark: SparkSession) -> None:
    """Lower the session's batch size so that a batch of long texts fits a worker."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(setting)) > TEXTS_AT_ONCE:
        spark.conf.set(setting, str(TEXTS_AT_ONCE))


def slices(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    """Frames of at most ``rows`` rows, so work on many ids of many texts stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at:at + rows].reset_index(drop=True)


def _frame(batch: pa.RecordBatch) -> pd.DataFrame:
    frame = batch.to_pandas()
    for name, column in zip(batch.schema.names, batch.columns):
        if column.null_count and pa.types.is_int64(column.type):
            frame[name] = pd.array(column.to_pylist(), "Int64")
    return frame


def map_frames(df: DataFrame, change: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: str) -> DataFrame:
    """``df.mapInPandas(change, schema)`` that keeps large ids exact where others are null.

    Pandas would turn a column of longs with a null into floating-point numbers.
    """
    made = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in change(map(_frame, batches)):
            yield from pa.Table.from_pandas(frame, made, preserve_index=False).to_batches()

    return df.mapInArrow(run, schema)
