"""Helpers for building test inputs, feeding micro-batches and injecting write failures."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tilth.sources.datasets import DATASETS
from tilth.sources.files import FileSource
from tilth.streaming.runner import finish

START = datetime(2024, 1, 1, tzinfo=UTC)


def at(**elapsed: float) -> datetime:
    """Return `START` offset by the given `timedelta` keyword arguments."""
    return START + timedelta(**elapsed)


def frame(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def collect_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls last and timestamps in UTC."""
    if isinstance(data, DataFrame):
        data = (data.selectExpr(*columns) if columns else data).toArrow()
    rows = zip(*(column.to_pylist() for column in data.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


class StreamInputDir:
    """Input directory for a streaming file source; each `send` writes one Parquet file.

    Records default to the next offset in partition 0.
    """

    def __init__(self, base_dir: Path, dataset: str):
        self.folder = base_dir / "inbox"
        self.folder.mkdir(parents=True)
        self.source = FileSource(str(self.folder), DATASETS[dataset])
        self._sent = 0

    def send(self, *records: dict) -> None:
        rows = [
            {"log_partition": 0, "log_offset": offset, "record_ts": START, **record}
            for offset, record in enumerate(records, self._sent)
        ]
        tmp_file = self.folder / f"_{self._sent}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(self.source.schema)), tmp_file
        )
        tmp_file.rename(self.folder / f"{self._sent}.parquet")
        self._sent += len(rows)


class SimulatedCrash(RuntimeError):
    pass


class CrashAfterWrite:
    """Proxy for a topic, table or store that raises `SimulatedCrash` after a successful write."""

    def __init__(self, target: object, method_name: str):
        self._target, self._method = target, method_name

    def __getattr__(self, name: str):
        attribute = getattr(self._target, name)
        if name != self._method:
            return attribute

        def write_and_crash(*args: object) -> None:
            attribute(*args)
            raise SimulatedCrash("crashed after writing")

        return write_and_crash


def expect_crash(query: StreamingQuery, message: str = "crashed after writing") -> None:
    with pytest.raises(StreamingQueryException, match=message):
        finish(query)
