"""Relational table definitions with Parquet and JDBC storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from tilth.functions.times import DAY_MS, MICROSECOND, epoch_day, from_micros, utc_date
from tilth.operators import validation
from tilth.schemas import STORED_SALE, record
from tilth.sources.files import FileSource
from tilth.storage import SharedPath

# Half-open interval: [start, end).
TimeRange = tuple[datetime, datetime]


class Stamps(NamedTuple):
    """Timestamp coverage: distinct epoch `days` and bounds [first, end) in epoch microseconds."""

    first: int
    end: int
    days: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str) -> "Stamps | None":
        min_us, max_us, days = df.agg(
            F.unix_micros(F.min(timestamp_col)),
            F.unix_micros(F.max(timestamp_col)),
            F.collect_set(to_utc_day(timestamp_col)),
        ).first()
        return cls(min_us, max_us + 1, sorted(days)) if days else None

    @property
    def span(self) -> TimeRange:
        return from_micros(self.first), from_micros(self.end)


def to_utc_day(timestamp_col: str) -> Column:
    return epoch_day(F.unix_millis(timestamp_col))


@dataclass(frozen=True)
class TableDefinition:
    """A table of non-nullable columns; `stamp` names the one that defaults to insertion time."""

    name: str
    schema: StructType
    primary_key: Sequence[str]
    stamp: str
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def checks(self) -> list[validation.Check]:
        """Return the validation checks for the columns that an input record supplies."""
        input_fields = [
            column for column in self.schema.fields if column.name != self.stamp
        ]
        checks = validation.required(*(column.name for column in input_fields))
        checks += [
            validation.max_length(name, limit)
            for name, limit in self.max_lengths.items()
        ]
        for column in input_fields:
            if isinstance(column.dataType, NumericType):
                checks.append(validation.finite(column.name))
                checks.append(validation.fits_type(column.name, column.dataType))
        return checks

    def conformed_columns(self, insert_time_col: str) -> list[Column]:
        """Return expressions that cast a record that passes `checks` to the table schema.

        Fields are matched by name. A float's exact value is rounded to the decimal's
        scale, half away from zero. The timestamp is `insert_time_col` in whole seconds.
        """
        return [
            (
                F.timestamp_seconds(F.unix_seconds(insert_time_col)).alias(column.name)
                if column.name == self.stamp
                else F.col(column.name).cast(column.dataType)
            )
            for column in self.schema.fields
        ]


SALES_TABLE = TableDefinition(
    name="sales_transactions",
    schema=STORED_SALE,
    primary_key=("transaction_id", "inserted_at"),
    stamp="inserted_at",
    max_lengths={"transaction_id": 50, "product_id": 50, "category": 100},
)


class ReadableTable(ABC):
    definition: TableDefinition

    @abstractmethod
    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read rows with timestamps in [start, end); None leaves that side unbounded."""

    def stamps_from(
        self, spark: SparkSession, start: datetime | None
    ) -> TimeRange | None:
        """Return a range covering the timestamps from `start` on, ending just after the latest."""
        return get_time_range(self.read(spark, start), self.definition.stamp)

    def read_at(self, spark: SparkSession, coverage: Stamps) -> DataFrame:
        """Read rows within `coverage`. An outlier timestamp adds only its own day to the scan."""
        days = set(coverage.days)
        timestamp_col = self.definition.stamp
        starts = sorted(day for day in days if day - 1 not in days)
        ends = sorted(day + 1 for day in days if day + 1 not in days)
        range_predicates = (
            f"{timestamp_col} >= timestamp_millis({start * DAY_MS})"
            f" AND {timestamp_col} < timestamp_millis({end * DAY_MS})"
            for start, end in zip(starts, ends)
        )
        return self.read(spark, *coverage.span).where(" OR ".join(range_predicates))

    def rivals_of(self, df: DataFrame, coverage: Stamps | None = None) -> DataFrame:
        """Read rows whose primary key could conflict with `df`, reusing its `coverage` if given."""
        spark = df.sparkSession
        timestamp_col = self.definition.stamp
        if timestamp_col not in self.definition.primary_key:
            return self.read(spark)
        coverage = coverage or Stamps.of(df, timestamp_col)
        return self.read_at(spark, coverage) if coverage else self.read(spark).limit(0)


class Table(ReadableTable):
    @abstractmethod
    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table from its definition, leaving an existing table unchanged."""

    @abstractmethod
    def append(self, df: DataFrame) -> None:
        """Insert rows, matching columns by name. Their primary keys must not already exist."""


def filter_by_time_range(
    df: DataFrame, timestamp_col: str, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start is not None:
        df = df.where(F.col(timestamp_col) >= start)
    if end is not None:
        df = df.where(F.col(timestamp_col) < end)
    return df


def get_time_range(df: DataFrame, timestamp_col: str) -> TimeRange | None:
    """Return the smallest range [start, end) covering all timestamps, or None if `df` is empty."""
    min_us, max_us = df.agg(
        F.unix_micros(F.min(timestamp_col)), F.unix_micros(F.max(timestamp_col))
    ).first()
    return (
        None
        if min_us is None
        else (from_micros(min_us), from_micros(max_us) + MICROSECOND)
    )


@dataclass(frozen=True)
class ExportedTable(ReadableTable):
    """An externally managed file table; range filters are pushed down to file statistics."""

    files: FileSource
    definition: TableDefinition = SALES_TABLE

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        return filter_by_time_range(
            self.files.read(spark), self.definition.stamp, start, end
        )


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table on shared storage, partitioned by UTC day so range reads can prune partitions."""

    path: str
    definition: TableDefinition = SALES_TABLE

    _DAY = "stamp_date"

    def create_if_absent(self, spark: SparkSession) -> None:
        """Save the schema on first use, and reject a mismatched schema afterwards."""
        columns = {
            column.name: column.dataType.simpleString()
            for column in self.definition.schema
        }
        schema_file = SharedPath(spark, f"{self.path}/_columns.json")
        existing = schema_file.read_json()
        if existing is None:
            schema_file.write_json(columns)
        elif existing != columns:
            raise ValueError(
                f"the table at {self.path} has the columns {existing}, not {columns}"
            )

    def _dated(self, spark: SparkSession) -> DataFrame:
        schema = record(self.definition.schema, **{self._DAY: DateType()})
        return spark.read.schema(schema).parquet(self.path)

    def read_at(self, spark: SparkSession, coverage: Stamps) -> DataFrame:
        df = (
            self._dated(spark)
            .where(F.unix_date(self._DAY).isin(*coverage.days))
            .drop(self._DAY)
        )
        return filter_by_time_range(df, self.definition.stamp, *coverage.span)

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        df = self._dated(spark)
        if start is not None:
            df = df.where(f"{self._DAY} >= DATE '{start.astimezone(UTC).date()}'")
        if end is not None:
            last_day = (end - MICROSECOND).astimezone(UTC).date()
            df = df.where(f"{self._DAY} <= DATE '{last_day}'")
        return filter_by_time_range(df, self.definition.stamp, start, end).drop(
            self._DAY
        )

    def append(self, df: DataFrame) -> None:
        day = utc_date(self.definition.stamp).alias(self._DAY)
        output_df = df.select(*self.definition.schema.names, day)
        output_df.write.parquet(self.path, mode="append", partitionBy=self._DAY)


@dataclass(frozen=True)
class JdbcTable(Table):
    """A table in a database that all executors can reach.

    `connections` limits the number of parallel readers and writers. `column_names`
    maps the definition's column names to those in the database. `options`,
    including credentials, are passed to Spark's JDBC source.
    """

    url: str
    definition: TableDefinition = SALES_TABLE
    connections: int = 8
    column_names: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def _stored_name(self, name: str) -> str:
        return self.column_names.get(name, name)

    def _dialect(self, spark: SparkSession) -> Any:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, spark: SparkSession, name: str) -> str:
        return self._dialect(spark).quoteIdentifier(self._stored_name(name))

    def _create_statement(self, spark: SparkSession) -> str:
        definition = self.definition
        sql_types = {
            column.name: column.dataType.simpleString() for column in definition.schema
        }
        sql_types |= {
            name: f"varchar({limit})" for name, limit in definition.max_lengths.items()
        }
        columns = [
            f"{self._quoted(spark, name)} {sql_type} NOT NULL"
            for name, sql_type in sql_types.items()
        ]
        primary_key = ", ".join(
            self._quoted(spark, name) for name in definition.primary_key
        )
        return f"CREATE TABLE {definition.name} ({', '.join(columns)}, PRIMARY KEY ({primary_key}))"

    def create_if_absent(self, spark: SparkSession) -> None:
        """Create the table with DDL, since Spark's JDBC writer cannot declare a primary key."""
        jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
        settings = {**self.options, "url": self.url, "dbtable": self.definition.name}
        options = jdbc.JdbcOptionsInWrite(spark._jvm.PythonUtils.toScalaMap(settings))
        with closing(
            self._dialect(spark).createConnectionFactory(options).apply(-1)
        ) as connection:
            if not jdbc.JdbcUtils.tableExists(connection, options):
                connection.createStatement().executeUpdate(
                    self._create_statement(spark)
                )

    def _load(self, spark: SparkSession, **options: object) -> DataFrame:
        return spark.read.load(format="jdbc", url=self.url, **self.options, **options)

    def stamps_from(
        self, spark: SparkSession, start: datetime | None
    ) -> TimeRange | None:
        """Return the time range, pushing MIN/MAX down to the database to avoid fetching rows."""
        timestamp_col = self._quoted(spark, self.definition.stamp)
        table = self.definition.name
        query = f"SELECT MIN({timestamp_col}) edge FROM {table} UNION SELECT MAX({timestamp_col}) edge FROM {table}"
        time_range = get_time_range(self._load(spark, query=query), "edge")
        if time_range is None or start is None:
            return time_range
        return (
            (max(start, time_range[0]), time_range[1])
            if start < time_range[1]
            else None
        )

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read in `connections` partitions, pushing the range filter down to the database."""
        time_range = (start, end) if start and end else self.stamps_from(spark, start)
        partition_options = {}
        if time_range is not None and time_range[0] < time_range[1]:
            partition_options = {
                "partitionColumn": self._stored_name(self.definition.stamp),
                "lowerBound": time_range[0].isoformat(),
                "upperBound": time_range[1].isoformat(),
                "numPartitions": self.connections,
            }
        df = self._load(
            spark, dbtable=self.definition.name, **partition_options
        ).select(
            *(
                F.col(self._stored_name(name)).alias(name)
                for name in self.definition.schema.names
            )
        )
        return filter_by_time_range(df, self.definition.stamp, start, end)

    def append(self, df: DataFrame) -> None:
        renamed_df = df.select(
            *(
                F.col(name).alias(self._stored_name(name))
                for name in self.definition.schema.names
            )
        )
        writer = renamed_df.write.format("jdbc").mode("append").options(**self.options)
        writer.save(
            url=self.url, dbtable=self.definition.name, numPartitions=self.connections
        )
