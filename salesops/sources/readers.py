"""Read-only access to the source tables, always with their declared schemas."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from salesops.session import enable_skew_join_optimization
from salesops.sources.files import SharedPath
from salesops.sources.tables import CAFES, LOOKUP, MEMBERS, Table


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


class Dimensions(NamedTuple):
    """The dimension tables for orders."""

    members: DataFrame
    cafes: DataFrame
    lookup: DataFrame


class Reader(ABC):
    """Base class for reading a `Table` as a DataFrame."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows."""

    def dimensions(self) -> Dimensions:
        return Dimensions(self.read(MEMBERS), self.read(CAFES), self.read(LOOKUP))


class FolderSource(Reader):
    """Reads each table from a `<table>.parquet` file or directory under `folder`."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files_per_batch = files_per_batch
        enable_skew_join_optimization(spark)

    def read(self, table: Table) -> DataFrame:
        return _apply_table_filter(
            self.spark.read.schema(table.schema).parquet(self._path(table)), table
        )

    def stream(self, table: Table) -> DataFrame:
        """Return a streaming DataFrame that picks up the table's files as they arrive."""
        path = self._path(table)
        if SharedPath(self.spark, path).is_file():
            # The streaming file source accepts a directory or a glob, but not a plain file path.
            path = f"{self.folder}/{{{table.source_name}.parquet}}"
        # By default, Spark skips late-arriving files that are a week older than the newest file.
        reader = self.spark.readStream.schema(table.schema).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return _apply_table_filter(reader.parquet(path), table)

    def check(self, table: Table) -> None:
        """Raise `SchemaError` if any declared column is missing or has the wrong type."""
        actual_schema = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self._path(table))
            .schema
        )
        actual_types = {
            field.name: field.dataType.simpleString() for field in actual_schema
        }
        errors = []
        for field in StructType.fromDDL(table.schema):
            expected_type = field.dataType.simpleString()
            if field.name not in actual_types:
                errors.append(f"column {field.name} is missing")
            elif actual_types[field.name] != expected_type:
                errors.append(
                    f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
                )
        if errors:
            raise SchemaError(f"{self._path(table)}: {'; '.join(errors)}")

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.source_name}.parquet"


class JdbcSource(Reader):
    """Reads database tables, such as the manual reassignment queue, over JDBC.

    `options` are passed to Spark's JDBC reader (`url`, `user`, etc.). A table whose first key
    column is a bigint is split into `partitions` key ranges and read in parallel.
    """

    def __init__(
        self, spark: SparkSession, options: Mapping[str, str], partitions: int = 32
    ):
        self.spark = spark
        self.options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **options}
        self.partitions = partitions

    def read(self, table: Table) -> DataFrame:
        schema = StructType.fromDDL(table.schema)
        reader = self._reader(
            dbtable=table.source_name, **self._key_ranges(table, schema)
        )
        return _apply_table_filter(reader.load().to(schema), table)

    def _key_ranges(self, table: Table, schema: StructType) -> dict[str, str]:
        if not table.key or schema[table.key[0]].dataType.simpleString() != "bigint":
            return {}
        key = table.key[0]
        bounds_query = (
            f"SELECT MIN({key}) AS low, MAX({key}) AS high FROM {table.source_name}"
        )
        lower_bound, upper_bound = self._reader(query=bounds_query).load().first()
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": key,
            "lowerBound": str(int(lower_bound)),
            "upperBound": str(int(upper_bound)),
            "numPartitions": str(self.partitions),
        }

    def _reader(self, **options: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options, **options)


def _apply_table_filter(df: DataFrame, table: Table) -> DataFrame:
    return df.where(table.selector) if table.selector else df
