"""Manage the catalog tables that the jobs write to."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from landfall.errors import ColumnMismatch, MissingTable
from landfall.functions.expressions import quoted
from landfall.storage import Folder, shared_root, unique_name

# Exceptions raised by a failed Spark job.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# The catalog lowercases table names and lists partition columns last; these store the originals.
_COLUMN_CASE_PROPERTY = "landfall.spelling"
_COLUMN_ORDER_PROPERTY = "landfall.column_order"

_RUN_ID_LENGTH = 12

_log = logging.getLogger(__name__)


class Warehouse:
    """Manage the tables of one database. Use `database.table` to refer to another database."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database in shared storage. It is not dropped automatically."""
        database = unique_name("warehouse")
        location = _sql_literal(f"{shared_root(spark)}/{database}")
        spark.sql(f"CREATE DATABASE {database} LOCATION {location}")
        return cls(spark, database)

    @property
    def is_lasting(self) -> bool:
        """Whether the catalog persists after this application ends."""
        return self.spark.conf.get("spark.sql.catalogImplementation") == "hive"

    def warn_unless_lasting(self) -> None:
        if not self.is_lasting:
            _log.warning(
                "the catalog is kept in memory and forgets its tables when this run ends; "
                "set spark.sql.catalogImplementation=hive to keep them"
            )

    def require(self, table: str) -> None:
        """Raise `MissingTable` unless a table with this name exists (case-sensitive)."""
        name = table.rpartition(".")[2]
        if not self.exists(table):
            raise MissingTable(f"table {table} does not exist")
        if name != name.lower() and name != self.properties(table).get(
            _COLUMN_CASE_PROPERTY
        ):
            raise MissingTable(f"table {table} does not exist, only {name.lower()}")

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def schema(self, table: str) -> StructType:
        if not self.exists(table):
            raise MissingTable(f"table {table} does not exist")
        return self.spark.table(self._name(table)).schema

    def read(self, table: str) -> DataFrame:
        """Refresh and read the table, so writes by streams or other applications are visible."""
        self.spark.catalog.refreshTable(self._name(table))
        return self.spark.table(self._name(table))

    def create(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        hive_format: bool = False,
    ) -> None:
        """Create an empty Parquet table if it does not exist."""
        provider = "hive OPTIONS (fileFormat 'parquet')" if hive_format else "parquet"
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
            if partition_by
            else ""
        )
        properties = {_COLUMN_CASE_PROPERTY: table.rpartition(".")[2]}
        if partition_by and schema.names[-len(partition_by) :] != list(partition_by):
            properties[_COLUMN_ORDER_PROPERTY] = json.dumps(schema.names)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema.toDDL()}) "
            f"USING {provider} {partitioning} TBLPROPERTIES ({_format_key_values(properties, _sql_literal)})"
        )

    def create_as(self, table: str, df: DataFrame) -> None:
        """Create a Parquet table from `df`. It becomes visible only after the write completes."""
        df.write.saveAsTable(self._name(table), "parquet")

    def align(self, table: str, df: DataFrame) -> DataFrame:
        """Rename and cast columns to the table's schema by position. Failed casts yield null."""
        target_schema = self.schema(table)
        source_schema = df.schema
        if len(target_schema) != len(source_schema):
            raise ColumnMismatch(
                f"{table} has {len(target_schema)} columns, the rows {len(source_schema)}"
            )
        casts = {
            target_field.name: F.col(quoted(target_field.name)).try_cast(
                target_field.dataType
            )
            for target_field, source_field in zip(target_schema, source_schema)
            if target_field.dataType != source_field.dataType
        }
        renamed_df = (
            df
            if source_schema.names == target_schema.names
            else df.toDF(*target_schema.names)
        )
        return renamed_df.withColumns(casts) if casts else renamed_df

    def append_by_position(self, table: str, df: DataFrame) -> None:
        self.align(table, df).write.insertInto(self._name(table))

    def overwrite_by_position(self, table: str, df: DataFrame) -> None:
        """Overwrite an existing table of any format, including all its partitions.

        `df` may read from the table itself. It is written in full to a staging table before being
        copied to the target, so a failure while computing it leaves the existing data intact.
        """
        df = self.align(table, df)
        staging_table = _sibling_table_name(table, "next")
        self.spark.sql(
            f"CREATE TABLE {self._name(staging_table)} LIKE {self._name(table)}"
        )
        try:
            df.write.insertInto(self._name(staging_table))
        except SPARK_ERRORS:
            self.spark.sql(f"DROP TABLE {self._name(staging_table)}")
            raise
        self._copy_over(table, staging_table, partial(self._overwrite, table, "static"))

    def append_by_name(self, table: str, df: DataFrame) -> None:
        """Append to a table with the same columns in any order, creating it if needed."""
        self.create(table, df.schema.toNullable())
        self._by_name(table, df).write.insertInto(self._name(table))

    def save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `df`, creating it if needed, and read it back."""
        write = (
            self.overwrite_by_position
            if self.exists(table)
            else self.append_by_position
        )
        self.create(table, df.schema.toNullable(), partition_by)
        write(table, self._by_name(table, df))
        return self.read(table).select(*map(quoted, df.columns))

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. This operation is idempotent."""
        self._overwrite(table, "dynamic", self._by_name(table, df))

    def compact(self, table: str) -> None:
        """Compact the small files left by frequent loads or streaming into a few large ones."""
        df = self.read(table).hint("rebalance", *self.partition_columns(table))
        self.overwrite_by_position(table, df)

    def truncate(self, table: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self._name(table)}")

    def write_aside(self, table: str, df: DataFrame, path: str) -> None:
        """Stage in a new folder the same files that appending `df` by name would produce."""
        df = self._by_name(table, df)
        staging_table = self._name(_sibling_table_name(table, "aside"))
        self.spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self._name(table)} LOCATION {_sql_literal(path)}"
        )
        try:
            df.write.insertInto(staging_table)
        finally:
            self.spark.sql(f"DROP TABLE {staging_table}")

    def folder(self, table: str) -> Folder:
        return Folder(self.spark, unquote(self._describe(table)["location"]))

    def stored_bytes(self, table: str) -> int:
        return self.folder(table).size()

    def declared_columns(self, table: str) -> list[str]:
        """Return column names in the order passed to `create`, falling back to catalog order."""
        catalog_order = self.schema(table).names
        declared_order = json.loads(
            self.properties(table).get(_COLUMN_ORDER_PROPERTY, "[]")
        )
        return (
            declared_order
            if sorted(declared_order) == sorted(catalog_order)
            else catalog_order
        )

    def partition_columns(self, table: str) -> list[str]:
        return self._describe(table).get("partition_columns", [])

    def partitions(self, table: str) -> list[dict[str, str]]:
        """Return each partition registered in the catalog as a column-to-value mapping."""
        paths = self.spark.sql(f"SHOW PARTITIONS {self._name(table)}").collect()
        return [partition_values(path) for (path,) in paths]

    def add_partitions(
        self, table: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        """Register partitions in the catalog. Each spec must include all partition columns."""
        if clauses := " ".join(map(_partition_clause, partitions)):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {clauses}"
            )

    def drop_partitions(
        self, table: str, partitions: Iterable[Mapping[str, str]]
    ) -> None:
        if clauses := ", ".join(map(_partition_clause, partitions)):
            self.spark.sql(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {clauses}")

    def properties(self, table: str) -> dict[str, str]:
        return self._describe(table).get("table_properties", {})

    def set_properties(self, table: str, properties: Mapping[str, str]) -> None:
        if pairs := _format_key_values(properties, _sql_literal):
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ({pairs})"
            )

    def rebuild(
        self,
        table: str,
        transform: Callable[[DataFrame], DataFrame],
        keep_old: bool = True,
    ) -> str | None:
        """Rebuild a table by applying `transform`, which may change its schema.

        A new managed table with the same format, partitioning and properties is fully written
        before it replaces the original. With `keep_old`, keep a backup and return its name.
        """
        metadata = self._describe(table)
        staging_table = _sibling_table_name(table, "next")

        def write_table(name: str, df: DataFrame) -> None:
            partition_by = metadata.get("partition_columns")
            df.write.saveAsTable(
                self._name(name), metadata["provider"], "overwrite", partition_by
            )
            self.set_properties(name, metadata.get("table_properties", {}))

        write_table(staging_table, transform(self.read(table)))
        if keep_old:
            return self._swap(table, staging_table)
        self._copy_over(table, staging_table, partial(write_table, table))
        return None

    def recover(self, table: str) -> None:
        """Promote the staging table if a crash during `rebuild` left the table missing."""
        database, _, name = table.rpartition(".")
        if not self.exists(table):
            pattern = _sql_literal(f"{name}_next_{'[0-9a-f]' * _RUN_ID_LENGTH}")
            tables_df = self.spark.sql(
                f"SHOW TABLES IN {quoted(database or self.database)} {pattern}"
            )
            for staging_table in tables_df.take(1):
                self._swap(
                    table, f"{staging_table.namespace}.{staging_table.tableName}"
                )

    def _copy_over(
        self, table: str, staging_table: str, copy: Callable[[DataFrame], None]
    ) -> None:
        """Copy from the staging table. A failed copy may lose rows, so swap it in on failure."""
        try:
            copy(self.read(staging_table))
        except SPARK_ERRORS:
            _log.exception(
                "%s could not be overwritten and is replaced by a new table", table
            )
            self._swap(table, staging_table)
        else:
            self.spark.sql(f"DROP TABLE {self._name(staging_table)}")

    def _swap(self, table: str, staging_table: str) -> str:
        backup_table = _sibling_table_name(table, "before")
        renames = [(staging_table, table)]
        if self.exists(table):
            self.set_properties(staging_table, self.properties(table))
            renames.insert(0, (table, backup_table))
        for old, new in renames:
            self.spark.sql(f"ALTER TABLE {self._name(old)} RENAME TO {self._name(new)}")
            if self.partition_columns(new):
                self.spark.sql(f"REPAIR TABLE {self._name(new)} SYNC PARTITIONS")
        return backup_table

    def _name(self, table: str) -> str:
        parts = table.split(".") if "." in table else [self.database, table]
        return ".".join(map(quoted, parts))

    def _describe(self, table: str) -> dict:
        description = self.spark.sql(f"DESCRIBE EXTENDED {self._name(table)} AS JSON")
        return json.loads(description.collect()[0][0])

    def _by_name(self, table: str, df: DataFrame) -> DataFrame:
        target_columns = self.schema(table).names
        validate_column_names(table, target_columns, df.columns)
        return (
            df
            if df.columns == target_columns
            else df.selectExpr(*map(quoted, target_columns))
        )

    def _overwrite(self, table: str, partition_mode: str, df: DataFrame) -> None:
        """Run INSERT OVERWRITE with an explicit partition mode, overriding the session config."""
        metadata = self._describe(table)
        is_hive = metadata.get("provider") == "hive"
        if is_hive and metadata.get("partition_columns") and partition_mode == "static":
            # Hive-format tables ignore the mode and keep partitions that receive no rows.
            self.drop_partitions(table, self.partitions(table))
        target = (
            f"{self._name(table)} WITH (partitionOverwriteMode = '{partition_mode}')"
        )
        df.sparkSession.sql(
            f"INSERT OVERWRITE {target} SELECT * FROM {{rows}}", rows=df
        )


def validate_column_names(
    table: str, expected: Iterable[str], actual: Iterable[str]
) -> None:
    """Raise `ColumnMismatch` unless the column names match, ignoring order and case."""
    unmatched = {name.lower() for name in expected} ^ {name.lower() for name in actual}
    if unmatched:
        raise ColumnMismatch(
            f"{table} and the rows differ in columns {sorted(unmatched)}"
        )


def build_string_schema(columns: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in columns])


def partition_values(path: str) -> dict[str, str]:
    """Parse a partition path, such as `hub=cdc/slice_day=2024-01-31`, into values by column."""
    return dict(map(unquote, segment.split("=")) for segment in path.split("/"))


def _sibling_table_name(table: str, role: str) -> str:
    return f"{table}_{role}_{uuid.uuid4().hex[:_RUN_ID_LENGTH]}"


def _partition_clause(values: Mapping[str, str]) -> str:
    return f"PARTITION ({_format_key_values(values, quoted)})"


def _format_key_values(
    values: Mapping[str, str], format_key: Callable[[str], str]
) -> str:
    return ", ".join(
        f"{format_key(key)} = {_sql_literal(value)}" for key, value in values.items()
    )


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
