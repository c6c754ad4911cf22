"""Test data builders for capture rows. All test messages are synthetic."""

import json
from datetime import datetime
from itertools import count

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.plans.feeds import Feed
from landfall.plans.slices import Hub
from landfall.sinks.warehouse import Warehouse
from landfall.sources.captures import CAPTURE_SCHEMA

HUB = Hub("landing", "dbchanges")
ORDERS = Feed(
    "shop.orders", "order_image", ("ID", "STATUS", "DUE"), business_date="DUE"
)
SHOPS = Feed("shop.shops", "shop_image", ("ID", "NAME"), feed_no=1)

_sequence_numbers = count(1)


def make_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def captures(spark: SparkSession, rows: list[tuple | str | bytes | None]) -> DataFrame:
    """Create a capture DataFrame from `make_capture` tuples or raw message bodies."""
    capture_rows = [
        row if isinstance(row, tuple) else make_capture(row) for row in rows
    ]
    return make_df(spark, capture_rows, CAPTURE_SCHEMA)


def make_capture(
    body: str | bytes | None,
    enqueued_at: str = "2024-01-31 10:00:00",
    partition: int = 0,
    sequence_number: int | None = None,
    hub: Hub = HUB,
) -> tuple:
    timestamp = datetime.fromisoformat(enqueued_at)
    sequence = next(_sequence_numbers) if sequence_number is None else sequence_number
    path = f"{hub.namespace}/{hub.entity}/{partition}/{timestamp:%Y/%m/%d/%H/%M/%S}"
    body_bytes = body.encode() if isinstance(body, str) else body
    return (
        sequence,
        partition,
        str(sequence * 100),
        format_enqueue_time(timestamp),
        None,
        path,
        body_bytes,
    )


def format_enqueue_time(timestamp: datetime) -> str:
    return f"{timestamp.month}/{timestamp.day}/{timestamp.year} {(timestamp.hour - 1) % 12 + 1}:{timestamp:%M:%S %p}"


def make_change(
    table: str, operation: str | None, data: dict, before=None, **headers
) -> str:
    message = {
        "data": {**data, "schema_table": table},
        "beforeData": before,
        "headers": {"operation": operation, **headers},
    }
    return json.dumps({"message": message}, ensure_ascii=False)


def order(
    operation: str, key, due="2024-01-01", was_due=None, status="NEW", **headers
) -> str:
    before = (
        {"ID": key, "STATUS": "OLD", "DUE": was_due or due}
        if operation == "UPDATE"
        else None
    )
    data = {"ID": key, "STATUS": status, "DUE": due}
    return make_change("Shop.Orders", operation, data, before, **headers)


def make_shop_change(operation: str, key, name="corner") -> str:
    return make_change("shop.shops", operation, {"ID": key, "NAME": name})


def build_feed_config_json(*feeds: Feed) -> str:
    entries = [
        {
            "sourceTableName": feed.source_table,
            "targetSourceImageTable": feed.target_table,
            "isBusinessDateUpdatePossible": feed.business_date is not None,
            "schema": [
                {"columnName": name, "isBusinessDate": name == feed.business_date}
                for name in feed.columns
            ],
        }
        for feed in feeds
    ]
    return json.dumps({"feedList": [{"feed": entry} for entry in entries]}, indent=2)


def get_sorted_column_values(df: DataFrame, column_name: str) -> list:
    """Return a column's values, sorted with nulls first."""
    values = [value for (value,) in df.select(column_name).collect()]
    return sorted(values, key=lambda value: (value is not None, value))


def list_table_names(warehouse: Warehouse) -> list[str]:
    return get_sorted_column_values(
        warehouse.spark.sql(f"SHOW TABLES IN {warehouse.database}"), "tableName"
    )


def with_read_counter(captures_df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same capture rows and an accumulator that counts `body` reads across all jobs."""
    read_counter = captures_df.sparkSession.sparkContext.accumulator(0)

    def count_read(body):
        read_counter.add(1)
        return body

    return (
        captures_df.withColumn("body", F.udf(count_read, "binary")("body")),
        read_counter,
    )
