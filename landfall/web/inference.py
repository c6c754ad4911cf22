"""Schema inference for flattened events, based on their JSON values.

The fill value is a string, so after filling, a single missing value turns the whole column into
a string column; `infer_daily_types` shows how often that happens. A typed load therefore infers
types from non-missing values, fills only string columns, and leaves other missing values null.

Type conversion must be lossless. A column that no type represents exactly is kept as JSON text.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions import json_tokens
from landfall.functions.expressions import (
    nested_literal,
    quoted,
    with_columns_computed_once,
)
from landfall.functions.times import folder_day
from landfall.operators.events import (
    STANDARD_COLUMNS,
    non_empty_text,
    with_texts,
    with_tokens,
)
from landfall.plans.web_columns import RAW_MESSAGE
from landfall.sinks.warehouse import Warehouse
from landfall.storage import Scratch

# A column's type is the one whose bitmask equals the bitwise OR of its values' masks. The double
# mask includes the bigint bit; any other mix of types falls back to string.
_TYPE_BITS = {
    "bigint": 1,
    "double": 3,
    "boolean": 4,
    "array": 8,
    "struct": 16,
    "string": 32,
}
_NESTED_TYPES = (ArrayType, StructType)

# Matches integers that may lose precision as a double.
_LONG_INTEGER = r"(?<![\d.])\d{16,}(?![\d.])"

# Table property listing the columns that default to string because they have no values yet.
_UNTYPED_COLUMNS_PROPERTY = "landfall.untyped_columns"


@dataclass(frozen=True)
class ValueTypes:
    """Inferred types of non-empty columns, and the names of columns that contain long integers."""

    types: Mapping[str, DataType]
    long_integers: frozenset[str] = frozenset()

    def __or__(self, other: "ValueTypes") -> "ValueTypes":
        widened_types = {
            name: widen_type(self.types.get(name, data_type), data_type)
            for name, data_type in other.types.items()
        }
        return ValueTypes(
            {**self.types, **widened_types}, self.long_integers | other.long_integers
        )

    def column_type(self, name: str) -> DataType:
        """Return the inferred type, or string if it risks precision loss or keys clash by case."""
        inferred_type = self.types.get(name, StringType())
        all_types = list(_walk_type(inferred_type))
        struct_field_names = (
            data_type.names
            for data_type in all_types
            if isinstance(data_type, StructType)
        )
        has_case_conflict = any(
            len(set(map(str.lower, names))) < len(names) for names in struct_field_names
        )
        may_lose_precision = name in self.long_integers and DoubleType() in all_types
        return (
            StringType() if has_case_conflict or may_lose_precision else inferred_type
        )


def infer_column_types(
    parsed: DataFrame, *group_by: str, after_fill: bool = False
) -> DataFrame:
    """Return the `inferred_type` of each `position` in `tokens` per group, or null if all empty."""
    token = F.col("token")
    type_mask = (
        F.when(json_tokens.is_empty(token), _TYPE_BITS["string"] if after_fill else 0)
        .when(token.startswith(" "), _TYPE_BITS["string"])
        .when(token.startswith("{"), _TYPE_BITS["struct"])
        .when(token.startswith("["), _TYPE_BITS["array"])
        .when(token == "true", _TYPE_BITS["boolean"])
        .when(
            token.contains(".") | token.try_cast("bigint").isNull(),
            _TYPE_BITS["double"],
        )
        .otherwise(_TYPE_BITS["bigint"])
    )
    type_names = nested_literal(
        {str(mask): name for name, mask in _TYPE_BITS.items()}, "map<string,string>"
    )
    combined_mask = F.bit_or(type_mask)
    inferred_type = F.when(
        combined_mask > 0,
        F.coalesce(type_names[combined_mask.cast("string")], F.lit("string")),
    )
    exploded = parsed.select(
        *group_by, F.posexplode("tokens").alias("position", "token")
    )
    has_long_integer = ~token.startswith(" ") & token.rlike(_LONG_INTEGER)
    return exploded.groupBy(*group_by, "position").agg(
        inferred_type.alias("inferred_type"),
        F.bool_or(has_long_integer).alias("has_long_integer"),
    )


def infer_daily_types(captures: DataFrame) -> DataFrame:
    """Infer each standard column's type per day and flag differences from the first day."""
    parsed = with_tokens(captures, STANDARD_COLUMNS.values())
    dated = with_columns_computed_once(parsed, slice_day=folder_day()).dropna(
        subset="slice_day"
    )
    first_type = F.first("inferred_type").over(
        Window.partitionBy("position").orderBy("slice_day")
    )
    return infer_column_types(dated, "slice_day", after_fill=True).select(
        "slice_day",
        nested_literal(list(STANDARD_COLUMNS), "array<string>")[
            F.col("position")
        ].alias("column_name"),
        "inferred_type",
        (F.col("inferred_type") != first_type).alias("differs_from_first"),
    )


def infer_value_types(parsed: DataFrame, column_names: Sequence[str]) -> ValueTypes:
    """Infer the types of the columns in `tokens` from all rows, including nested types."""
    type_rows = infer_column_types(parsed).collect()
    type_names = {
        column_names[position]: type_name
        for position, type_name, _ in type_rows
        if type_name
    }
    nested_columns = [
        name
        for name, type_name in type_names.items()
        if type_name in ("array", "struct")
    ]
    types = {
        name: DataType.fromDDL(type_names[name])
        for name in type_names.keys() - nested_columns
    }
    types |= (
        _infer_nested_types(parsed, column_names, nested_columns)
        if nested_columns
        else {}
    )
    return ValueTypes(
        types,
        frozenset(
            column_names[position]
            for position, _, has_long_integer in type_rows
            if has_long_integer
        ),
    )


def widen_type(left: DataType, right: DataType) -> DataType:
    """Return the narrowest common type of `left` and `right`."""
    if left == right:
        return left
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(widen_type(left.elementType, right.elementType))
    if isinstance(left, StructType) and isinstance(right, StructType):
        types = {field.name: field.dataType for field in left}
        for field in right:
            types[field.name] = widen_type(
                types.get(field.name, field.dataType), field.dataType
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )
    return StringType()


def widen_table(
    warehouse: Warehouse,
    table: str,
    column_keys: Mapping[str, str],
    inferred_types: ValueTypes,
    fill: str | None,
) -> StructType:
    """Create or widen the table to fit `inferred_types`, and return its schema.

    Columns whose type changes are recomputed from the raw messages, never from stored values.
    """
    if warehouse.exists(table):
        untyped_columns = json.loads(
            warehouse.properties(table).get(_UNTYPED_COLUMNS_PROPERTY, "[]")
        )
    else:
        fields = [
            StructField(name, inferred_types.column_type(name))
            for name in (*column_keys, RAW_MESSAGE)
        ]
        warehouse.create(table, StructType(fields))
        untyped_columns = list(column_keys)
    stored_types = {
        field.name.lower(): field.dataType for field in warehouse.schema(table)
    }
    merged_types = (
        ValueTypes(
            {
                name: stored_types[name.lower()]
                for name in column_keys
                if name not in untyped_columns
            }
        )
        | inferred_types
    )
    changed_columns = {
        name: key
        for name, key in column_keys.items()
        if merged_types.column_type(name) != stored_types[name.lower()]
    }

    def widen_columns(events: DataFrame) -> DataFrame:
        messages = events.select(
            F.struct("*").alias("event"), F.col(RAW_MESSAGE).alias("body")
        )
        target_types = merged_types | infer_value_types(
            with_tokens(messages, changed_columns.values()), list(changed_columns)
        )
        columns = {
            name.lower(): F.col(f"event.{quoted(name)}") for name in events.columns
        }
        for position, name in enumerate(changed_columns):
            text = F.col("texts")[position]
            columns[name.lower()] = cast_text(
                text, target_types.column_type(name), fill
            ).alias(name)
        return with_texts(messages, changed_columns.values()).select(*columns.values())

    if changed_columns:
        warehouse.rebuild(table, widen_columns, keep_old=False)
    still_untyped = sorted(column_keys.keys() - merged_types.types.keys())
    warehouse.set_properties(
        table, {_UNTYPED_COLUMNS_PROPERTY: json.dumps(still_untyped)}
    )
    return warehouse.schema(table)


def cast_text(text: Column, target_type: DataType, fill: str | None) -> Column:
    """Cast `text` to `target_type`. Nulls are replaced with `fill` only in string columns."""
    if target_type == StringType():
        return F.coalesce(text, F.lit(fill))
    return (
        F.from_json(text, target_type)
        if isinstance(target_type, _NESTED_TYPES)
        else text.cast(target_type)
    )


def _walk_type(data_type: DataType) -> Iterator[DataType]:
    yield data_type
    if isinstance(data_type, ArrayType):
        yield from _walk_type(data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _walk_type(field.dataType)


def _infer_nested_types(
    parsed: DataFrame, column_names: Sequence[str], nested_columns: Sequence[str]
) -> dict[str, DataType]:
    """Infer the schemas of array and struct columns using Spark's JSON reader."""
    json_fields = [
        F.concat(
            F.lit(f'"{name}":'),
            non_empty_text(F.col("tokens")[column_names.index(name)]),
        )
        for name in nested_columns
    ]
    json_line = F.concat(F.lit("{"), F.concat_ws(",", *json_fields), F.lit("}"))
    # Escape uppercase letters in strings, or the reader would merge keys that differ only in case.
    escape_pattern = r'\G((?:[^"A-Z^\\]|\\u....|\\.|"[^"]*+")*+)([A-Z^])'
    escaped_line = F.substr(
        F.regexp_replace(F.concat(F.lit('"'), json_line), escape_pattern, "$1^$2"),
        F.lit(2),
    )
    with Scratch(parsed.sparkSession, "nested_values") as scratch:
        parsed.select(escaped_line).write.text(scratch.path)
        schema = parsed.sparkSession.read.json(scratch.path).schema
    unescaped_schema = StructType.fromJson(
        json.loads(re.sub(r"\^(.)", r"\1", schema.json()))
    )
    return {field.name: field.dataType for field in unescaped_schema}
