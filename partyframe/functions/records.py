"""Column expressions for nested records: structs containing arrays, maps and scalars."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    get,
    lit,
    map_entries,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType


def entries_to_map(entries: Column) -> Column:
    """Convert an array of ``(key, value)`` structs to a map, dropping null keys and keeping the last value per key.

    Keys are deduplicated by sorting, so the result does not depend on ``spark.sql.mapKeyDedupPolicy``.
    """

    def add_index(entry: Column, index: Column) -> Column:
        return struct(
            entry["key"].alias("key"),
            index.alias("place"),
            entry["value"].alias("value"),
        )

    def build_deduplicated_map(sorted_entries: Column) -> Column:
        deduplicated = F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                get(sorted_entries, i + 1)["key"]
            ),
        )
        return map_from_arrays(deduplicated["key"], deduplicated["value"])

    valid_entries = F.filter(
        transform(entries, add_index), lambda entry: entry["key"].isNotNull()
    )
    # Wrap the sorted entries in a single-element array so the sort runs once rather than once per entry.
    return transform(array(sort_array(valid_entries)), build_deduplicated_map)[0]


def leaves(record: Column, schema: StructType) -> Column:
    """Flatten a record into an array of ``(field, entry, leaf)`` string structs. Returns null for a null record.

    ``entry`` is the array index, the map key, or an empty string for a scalar.
    """
    per_field = [
        coalesce(_flatten_field(record[field.name], field), array()) for field in schema
    ]
    return when(record.isNotNull(), concat(*per_field))


def _flatten_field(value: Column, field: StructField) -> Column:
    def make_leaf(entry: Column, leaf_value: Column) -> Column:
        return struct(
            lit(field.name).alias("field"),
            entry.cast("string").alias("entry"),
            leaf_value.cast("string").alias("leaf"),
        )

    if isinstance(field.dataType, ArrayType):
        return transform(value, lambda element, index: make_leaf(index, element))
    if isinstance(field.dataType, MapType):
        return transform(
            map_entries(value), lambda entry: make_leaf(entry["key"], entry["value"])
        )
    return array(make_leaf(lit(""), value))
