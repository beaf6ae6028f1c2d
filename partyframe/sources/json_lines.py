"""JSON Lines parsing, schema validation and schema inference."""

import json
import re
from collections.abc import Mapping
from itertools import pairwise
from typing import NoReturn

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    create_map,
    isnull,
    left,
    lit,
    schema_of_variant,
    size,
    sort_array,
    struct,
    to_json,
    to_variant_object,
    try_element_at,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from partyframe.arrow import to_struct_type, to_numpy
from partyframe.functions.evaluation import evaluate_once
from partyframe.sources.text import split_lines

# Maps a value's first character to its JSON type. Anything else is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "[": "array",
    "{": "object",
}
# Integers that may overflow 64 bits, and the types Spark parses them as, which are indistinguishable from floats.
_LONG_INTEGER = r":\s*-?[0-9]{19}"
_BLURRED_TYPE = r"DOUBLE|DECIMAL\([0-9]{2},0\)"
# JSON tokens: strings (s), other scalars (v), and any other character, which is either structural or invalid.
_TOKEN = re.compile(
    r'(?P<s>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<v>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)|[^ \t\r\n]"
)
_CONTAINER = re.compile(r"\{(?:s:[sv](?:,s:[sv])*+)?\}|\[(?:[sv](?:,[sv])*+)?\]")


def split_json_lines(files: DataFrame) -> DataFrame:
    """Split files on line feeds only, since JSON treats a carriage return as whitespace."""
    return split_lines(files, line_feed_only=True)


def is_non_blank(line: Column) -> Column:
    """Return whether a line contains a non-whitespace character."""
    return line.rlike(r"(?U)\S")


def parse_json(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each non-blank ``line`` into a row, keeping its raw text in ``record``.

    Each line must be a single JSON object. Declared fields that are null or missing become null, and undeclared fields
    are ignored regardless of size or nesting depth. JSON types are not coerced, so neither ``64.0`` nor ``"77"`` is a
    valid integer. An invalid line produces a row with an ``error`` and null fields.
    """
    schema = to_struct_type(schema)
    passthrough_columns = lines.drop("line").columns
    validated = validate_json(
        lines.filter(is_non_blank(col("line"))), col("line"), schema, "_checked"
    )
    validated = validated.select(
        *passthrough_columns, col("line").alias("record"), "_checked.*"
    )
    return validated.select(*passthrough_columns, *schema.names, "record", "error")


def validate_json(
    df: DataFrame, line: Column, schema: StructType, name: str
) -> DataFrame:
    """Add a struct column ``name`` containing the declared fields of each ``line``, or its validation ``error``.

    Spark's parser rejects some valid JSON: very long numbers or strings, deep nesting and duplicate keys. Only rejected
    lines fall back to a Python parser without these limits, which reduces the valid ones to a form Spark can read.
    """
    is_string = {field.name: isinstance(field.dataType, StringType) for field in schema}

    @arrow_udf("line string, texts map<string, string>")
    def project_fields(rejected: pa.Array) -> pa.Array:
        arrow_type = pa.struct(
            {"line": pa.string(), "texts": pa.map_(pa.string(), pa.string())}
        )
        return pa.array(
            [
                text and _project_declared_fields(text, is_string)
                for text in to_numpy(rejected)
            ],
            arrow_type,
        )

    first_pass = df.withColumn("_list", _parse_with_sentinel(line)).withColumn(
        "_object", _extract_single_object("_list", line)
    )
    projected = first_pass.withColumn(
        "_cut", project_fields(when(isnull("_object") & line.contains("}"), line))
    )
    parsed = projected.withColumn(
        "_object", coalesce("_object", try_parse_json(col("_cut.line")))
    )

    variants = {}
    types = {}
    values = {}
    error = when(isnull("_object"), "not one JSON object")
    for index, field in enumerate(schema):
        raw_col, type_col, value_col = (
            f"_raw_{index}",
            f"_kind_{index}",
            f"_value_{index}",
        )
        variants[raw_col] = try_variant_get("_object", f"$['{field.name}']", "variant")
        types[type_col] = schema_of_variant(raw_col)
        values[value_col] = when(
            _is_compatible_type(col(type_col), field.dataType),
            col(raw_col).try_cast(field.dataType),
        )
        if is_string[field.name]:
            values[value_col] = coalesce(
                values[value_col], try_element_at("_cut.texts", lit(field.name))
            )
        is_type_mismatch = isnull(value_col) & (col(type_col) != "VOID")
        error = error.when(
            is_type_mismatch, f"{field.name} is not a {field.dataType.simpleString()}"
        )

    validated = (
        parsed.withColumns(variants)
        .withColumns(types)
        .withColumns(values)
        .withColumn("_error", error)
    )
    fields = (
        when(isnull("_error"), col(value_col)).alias(field)
        for field, value_col in zip(schema.names, values)
    )
    return validated.select(
        *df.columns,
        evaluate_once(struct(*fields, col("_error").alias("error"))).alias(name),
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer the type of each top-level field from all lines that are JSON objects, without sampling.

    ``inferred_type`` is the type shared by the field's non-null values, ``float`` for a mix of integers and floats,
    ``mixed`` for any other mix, and ``null`` if it has no non-null values. ``num_present`` counts the objects that
    contain the field and ``num_null`` those where it is null. Lines are parsed in the JVM, with a Python fallback for
    those that Spark's parser rejects or would assign the wrong type.
    """
    type_counts = (
        _extract_field_types(lines)
        .groupBy("field_name", "kind")
        .agg(count("*").alias("objects"))
    )
    is_null = col("kind") == "null"
    json_types = col("kinds")
    field_stats = type_counts.groupBy("field_name").agg(
        sort_array(collect_set(when(~is_null, col("kind")))).alias("kinds"),
        F.sum("objects").alias("num_present"),
        F.sum(when(is_null, col("objects")).otherwise(0)).alias("num_null"),
    )
    inferred_type = (
        when(size(json_types) == 0, "null")
        .when(size(json_types) == 1, json_types[0])
        .when(json_types == lit(["float", "integer"]), "float")
        .otherwise("mixed")
    )
    return field_stats.select(
        "field_name", inferred_type.alias("inferred_type"), "num_present", "num_null"
    )


def _parse_with_sentinel(line: Column) -> Column:
    """Parse a line inside an array with its hash as a trailing sentinel, as Spark ignores text after the first value."""
    return try_parse_json(
        concat(lit("["), line, lit(","), xxhash64(line).cast("string"), lit("]"))
    )


def _extract_single_object(parsed_col: str, line: Column) -> Column:
    """Return the line's JSON object, or null. The line was a single value only if the sentinel is the second element."""
    is_object = line.rlike(r"\A\s*\{") & (
        try_variant_get(parsed_col, "$[1]", "bigint") == xxhash64(line)
    )
    return when(is_object, try_variant_get(parsed_col, "$[0]", "variant"))


def _extract_field_types(lines: DataFrame) -> DataFrame:
    """Return the ``field_name`` and JSON type (``kind``) of each member of every line that is a single object."""

    @arrow_udf("array<struct<name: string, kind: string>>")
    def infer_types(fallback_lines: pa.Array) -> pa.Array:
        arrow_type = pa.list_(pa.struct({"name": pa.string(), "kind": pa.string()}))
        return pa.array(
            [text and _parse_field_types(text) for text in to_numpy(fallback_lines)],
            arrow_type,
        )

    line, obj = col("line"), col("_object")
    parsed = lines.select(line, _parse_with_sentinel(line).alias("_list")).withColumn(
        "_object", _extract_single_object("_list", line)
    )
    is_ambiguous = line.rlike(_LONG_INTEGER) & schema_of_variant(obj).rlike(
        _BLURRED_TYPE
    )
    parsed = parsed.withColumn(
        "_known",
        infer_types(when((obj.isNull() & line.contains("}")) | is_ambiguous, line)),
    )
    # Exploded object members have a key. Results from the Python fallback are array elements, so their key is null.
    combined = parsed.select(
        coalesce(to_variant_object("_known"), obj).alias("_object")
    )
    members = combined.lateralJoin(lines.sparkSession.tvf.variant_explode(obj.outer()))

    type_map = create_map(
        *(lit(item) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for item in pair)
    )
    numeric_type = when(schema_of_variant("value") == "BIGINT", "integer").otherwise(
        "float"
    )
    json_type = coalesce(
        try_element_at(type_map, left(to_json("value"), lit(1))), numeric_type
    )
    name, fallback_type = (
        variant_get("value", f"$.{field}", "string") for field in ("name", "kind")
    )
    return members.select(
        coalesce("key", name).alias("field_name"),
        when(isnull("key"), fallback_type).otherwise(json_type).alias("kind"),
    )


def _parse_field_types(line: str) -> list[tuple[bytes, str]]:
    return [
        (
            name.encode(errors="replace"),
            _JSON_TYPE_BY_FIRST_CHAR.get(raw[0])
            or ("integer" if raw.lstrip("-").isdigit() else "float"),
        )
        for name, raw in (_parse_members(line) or {}).items()
    ]


def _parse_members(line: str) -> dict[str, str] | None:
    """Return the raw JSON text of each top-level field, or None if the line is not a single object.

    Duplicate keys keep their last value. There is no limit on length or nesting depth.
    """
    stack, delimiter_offsets = [[]], []
    for token in _TOKEN.finditer(line):
        token_type = token.lastgroup or token[0]
        if not token.lastgroup and token_type not in "{}[],:":
            return None
        if token_type in "{[":
            stack.append([])
        stack[-1].append(token_type)
        if len(stack) == 2 and not token.lastgroup:
            delimiter_offsets.append(token.start())
        if token_type in "}]":
            if not _CONTAINER.fullmatch("".join(stack.pop())):
                return None
            stack[-1].append("v")
    if stack != [["v"]] or not delimiter_offsets or line[delimiter_offsets[0]] != "{":
        return None
    parts = [
        line[start + 1 : stop].strip() for start, stop in pairwise(delimiter_offsets)
    ]
    return dict(zip(map(json.loads, parts[:-1:2]), parts[1::2]))


def _project_declared_fields(
    line: str, is_string: Mapping[str, bool]
) -> tuple[str, dict[str, bytes]] | None:
    """Return a line's declared fields as a JSON object, with string fields decoded and returned separately.

    Returns None if the line is not a single object.
    """
    if (members := _parse_members(line)) is None:
        return None
    members = {name: raw for name, raw in members.items() if name in is_string}
    strings = {
        name: json.loads(raw)
        for name, raw in members.items()
        if is_string[name] and raw.startswith('"')
    }
    remaining_json = ",".join(
        f"{json.dumps(name)}:{raw}"
        for name, raw in members.items()
        if name not in strings
    )
    return f"{{{remaining_json}}}", {
        name: text.encode(errors="replace") for name, text in strings.items()
    }


def _is_compatible_type(actual_type: Column, declared_type: DataType) -> Column:
    """Return whether a variant that Spark parsed as ``actual_type`` can be read as ``declared_type``."""
    if isinstance(declared_type, IntegralType):
        return actual_type == "BIGINT"
    if isinstance(declared_type, NumericType):
        return actual_type.isin("BIGINT", "DOUBLE") | actual_type.startswith("DECIMAL")
    if isinstance(declared_type, StringType | BooleanType):
        return actual_type == declared_type.simpleString().upper()
    return lit(True)


def refuse_constant(name: str) -> NoReturn:
    """Reject ``NaN`` and ``Infinity`` when used as the ``parse_constant`` hook of Python's JSON parser."""
    raise ValueError(f"{name} is not JSON")
