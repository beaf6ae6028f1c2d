"""Parse CSV files (RFC 4180) and validate them against a declared schema.

Spark's CSV source cannot read file contents stored in a column and is too lenient for validation: it accepts padded
and signed numbers and normalizes line endings inside quotes. This module instead parses with three regexes in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    col,
    concat,
    count,
    explode,
    get,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from partyframe.arrow import to_struct_type
from partyframe.functions.evaluation import evaluate_once
from partyframe.sources.csv_splits import (
    QUOTED_FIELD_PATTERN,
    RECORD_PATTERN,
    scan_records,
)
from partyframe.sources.files import is_listing
from partyframe.sources.local import collect_as_arrow
from partyframe.sources.scans import with_file_columns
from partyframe.sources.text import decode_text

# Candidate types for schema inference, in order of precedence.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp_ntz")
_FIELD_AND_COMMA = rf'({QUOTED_FIELD_PATTERN}|[^,"]*+),'


def parse_csv(files: DataFrame, schema: StructType | str) -> DataFrame:
    """Return one row per non-header record, with its raw text in ``record``. Fields are matched by position.

    Empty lines are skipped and empty fields become null. Records with the wrong field count, malformed quoting or a
    value that fails to cast get an ``error`` and null fields. Integers must be digits with an optional leading minus.
    Large files in a listing are split across tasks.
    """
    schema = to_struct_type(schema)
    if is_listing(files):
        raw_df = with_file_columns(scan_records(files)[1].drop("header"), files)
    else:
        raw_df = files.withColumn("records", extract_csv_records(col("content"))).drop(
            "content"
        )
    passthrough_cols = raw_df.drop("records").columns
    records_df = raw_df.select(*passthrough_cols, explode("records").alias("record"))
    validated_df = validate_csv(records_df, col("record"), schema, "_checked").select(
        *passthrough_cols, "record", "_checked.*"
    )
    return validated_df.select(*passthrough_cols, *schema.names, "record", "error")


class CsvFilesWithHeaders:
    """Reader for a listing of CSV files that resolves columns from each file's header."""

    def __init__(self, files: DataFrame) -> None:
        self._headers, self._records = scan_records(files)

    def names(self) -> list[str]:
        """Return all column names by earliest position, each repeated by its maximum count in any one header."""
        positions_df = (
            self._headers.select("header")
            .distinct()
            .select("header", posexplode(_split_fields(col("header"))))
        )
        counts_df = positions_df.groupBy("header", "col").agg(
            count("*").alias("times"), F.min("pos").alias("pos")
        )
        column_stats = collect_as_arrow(
            counts_df.groupBy("col").agg(
                F.max("times").alias("times"), F.min("pos").alias("pos")
            )
        )
        sorted_stats = column_stats.sort_by(
            [("pos", "ascending"), ("col", "ascending")]
        ).to_pylist()
        return [row["col"] for row in sorted_stats for _ in range(row["times"])]

    def parse(self, schema: StructType) -> DataFrame:
        """Return ``location``, ``record`` and the ``checked`` struct from :func:`validate_csv`.

        Columns are matched by exact name. Missing columns are null and extra columns are ignored. Duplicate names are
        matched in order of occurrence. Each record must have the same field count as its file's header.
        """
        header_names = col("names")
        schema_names = schema.names
        indices = transform(header_names, lambda _, index: index)

        def find_position(name: str, occurrence: int) -> Column:
            return get(
                F.filter(indices, lambda index: get(header_names, index) == name),
                occurrence,
            )

        positions = array(
            *(
                find_position(name, schema_names[:i].count(name))
                for i, name in enumerate(schema_names)
            )
        )
        with_header_df = self._records.withColumn("names", _split_fields(col("header")))
        with_header_df = with_header_df.select(
            "location",
            array_size(header_names).alias("width"),
            positions.alias("places"),
            "records",
        )
        records_df = with_header_df.withColumn("record", explode("records")).drop(
            "records"
        )
        layout = col("width"), [get("places", i) for i in range(len(schema_names))]
        return validate_csv(
            records_df, col("record"), schema, "checked", *layout
        ).select("location", "record", "checked")


def build_string_schema(names: Sequence[str]) -> StructType:
    """Build a schema with a string column for each name."""
    return StructType([StructField(name, StringType()) for name in names])


def infer_types(df: DataFrame) -> StructType:
    """Infer each string column as the first of ``INFERRED_TYPES`` matching all non-null values, or else string."""
    candidate_types = [DataType.fromDDL(ddl) for ddl in INFERRED_TYPES]
    renamed_df = df.toDF(*(f"_{i}" for i in range(len(df.columns))))

    def check_castable(text: Column) -> Column:
        return array(
            *(
                count(_convert(text, dtype)) == nullif(count(text), lit(0))
                for dtype in candidate_types
            )
        )

    cast_results = (
        renamed_df.agg(
            *(check_castable(col(name)) for name in renamed_df.columns)
        ).first()
        if renamed_df.columns
        else ()
    )
    column_types = (
        next(
            (
                dtype
                for dtype, is_castable in zip(candidate_types, flags)
                if is_castable
            ),
            StringType(),
        )
        for flags in cast_results
    )
    return StructType(list(map(StructField, df.columns, column_types)))


def extract_csv_records(content: Column) -> Column:
    """Return an array of raw record strings, excluding the header."""
    without_header = regexp_replace(
        decode_text(content), rf"\A(?:\r?\n)*+{RECORD_PATTERN}", ""
    )
    return array_remove(regexp_extract_all(without_header, lit(RECORD_PATTERN)), "")


def validate_csv(
    df: DataFrame,
    record: Column,
    schema: StructType,
    output_col: str,
    num_fields: Column | None = None,
    positions: Sequence[Column] | None = None,
) -> DataFrame:
    """Add the struct ``output_col`` containing each record's parsed fields or its validation ``error``.

    Records must have ``num_fields`` fields, with the schema's fields at ``positions``. Both default to the schema's.
    """
    num_fields = lit(len(schema)) if num_fields is None else num_fields
    raw_values = [
        nullif(get("_texts", position), lit(""))
        for position in positions or range(len(schema))
    ]
    typed_values = {
        f"_value_{i}": _convert(raw_values[i], field.dataType)
        for i, field in enumerate(schema)
    }
    error = (
        when(num_fields.isNull(), "broken quoting in the header")
        .when(col("_texts").isNull(), "broken quoting")
        .when(
            array_size("_texts") != num_fields,
            concat(lit("not "), num_fields, lit(" fields")),
        )
    )
    for field, raw_value, value_col in zip(schema, raw_values, typed_values):
        error = error.when(
            raw_value.isNotNull() & isnull(value_col),
            f"{field.name} is not a {field.dataType.simpleString()}",
        )

    validated_df = (
        df.withColumn("_texts", _split_fields(record))
        .withColumns(typed_values)
        .withColumn("_error", error)
    )
    fields = (
        when(isnull("_error"), col(value_col)).alias(field)
        for field, value_col in zip(schema.names, typed_values)
    )
    return validated_df.select(
        *df.columns,
        evaluate_once(struct(*fields, col("_error").alias("error"))).alias(output_col),
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if its quoting is malformed."""
    comma_terminated = concat(record, lit(","))
    fields = transform(
        regexp_extract_all(comma_terminated, lit(_FIELD_AND_COMMA)), _unquote
    )
    return when(~record.contains('"'), split(record, ",")).when(
        comma_terminated.rlike(rf"\A(?:{_FIELD_AND_COMMA})++\z"), fields
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _convert(text: Column, dtype: DataType) -> Column:
    value = text.try_cast(dtype)
    return (
        when(text.rlike(r"\A-?[0-9]+\z"), value)
        if isinstance(dtype, IntegralType)
        else value
    )
