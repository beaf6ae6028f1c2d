"""Read UTF-8 text as one row per line.

A leading byte order mark is dropped and each invalid byte sequence becomes U+FFFD. Lines are never trimmed or
truncated, and a trailing line terminator does not produce an extra empty line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
)

from partyframe.sources.files import is_listing
from partyframe.sources.scans import select_with_location, scan, with_file_columns

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_LINE = r"(?!\z)([^\r\n]*+)(?:\r\n?|\n)?"
_LINE_UP_TO_LINE_FEED = r"(?!\z)([^\n]*+)\n?"


def decode_text(content: Column) -> Column:
    """Decode file content as UTF-8 and strip any leading byte order mark."""
    return regexp_replace(
        make_valid_utf8(content.cast("string")), rf"\A{BYTE_ORDER_MARK}", ""
    )


def extract_lines(content: Column, line_feed_only: bool = False) -> Column:
    """Split file content into lines on LF, CRLF or CR, or only on LF if ``line_feed_only`` is set."""
    return regexp_extract_all(
        decode_text(content), lit(_LINE_UP_TO_LINE_FEED if line_feed_only else _LINE)
    )


def split_lines(files: DataFrame, line_feed_only: bool = False) -> DataFrame:
    """Explode each file into one row per ``line``."""
    if is_listing(files):
        return with_file_columns(scan_lines(files, line_feed_only), files)
    return files.withColumn(
        "line", explode(extract_lines(col("content"), line_feed_only))
    ).drop("content")


def scan_lines(files: DataFrame, line_feed_only: bool = False) -> DataFrame:
    """Read listed files as ``location`` and ``line`` with Spark's text reader, which splits large files over tasks."""
    scan_df = scan(
        files, "text", "value string", **{"lineSep": "\n"} if line_feed_only else {}
    )
    return select_with_location(scan_df, make_valid_utf8("value").alias("line"))
