"""Scan listed files with Spark's native readers, regardless of file name, on any file system the cluster supports.

Spark skips names that start with ``_`` or ``.``, fails on names with a colon, and decompresses files with a compression
suffix. Such files are mounted under safe aliases in a ViewFs mount table defined only in the options of a single scan.
They then get the same splitting, column pruning and filter pushdown as any other file.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, split_part, unhex, url_decode, when
from pyspark.sql.types import StructType

from partyframe.operators.joins import join_lookup
from partyframe.session import default_settings, parallelism
from partyframe.storage import filesystem

_SPECIAL_FILE_NAME_PATTERN = r"/[_.][^/]*\z|:[^/]*\z|\._COPYING_\z|(?i:\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd))\z"
_MOUNT_PREFIX = "viewfs://partyframe-"
# The default local file system looks for a checksum sidecar file, whose path it cannot build if the name has a colon.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Below this file size, looking up block locations costs more than data locality saves.
_SMALL_FILE_BYTES = 4 << 20


def scan(
    files: DataFrame,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read the files at each ``location`` in a single scan. As with any scan, the paths are held on the driver."""
    spark = files.sparkSession
    mount_uri = _MOUNT_PREFIX + uuid.uuid4().hex
    paths = []
    listing = files.select(
        "location", col("location").rlike(_SPECIAL_FILE_NAME_PATTERN), "file_bytes"
    ).toArrow()
    locations, special_name_flags, sizes = listing.to_pydict().values()
    for location, needs_alias in zip(locations, special_name_flags):
        if needs_alias:
            alias = location.encode().hex()
            link_key = f"fs.viewfs.mounttable.{mount_uri.removeprefix('viewfs://')}.link./{alias}"
            options |= {
                link_key: filesystem.as_uri(spark, location),
                **_NO_CHECKSUM_OPTIONS,
            }
        paths.append(
            filesystem.join(mount_uri, alias)
            if needs_alias
            else filesystem.escape_wildcards(location)
        )
    settings = {
        # Spark would otherwise launch one task per file just to get its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
        "spark.sql.sources.ignoreDataLocality": str(
            sum(sizes) < len(sizes) * _SMALL_FILE_BYTES
        ).lower(),
        # Disable Spark's file listing cache, since no other scan can reuse these entries.
        "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    }
    reader = spark.read.format(file_format).options(**options)
    # Send the paths to the JVM as one string. A list would need one Py4J call per path.
    java_paths = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils").split(
        "\0".join(paths), "\0"
    )
    with default_settings(spark, settings):
        return DataFrame(
            (reader if schema is None else reader.schema(schema))._jreader.load(
                java_paths
            ),
            spark,
        )


def uri_to_location(file_path: Column) -> Column:
    """Convert the URI Spark reports for a scanned file to its ``location``. A plus sign in the URI is literal."""
    return (
        when(
            file_path.startswith(_MOUNT_PREFIX),
            unhex(split_part(file_path, lit("/"), lit(4))).cast("string"),
        )
        .when(
            file_path.contains("%"),
            url_decode(replace(file_path, lit("+"), lit("%2B"))),
        )
        .otherwise(file_path)
    )


def select_with_location(scan_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each row's source file ``location``, followed by ``columns``."""
    return scan_df.select(
        uri_to_location(col("_metadata.file_path")).alias("location"), *columns
    )


def with_file_columns(df: DataFrame, files: DataFrame) -> DataFrame:
    """Join the file listing's columns to each row on ``location``, then drop the join key."""
    listing_df = files.drop("file_bytes")
    return (
        join_lookup(df, listing_df, ["location"], "left")
        .select(*listing_df.columns, *df.columns)
        .drop("location")
    )
