"""File access for Python tasks, which use Arrow's file systems because Hadoop's are not available to them.

Arrow reads credentials from the executor environment rather than the cluster configuration. Input files are therefore
opened this way only on mounted directories and on stores whose schemes are listed in ``STREAMED_SCHEMES_SETTING``.
"""

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

STREAMED_SCHEMES_SETTING = "spark.partyframe.streamedSchemes"
URI = re.compile(
    r"(?P<store>[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)(?P<path>/.*)", re.DOTALL
)


def streamed_schemes(spark: SparkSession) -> list[str]:
    """Return the URI schemes of the stores that tasks list and stream directly."""
    return spark.conf.get(STREAMED_SCHEMES_SETTING, "file").split(",")


class FileSystemCache:
    """Accesses files by location from within a task, caching one connection per store."""

    def __init__(self) -> None:
        self._connect = cache(
            lambda store_uri: fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", store_uri) + "/"
            )
        )

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        store_uri, path = URI.match(location).groups()
        arrow_fs, root = self._connect(store_uri)
        return arrow_fs.open_input_file(root.rstrip("/") + path)

    def list(self, folder: str, recursive: bool) -> Iterator[dict]:
        """Yield the entries in ``folder``, or nothing if it is not a directory."""
        store_uri, path = URI.match(folder).groups()
        arrow_fs, root = self._connect(store_uri)
        root = root.rstrip("/")
        if arrow_fs.get_file_info(root + path).type != fs.FileType.Directory:
            return
        for entry in arrow_fs.get_file_info(
            fs.FileSelector(root + path, recursive=recursive)
        ):
            if entry.type in (fs.FileType.File, fs.FileType.Directory):
                yield {
                    "location": store_uri + entry.path.removeprefix(root),
                    "is_folder": not entry.is_file,
                    "file_bytes": entry.size,
                    "millis": (entry.mtime_ns or 0) // 1_000_000,
                }
