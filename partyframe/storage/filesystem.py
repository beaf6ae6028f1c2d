"""Lightweight file operations built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject, get_java_class
from pyspark.sql import SparkSession

_WRITE_BYTES = 4 << 20
_LISTING_THREADS = 8
_FOLDERS_AT_ONCE = 64
_ENTRIES_PER_CALL = 20_000


def join(folder: str, *names: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string. One call per path would make a stream slower with each committed batch.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Recursively yield the location, size in bytes and modification time of every file, including hidden ones.

    Directories are listed concurrently in batches, and their entries are fetched from the JVM in pages.
    """
    fs, root = _resolve_hadoop_path(spark, folder)
    pending_dirs = [root.toString()] if fs.isDirectory(root) else []
    new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    new_buffer = getattr(spark._jvm, "scala.collection.mutable.ArrayBuffer")
    wrap_array = getattr(spark._jvm, "scala.Predef").genericWrapArray
    getters = [
        _status_getter(spark, name)
        for name in ("isDirectory", "getPath", "getLen", "getModificationTime")
    ]
    with ThreadPoolExecutor(_LISTING_THREADS) as pool:
        while pending_dirs:
            statuses, dir_batch = new_buffer(), [
                pending_dirs.pop() for _ in pending_dirs[-_FOLDERS_AT_ONCE:]
            ]
            for listing in pool.map(
                lambda location: wrap_array(fs.listStatus(new_path(location))),
                dir_batch,
            ):
                statuses.addAll(listing)
            for offset in range(0, statuses.size(), _ENTRIES_PER_CALL):
                page = statuses.slice(offset, offset + _ENTRIES_PER_CALL)
                columns = [
                    page.map(getter).mkString("\0").split("\0") for getter in getters
                ]
                for is_dir, location, size, mtime_ms in zip(*columns, strict=True):
                    if is_dir == "true":
                        pending_dirs.append(location)
                    else:
                        yield location, int(size), int(mtime_ms)


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a URI, percent-encoding any illegal characters."""
    return _resolve_hadoop_path(spark, path)[1].toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 text file with :func:`create_file`."""
    create_file(spark, path, text.encode())


def claim_marker(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to a marker file if none exists at ``path``, and return whether the marker matches ``text``."""
    if not exists(spark, path):
        create_text(spark, path, text)
    return read_text(spark, path) == text


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        for offset in range(0, len(content), _WRITE_BYTES):
            stream.write(bytearray(content[offset : offset + _WRITE_BYTES]))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def create_transient_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named temporary directory that is deleted when the application exits."""
    folder = join(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def _status_getter(spark: SparkSession, name: str) -> JavaObject:
    """Wrap a Hadoop ``FileStatus`` method as a Scala function, so the JVM can map it over many statuses in one call."""
    status_class = get_java_class(
        getattr(spark._jvm, "org.apache.hadoop.fs.FileStatus")
    )
    function_class = get_java_class(getattr(spark._jvm, "scala.Function1"))
    lookup = getattr(spark._jvm, "java.lang.invoke.MethodHandles").publicLookup()
    handle = lookup.unreflect(status_class.getMethod(name, None))
    return getattr(
        spark._jvm, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(function_class, handle)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
