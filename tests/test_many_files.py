"""Tests for the cost of listing and reading many small files on a filesystem accessible only via Hadoop configuration."""

import uuid

import pytest

from partyframe.jobs import landing_collect
from partyframe.sources.files import read_folder
from partyframe.storage import filesystem
from tests.file_builders import write_landing_file
from tests.support import assert_same_rows

CONTENTS = {f"party {i % 3}/{i}.bin": b"%d" % i for i in range(3000)}


def mount_folder(spark, folder):
    mount_table = f"store-{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", folder.as_uri()
    )
    return f"viewfs://{mount_table}/in"


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("backing")
    for path, content in CONTENTS.items():
        write_landing_file(folder, path, content)
    return mount_folder(spark, folder)


def test_read_folder_avoids_per_file_jvm_calls(spark, landing, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith(("c\n", "a\n")))
        return original_send_command(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", spy_send_command)
        files = read_folder(spark, landing)
    assert 0 < sum(calls) < len(CONTENTS)
    assert_same_rows(files.select("path", "content"), CONTENTS.items())


def test_small_files_are_compacted(spark, landing, output):
    compacted = landing_collect.run(spark, landing, output)
    assert len(compacted.inputFiles()) <= spark.sparkContext.defaultParallelism + 8
    assert_same_rows(compacted.select("path", "content"), CONTENTS.items())


def test_paginated_walk_lists_each_file_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filesystem, "_FOLDERS_AT_ONCE", 2)
    monkeypatch.setattr(filesystem, "_ENTRIES_PER_CALL", 3)
    names = ["_a", ".b", "c, [d] ", "100% \xe9", "line\nbreak"]
    paths = [
        f"{outer}/{inner}/{name}"
        for outer in names
        for inner in names[:2]
        for name in names
    ]
    file_stats = {
        path: write_landing_file(tmp_path, path, b"x" * size).stat()
        for size, path in enumerate(paths)
    }
    (tmp_path / "empty").mkdir()
    uri = mount_folder(spark, tmp_path)
    expected = [
        (f"{uri}/{path}", stat.st_size, stat.st_mtime_ns // 10**6)
        for path, stat in file_stats.items()
    ]
    assert_same_rows(filesystem.walk(spark, uri), expected)
