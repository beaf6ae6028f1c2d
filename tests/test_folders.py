"""Tests for reading delivered files from real folders and loading them incrementally."""

import io
import json
import math
import os
from datetime import UTC
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from partyframe.jobs import (
    bulk_import,
    file_import,
    sample_ingest,
    score_ingest,
    training,
)
from partyframe.plans import files as queries
from partyframe.sources.decoding import describe_files
from partyframe.sources.files import (
    list_folder,
    read_folder,
    select_files,
    filter_by_suffix,
)
from partyframe.sources.json_lines import split_json_lines
from partyframe.sources.tables import load_table, read_paths
from partyframe.sources.text import scan_lines, split_lines
from partyframe.storage.party_store import read_party
from partyframe.storage.tables import StoredTable
from tests.awkward_tables import write_table
from tests.file_builders import (
    write_landing_file,
    example,
    framed,
    build_parquet_file,
    build_tar_file,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    override_split_size,
)

SPECIAL_CHARS_PATH = "scores/100% [sure]/a+b {1}%20\xe9.csv"


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return (
        load_table(spark, awkward_dir, "party_files")
        .filter("path != 'logs'")
        .drop("party_id")
    )


@pytest.fixture(scope="module")
def landing(awkward_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing") / "drop box [1]"
    for row in read_rows(awkward_dir, "party_files"):
        if row["path"] != "logs":
            mtime = row["modified_at"].replace(tzinfo=UTC).timestamp()
            os.utime(
                write_landing_file(folder, row["path"], row["content"]), (mtime, mtime)
            )
    return str(folder)


def test_folder_read_matches_table_including_empty_files(spark, landing, table):
    assert_same_rows(read_folder(spark, landing), table.collect())
    inventory = describe_files(list_folder(spark, landing))
    assert_same_rows(inventory, describe_files(table).drop("content").collect())


@pytest.mark.parametrize(
    "selectors",
    [
        queries.PATH_SELECTORS,
        ["logs/a/", "logs/", "images/a/1.png", "absent/"],
        ["absent/*"],
    ],
)
def test_selectors_match_same_files_in_folder_and_table(
    spark, landing, table, selectors
):
    assert_same_rows(
        read_folder(spark, landing, selectors), select_files(table, selectors).collect()
    )


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    write_landing_file(tmp_path, "a/small.csv", b"x")
    excluded_file = write_landing_file(tmp_path, "a/gone.bin", b"y")
    files = read_folder(spark, str(tmp_path))
    excluded_file.unlink()
    assert [row.content for row in filter_by_suffix(files, ".csv").collect()] == [b"x"]


def test_selector_accepts_uri_outside_folder(spark, landing, tmp_path):
    write_landing_file(tmp_path, "other/x.bin", b"x")
    selected_df = read_folder(
        spark, landing, [f"file://{tmp_path}/*/*.bin", "images/a/1.png"]
    )
    assert {row.path for row in selected_df.collect()} == {
        f"file:{tmp_path}/other/x.bin",
        "images/a/1.png",
    }


def test_split_read_returns_same_lines_as_whole_file_read(
    spark, awkward_dir, landing, table
):
    logs_df = queries.read_text_lines(spark, awkward_dir)
    json_df = split_json_lines(filter_by_suffix(table, ".jsonl"))
    expected = (logs_df.collect(), json_df.collect())
    files = list_folder(spark, landing)
    with override_split_size(spark, 50):
        assert_same_rows(
            split_lines(filter_by_suffix(files, ".txt")).drop("modified_at"),
            expected[0],
        )
        assert_same_rows(
            split_json_lines(filter_by_suffix(files, ".jsonl")), expected[1]
        )


@pytest.mark.parametrize("line_feed_only", [False, True])
def test_split_read_of_random_text_matches_whole_file_read(
    spark, tmp_path, line_feed_only
):
    rng = Random(0)
    tokens = [b"a", b"\r", b"\n", b"\r\n", "\ufeff".encode(), b"\xc3"]
    for length in range(60):
        write_landing_file(
            tmp_path, f"{length}.txt", b"".join(rng.choices(tokens, k=length))
        )
    files = list_folder(spark, str(tmp_path))
    unsplit = split_lines(read_folder(spark, str(tmp_path)), line_feed_only)
    assert_same_rows(split_lines(files, line_feed_only), expected := unsplit.collect())
    lines = scan_lines(files, line_feed_only).coalesce(4)
    with override_split_size(spark, 2):
        assert_same_rows(
            lines, [(f"file:{tmp_path}/{row.path}", row.line) for row in expected]
        )


def build_parquet_with_row_groups(scores):
    sink = io.BytesIO()
    pq.write_table(pa.table({"score": scores}), sink, row_group_size=1)
    return sink.getvalue()


@pytest.mark.parametrize("piece_bytes", [20, 10**6])
def test_ingest_is_independent_of_file_size_and_name(
    spark, tmp_path, output, piece_bytes
):
    # Simulate corruption by overwriting the first bytes of the second of three row groups.
    intact = build_parquet_with_row_groups([1, 2, 3])
    offset = (
        pq.read_metadata(pa.BufferReader(intact))
        .row_group(1)
        .column(0)
        .dictionary_page_offset
    )
    special_paths = [
        "_acme/a.csv",
        "x/_b.csv",
        "x/.c.csv",
        "x/y/z/2025-03-04T10:00.csv",
    ]
    contents = {
        "whole.parquet": intact,
        "damaged.parquet": intact[:offset] + b"\xff" * 8 + intact[offset + 8 :],
        "other case.parquet": build_parquet_file(Score=[90]),
        "no rows.parquet": build_parquet_file(score=pa.array([], pa.int64())),
        "quote.csv": b'h\n,"x,4\n,,5\n,,6\n',
        "lines.jsonl": b'{"score": 7}\n{"score"\n\n{"score": 8}',
        **dict.fromkeys(special_paths, b"h\n,,9"),
    }
    for path, content in contents.items():
        write_landing_file(tmp_path / "landing", path, content)
    loaded = score_ingest.run(
        spark, str(tmp_path / "landing"), output, piece_bytes=piece_bytes
    )
    valid = {
        "whole.parquet": [1, 2, 3],
        "other case.parquet": [None],
        "quote.csv": [5, 6],
        "lines.jsonl": [7, 8],
    }
    valid |= dict.fromkeys(special_paths, [9])
    assert_same_rows(
        loaded.select("path", "score"),
        [(path, score) for path in valid for score in valid[path]],
    )
    quarantined = score_ingest.read_quarantine(spark, output).select("path")
    assert_same_rows(quarantined, zip(["damaged.parquet", "quote.csv", "lines.jsonl"]))


def test_table_ingest_loads_each_path_once_and_matches_folder_ingest(
    spark, landing, table, tmp_path
):
    from_table = str(tmp_path / "table")
    from_folder = str(tmp_path / "folder")
    for files in (filter_by_suffix(table, ".csv"), table, table):
        score_ingest.load_new(files, from_table)
    assert StoredTable(spark, from_table).versions() == [0, 1]
    expected = score_ingest.read_scores(spark, from_table).collect()
    assert_same_rows(
        score_ingest.run(spark, landing, from_folder, piece_bytes=100), expected
    )
    quarantined = [
        score_ingest.read_quarantine(spark, target).drop("reason")
        for target in (from_table, from_folder)
    ]
    assert_same_rows(quarantined[0], quarantined[1].collect())


@pytest.mark.parametrize("extension", file_import.READERS)
def test_imports_every_format_from_folder(spark, landing, table, output, extension):
    expected = (
        file_import.decode(table, extension)
        .filter("error IS NULL")
        .drop("error", "record")
        .collect()
    )
    assert expected
    assert_same_rows(file_import.run(spark, landing, extension, output), expected)


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_read_paths_supports_glob_patterns(spark, tmp_path, file_format):
    df = spark.createDataFrame([(1, 'a,"b"')], "id int, name string")
    for folder in ("day-1", "day-2", "other"):
        df.write.save(str(tmp_path / folder), file_format, header=True, escape='"')
    assert_same_rows(
        read_paths(spark, f"{tmp_path}/day-*", file_format), df.collect() * 2
    )


def test_ingest_quarantines_with_reasons_and_loads_each_path_once(
    spark, tmp_path, output
):
    landing = tmp_path / "landing"
    # The malformed record and corrupt file are synthetic.
    write_landing_file(
        landing, SPECIAL_CHARS_PATH, b"party,name,score\na,x,1\na,x,high\n"
    )
    write_landing_file(landing, "scores/empty.parquet", b"")
    write_landing_file(landing, "scores/later.jsonl.tmp", b'{"score": 2}')
    assert_same_rows(
        score_ingest.run(spark, str(landing), output),
        [(SPECIAL_CHARS_PATH, "a", "x", 1)],
    )

    write_landing_file(landing, "scores/later.jsonl", b'{"score": 2}')
    for _ in range(2):
        loaded = score_ingest.run(spark, str(landing), output)
    assert_same_rows(
        loaded,
        [(SPECIAL_CHARS_PATH, "a", "x", 1), ("scores/later.jsonl", None, None, 2)],
    )
    quarantine = {
        row.path: row for row in score_ingest.read_quarantine(spark, output).collect()
    }
    assert tuple(quarantine.pop(SPECIAL_CHARS_PATH)) == (
        SPECIAL_CHARS_PATH,
        "score is not a bigint",
        "a,x,high",
    )
    assert quarantine.pop("scores/empty.parquet").reason.startswith(
        "unreadable Parquet"
    )
    assert not quarantine


def test_ingest_resumes_after_failure_between_write_and_commit(
    spark, tmp_path, output, stop_at_commit
):
    for score in range(3):
        write_landing_file(
            tmp_path / "landing", f"{score}.jsonl", b'{"score": %d}' % score
        )
    with stop_at_commit("output", 1):
        score_ingest.run(spark, str(tmp_path / "landing"), output, files_per_load=1)
    assert score_ingest.read_scores(spark, output).count() == 1
    assert_same_rows(
        score_ingest.run(spark, str(tmp_path / "landing"), output).select("score"),
        [(0,), (1,), (2,)],
    )


@pytest.mark.parametrize("schema", [None, "name string, score bigint"])
def test_bulk_import_accepts_files_folders_and_globs_with_any_name(
    spark, tmp_path, output, schema
):
    contents = {
        "parquet": build_parquet_file(name=['a,"b"\r\n', "low"], score=[2**62 + 1, 1]),
        "jsonl": b'{"name": "a,\\"b\\"\\r\\n", "score": %d}\n{"score": 1}'
        % (2**62 + 1),
        "csv": b'name,score\r\n"a,""b""\r\n",%d\r\nlow,1\r\n' % (2**62 + 1),
    }
    for file_format, content in contents.items():
        for path in (
            f"folder/_x/a.{file_format}",
            f"folder/_b.{file_format}",
            "day-1/c.dat",
            "lone",
            "unasked",
        ):
            write_landing_file(tmp_path / file_format, path, content)
        write_landing_file(tmp_path / file_format, "folder/_SUCCESS", b"")
        sources = [
            str(tmp_path / file_format / name)
            for name in ("folder", "day-*/*.dat", "lone")
        ]
        imported = bulk_import.run(
            spark, sources, file_format, output, ["score", "name"], "score > 1", schema
        )
    assert_same_rows(
        imported,
        [(file_format, 2**62 + 1, 'a,"b"\r\n') for file_format in contents] * 4,
    )


def test_bulk_import_uses_parquet_pushdown_and_fails_on_malformed_record(
    spark, tmp_path, output
):
    path = str(
        write_landing_file(
            tmp_path, "a.parquet", build_parquet_file(name=["a"], score=[1], other=[2])
        )
    )
    plan = get_physical_plan(
        bulk_import.read_files(spark, [path], "parquet")
        .filter("score >= 80")
        .select("name")
    )
    assert (
        "GreaterThanOrEqual(score,80)" in plan
        and "struct<name:string,score:bigint>" in plan
    )
    with pytest.raises(Exception, match="b.csv: not 2 fields"):
        bulk_import.run(
            spark,
            [str(write_landing_file(tmp_path, "b.csv", b"path,error\na,1\nb"))],
            "csv",
            output,
        )
    assert not StoredTable(spark, output).versions()


def test_bulk_import_uses_native_scan_for_json_lines_regardless_of_file_name(
    spark, tmp_path
):
    # The invalid bytes and the misplaced byte order mark are synthetic.
    content = b'\xef\xbb\xbf{"name":\r"a"}\r\n\n \n{"name": "b\xff"}\n{"name": "c\xe2\x80\xa8"}'
    read_jsonl = partial(
        bulk_import.read_files, spark, file_format="jsonl", schema="name string"
    )
    for name in ("a+b [1]%20.jsonl", "_a.jsonl", "a:b.jsonl", "a.gz"):
        df = read_jsonl([str(write_landing_file(tmp_path, name, content))])
        assert_same_rows(df, [("a",), ("b\ufffd",), ("c\u2028",)])
        assert "Scan text" in get_physical_plan(
            df
        ) and "MapInArrow" not in get_physical_plan(df)
    with pytest.raises(Exception, match=r"b\+ %20.jsonl: not one JSON object"):
        read_jsonl(
            [
                str(
                    write_landing_file(
                        tmp_path, "b+ %20.jsonl", content + b"\n" + content
                    )
                )
            ]
        ).collect()


def test_shard_ingest_produces_valid_training_samples(
    spark, tmp_path, output, stop_at_commit
):
    # The invalid samples and the truncated record are synthetic.
    landing = tmp_path / "landing"
    parties = write_table(
        tmp_path, "parties", [("a", None, None, 2), ("b", None, None, None)]
    )
    records = [
        ("a", [1.0, 2.0]),
        ("b", [0.5] * 10),
        ("a", [1.0]),
        ("A", [1.0, 2.0]),
        ("a", [1.0, math.inf]),
    ]
    examples = [
        framed(example(party_id=[party.encode()], features=features))
        for party, features in records
    ]
    members = [
        (f"d/{n}.json", json.dumps({"party_id": p, "features": f}).encode())
        for n, (p, f) in enumerate(records)
    ]
    members += [
        ("5.json", b'{"party_id": "a", "features": [true, 1]}'),
        ("6.x.json", members[0][1]),
    ]
    members += [("d/0.json", b'{"party_id": "a", "features": [3, 4], "other": 1}')]
    write_landing_file(landing, "_1.tfrecord", b"".join(examples) + b"cut")
    with stop_at_commit("output", 0):
        sample_ingest.run(spark, str(landing), parties, output)
    write_landing_file(landing, "2.tar", build_tar_file(members))
    for _ in range(2):
        samples = sample_ingest.run(spark, str(landing), parties, output)

    valid = [("_1.tfrecord", "0", *records[0]), ("2.tar", "d/0", "a", [3.0, 4.0])]
    valid += [("_1.tfrecord", "1", *records[1]), ("2.tar", "d/1", *records[1])]
    assert_same_rows(samples.drop("sample_id"), valid)
    invalid = [("_1.tfrecord", key) for key in "2345"] + [
        ("2.tar", key) for key in ("d/2", "d/3", "d/4", "5")
    ]
    assert_same_rows(
        sample_ingest.read_quarantine(spark, output).drop("reason"), invalid
    )
    assert (
        StoredTable(spark, output).versions() == [0, 1]
        and read_party(StoredTable(spark, output), "b").count() == 2
    )
    model = training.run(
        spark, output, str(tmp_path / "model"), rounds=1, start=[1.0, 0.0], noise=0.0
    ).first()
    assert (model.weights, model.total_samples) == (pytest.approx([0.5, -0.7]), 2)


def test_shard_ingest_job_returns_valid_samples_from_delivered_shards(spark, data_dir):
    dims = {row["party_id"]: row["dim"] or 10 for row in read_rows(data_dir, "parties")}
    files = load_table(spark, data_dir, "party_files").select("path", "content")
    records = file_import.decode(files, "tfrecord").collect()
    samples = [
        (row.path, str(row.record_no), row.party_id, row.features) for row in records
    ]
    for row in (
        file_import.decode(files, "tar")
        .filter("map_contains_key(members, 'json')")
        .collect()
    ):
        member = json.loads(row.members["json"])
        samples.append(
            (row.path, row.sample_key, member.get("party_id"), member.get("features"))
        )
    valid = [
        row
        for row in samples
        if row[3]
        and len(row[3]) == dims.get(row[2])
        and all(map(math.isfinite, row[3]))
    ]
    assert {row[0].rpartition(".")[2] for row in valid} == {"tar", "tfrecord"}
    assert_same_rows(queries.sample_shard_ingest_job(spark, data_dir), valid)
