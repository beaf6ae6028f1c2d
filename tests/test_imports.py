"""Tests for large files, mismatched headers and remote storage. All corrupt records and files are synthetic."""

import csv
import io
import uuid
from random import Random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from partyframe.errors import TooLargeError
from partyframe.jobs import (
    bulk_import,
    csv_import,
    file_import,
    landing_collect,
    score_ingest,
)
from partyframe.sources import csv_splits
from partyframe.sources.csv_files import parse_csv
from partyframe.sources.decoding import SourceFile, get_decode_errors, get_valid_rows
from partyframe.sources.files import list_folder, read_folder
from partyframe.sources.json_lines import infer_schema
from partyframe.sources.parquet_files import decode_parquet, parse_parquet
from tests.file_builders import write_landing_file, build_parquet_file
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    settings,
    override_split_size,
)


def listed(spark, folder):
    """Materialize the folder listing in memory so small split sizes apply only to the listed files."""
    files = list_folder(spark, str(folder))
    return spark.createDataFrame(files.toArrow(), files.schema)


@pytest.fixture
def remote(spark, tmp_path):
    """Return a local folder and a ViewFS URI for it that resolves only through the session's Hadoop config."""
    folder = tmp_path / "backing"
    mount_table = f"store-{uuid.uuid4().hex}"
    folder.mkdir()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./in", folder.as_uri()
    )
    return folder, f"viewfs://{mount_table}/in"


def test_split_csv_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = Random(0)
    fields = [
        "",
        "a",
        " b ",
        "7",
        "-0",
        "#",
        "\\",
        '""',
        '"x,y"',
        '"q""\\"',
        '"l\r\n\nm"',
        '"\n"',
        "\U0001f331",
    ]
    for i in range(120):
        field_pool = fields if i % 2 else [*fields, '"stray', 'in"side', "\r", "\ufeff"]
        records = [
            ",".join(rng.choices(field_pool, k=rng.choice([0, 2, 3, 3, 3, 4])))
            for _ in range(20)
        ]
        body = "".join(
            rng.choice(["\n", "\r\n"]) + record for record in records
        ).rstrip("\r")
        prefix = rng.choice(["", "\ufeff", "\n\r\n" * 9, '"a long\n\nheading",'])
        write_landing_file(
            tmp_path, f"{i}.csv", (prefix + "party,name,score" + body).encode()
        )
    expected = parse_csv(
        read_folder(spark, str(tmp_path)), score_ingest.RECORD_SCHEMA
    ).collect()

    def scan_with_small_splits(*args, **kwargs):
        lines = original_scan(*args, **kwargs).select("value", "_metadata").coalesce(4)
        with override_split_size(spark, 8):
            assert lines.cache().select("_metadata").distinct().count() > 1500
        return lines

    original_scan = csv_splits.scan
    assert_same_rows(
        parse_csv(listed(spark, tmp_path), score_ingest.RECORD_SCHEMA), expected
    )
    monkeypatch.setattr(csv_splits, "scan", scan_with_small_splits)
    assert_same_rows(
        parse_csv(listed(spark, tmp_path), score_ingest.RECORD_SCHEMA), expected
    )


def test_multiline_csv_is_split_across_tasks(spark, tmp_path):
    records = [
        (number, f'line\n"{number}",\r\n' * (3000 if number == 500 else number % 3))
        for number in range(4000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("number", "text"), *records])
    write_landing_file(tmp_path, "large.csv", buffer.getvalue().encode())
    files = listed(spark, tmp_path)
    with override_split_size(spark, 15_000), settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        parsed = parse_csv(files, "number int, text string")
        rows = parsed.select("number", "text", spark_partition_id()).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(number, text or None) for number, text in records]
    )
    assert len({row[2] for row in rows}) >= 6


def test_oversized_record_raises_instead_of_being_truncated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 20_000)
    write_landing_file(
        tmp_path, "open.csv", b'text\n"never closed\n' + b"inner line\n" * 3000
    )
    files = listed(spark, tmp_path)
    with override_split_size(spark, 10_000), pytest.raises(
        TooLargeError, match="open.csv has a record of"
    ):
        parse_csv(files, "text string")


def test_matches_columns_by_header_and_quarantines_malformed_records(
    spark, tmp_path, output, stop_at_commit
):
    contents = {
        "a.csv": b'row_id,score\n1,10\n2\n3,high\n4,"4"0\n',
        "_b:1.csv": b'\xef\xbb\xbf"score",other,row_id\r\n50,x,5\r\n"",,6\r\n',
        "deep/c.csv": b"Score,row_id\n70,7\n",
        "broken.csv": b'row"id\n8\n',
        "empty.csv": b"",
        "only header.csv": b"score",
    }
    for path, content in contents.items():
        write_landing_file(tmp_path / "in", path, content)
    args = spark, [str(tmp_path / "in")], output, "row_id bigint, score bigint"
    with stop_at_commit("output", 0):
        csv_import.run(*args)
    for _ in range(2):
        assert_same_rows(
            csv_import.run(*args), [(1, 10), (5, 50), (6, None), (7, None)]
        )
    errors = [
        ("a", "not 2 fields", "2"),
        ("a", "score is not a bigint", "3,high"),
        ("a", "broken quoting", '4,"4"0'),
    ]
    errors.append(("broken", "broken quoting in the header", "8"))
    expected = [(f"file:{tmp_path}/in/{name}.csv", *rest) for name, *rest in errors]
    assert_same_rows(csv_import.read_quarantine(spark, output), expected)


def test_csv_import_without_schema_keeps_all_header_columns(spark, tmp_path, output):
    write_landing_file(
        tmp_path / "in", "1.csv", b'path,a.b,"x\n`y",path,,PATH,error\n1,2,3,4,5,6,7\n'
    )
    csv_import.run(spark, [f"{tmp_path}/in/*.csv"], output)
    write_landing_file(tmp_path / "in", "2.csv", b"new,PATH\n8,9\n")
    table = csv_import.run(spark, [f"{tmp_path}/in/*.csv"], output)
    assert table.columns == [
        "path",
        "path_2",
        "a.b",
        "x\n`y",
        "_2",
        "PATH_3",
        "error",
        "new",
    ]
    assert_same_rows(table, [(*"1423567", None), (*[None] * 5, "9", None, "8")])


def test_bulk_import_matches_headers_across_loads_and_imports_each_file_once(
    spark, tmp_path, output
):
    write_landing_file(tmp_path / "in", "1.csv", b"row_id,score,format\n1,10,a\n")
    write_landing_file(tmp_path / "in", "2.csv", b"score,row_id\n20.5,2\n")
    for _ in range(2):
        table = bulk_import.run(
            spark, [str(tmp_path / "in")], "csv", output, files_per_load=1
        )
    assert table.dtypes == [
        ("format_2", "string"),
        ("row_id", "bigint"),
        ("score", "double"),
        ("format", "string"),
    ]
    assert_same_rows(table, [("csv", 1, 10.0, "a"), ("csv", 2, 20.5, None)])


def test_parquet_schema_inference_and_pushdown_handle_special_file_names(
    spark, tmp_path
):
    for name in ("2025-03-04T10:00.parquet", "_x [1] ${y}.parquet"):
        write_landing_file(
            tmp_path,
            name,
            build_parquet_file(name=["a", "b"], score=[1, 90], other=[2, 3]),
        )
    df = (
        bulk_import.read_files(spark, [str(tmp_path)], "parquet")
        .filter("score >= 80")
        .select("name")
    )
    assert "GreaterThanOrEqual(score,80)" in get_physical_plan(
        df
    ) and "struct<name:string,score:bigint>" in get_physical_plan(df)
    assert_same_rows(df, [("b",)] * 2)


def build_parquet_with_row_groups(scores):
    """Return Parquet bytes with one ~200 KB row group per score, and the offset of each `name` column chunk."""
    sink = io.BytesIO()
    names = [Random(seed).randbytes(100_000).hex() for seed in range(len(scores))]
    pq.write_table(
        pa.table({"name": names, "score": scores}),
        sink,
        row_group_size=1,
        compression="none",
    )
    footer = pq.read_metadata(pa.BufferReader(sink.getvalue()))
    return sink.getvalue(), [
        footer.row_group(i).column(0).dictionary_page_offset for i in range(len(scores))
    ]


@pytest.mark.parametrize(
    ("scores", "where", "reads"),
    [
        (
            pa.array([90, 10, None, 80], pa.int32()),
            pc.field("score") >= 80,
            [1, 0, 0, 1],
        ),
        (pa.array([90, 10, None, 80]), None, [1, 1, 1, 1]),
        (pa.array([90, 10, None, 80]), pc.field("party") == "a", [0, 0, 0, 0]),
        (pa.array(["100", "9", None, "80"]), pc.field("score") >= 80, [1, 1, 1, 1]),
    ],
)
def test_row_groups_are_read_at_most_once_and_pruned_by_predicate(scores, where, reads):
    class ReadTrackingBuffer(io.BytesIO):
        def read(self, size):
            read_ranges.append(range(self.tell(), self.tell() + size))
            return super().read(size)

    (content, offsets), read_ranges = build_parquet_with_row_groups(scores), []
    schema = pa.schema(
        {
            "party": pa.string(),
            "name": pa.string(),
            "score": pa.int64(),
            "error": pa.string(),
        }
    )
    splits = (
        SourceFile("f", pa.PythonFile(ReadTrackingBuffer(content), "r"), i, 2)
        for i in range(2)
    )
    actual = pa.Table.from_batches(
        [batch for split in splits for batch in decode_parquet(split, schema, where)],
        schema,
    )
    assert [
        sum(offset + 1000 in byte_range for byte_range in read_ranges)
        for offset in offsets
    ] == reads
    unfiltered = pa.table(
        {"party": pa.nulls(4, pa.string()), "score": scores.cast(pa.int64())}
    )
    expected = unfiltered if where is None else unfiltered.filter(where)
    assert_same_rows(
        zip(actual["score"].to_pylist()), zip(expected["score"].to_pylist())
    )


@pytest.mark.parametrize("piece_bytes", [100_000, 10**7])
def test_corruption_in_later_row_groups_rejects_entire_file(
    spark, tmp_path, piece_bytes
):
    intact, offsets = build_parquet_with_row_groups([1, 2, 3, 4])
    corrupted = bytearray(intact)
    for offset in offsets[2:]:
        corrupted[offset : offset + 8] = b"\xff" * 8
    for name, content in {
        "whole": intact,
        "damaged": corrupted,
        "cut": intact[:-9],
    }.items():
        write_landing_file(tmp_path, f"{name}.parquet", content)
    parsed = parse_parquet(
        list_folder(spark, str(tmp_path)),
        "name string, score bigint",
        piece_bytes=piece_bytes,
    )
    assert_same_rows(
        get_valid_rows(parsed).select("path", "score"),
        [("whole.parquet", score) for score in range(1, 5)],
    )
    assert_same_rows(
        get_decode_errors(parsed).select("path"),
        [("damaged.parquet",), ("cut.parquet",)],
    )


def test_schema_inference_handles_deep_nesting_and_arbitrarily_large_integers(spark):
    lines = [
        f'{{"deep": {"[" * 20_000}{"]" * 20_000}, "n": null, "{"k" * 60_000}": true}}',
        f'{{"deep": {"[" * 900}{"]" * 900}, "n": {2**63}, "x": 1{"0" * 20}.0}}',
        f'{{"n": {2**63 - 1}, "x": 0.{"1" * 50}}}',
        f'{{"n": -{"9" * 50}}}',
        '{"n": 1.5} {}',
    ]
    expected = [
        ("deep", "array", 2, 0),
        ("n", "integer", 4, 1),
        ("x", "float", 2, 0),
        ("k" * 60_000, "boolean", 1, 0),
    ]
    assert_same_rows(
        infer_schema(spark.createDataFrame(zip(lines), ["line"])), expected
    )


def test_collects_each_file_once_from_hadoop_only_filesystem(
    spark, remote, output, stop_at_commit
):
    folder, uri = remote
    assert landing_collect.run(spark, uri, output).isEmpty()
    contents = {
        "a/b/c/100% [x]+y.bin": b"\0\xff",
        "_hidden/.also": b"h",
        "empty": b"",
        "a.TMP": b"t",
        "z.gz": b"plain",
    }
    for path, content in (contents | {"later.csv.tmp": b"half"}).items():
        write_landing_file(folder, path, content)
    with stop_at_commit("output", 2):
        landing_collect.run(spark, uri, output, files_per_load=3)
    landing_collect.run(spark, uri, output)

    write_landing_file(folder, "later.csv", b"whole")
    write_landing_file(folder, "z.gz", b"changed after it was stored")
    for _ in range(2):
        stored_df = landing_collect.run(spark, uri, output)
    expected = [("later.csv", b"whole", 3), *((*file, 2) for file in contents.items())]
    assert_same_rows(stored_df.drop("modified_at"), expected)
    local_df = list_folder(spark, str(folder)).select("path", "modified_at")
    assert stored_df.join(local_df, local_df.columns).count() == len(expected) - 1


def test_readers_accept_remote_folder_or_collected_table(spark, remote, tmp_path):
    folder, uri = remote
    contents = {
        "_1.csv": b'h\n,"a\nb",1\n',
        "x y/2.jsonl": b'{"score": 2}',
        ".3.parquet": build_parquet_file(score=[3]),
    }
    for path, content in contents.items():
        write_landing_file(folder, path, content)
    landing_collect.run(spark, uri, str(tmp_path / "collected"))
    for i, landing in enumerate([uri, str(tmp_path / "collected")]):
        scores = score_ingest.run(spark, landing, str(tmp_path / f"scores {i}"))
        assert_same_rows(scores.select("path", "score"), zip(contents, (1, 2, 3)))
        inventory = file_import.run_inventory(
            spark, landing, str(tmp_path / f"sizes {i}"), ["x y/"]
        )
        assert_same_rows(inventory.select("path", "num_bytes"), [("x y/2.jsonl", 12)])


@pytest.mark.parametrize(
    ("file_format", "content", "parser"),
    [
        ("jsonl", b'{"name": "a", "score": 90}\n{"score": 1}', "parseJson"),
        ("csv", b'name,score\n"a",90\nb,1', "regexp_extract_all"),
    ],
)
def test_bulk_import_filter_does_not_reparse_records(
    spark, tmp_path, file_format, content, parser
):
    path = str(write_landing_file(tmp_path, "scores", content))
    records_df = bulk_import.read_files(
        spark, [path], file_format, "name string, score bigint"
    )
    filtered_df = records_df.filter("score >= 80 AND name != ''")
    counts = [
        df._jdf.queryExecution().optimizedPlan().toString().count(parser)
        for df in (records_df, filtered_df)
    ]
    assert 0 < counts[0] == counts[1] <= 4
    assert_same_rows(filtered_df, [("a", 90)])


@pytest.mark.parametrize(
    ("file_format", "content"),
    [("jsonl", b'{"score": "high"}'), ("csv", b"score\nhigh")],
)
def test_bulk_import_filter_does_not_suppress_parse_errors(
    spark, tmp_path, output, file_format, content
):
    path = str(write_landing_file(tmp_path, "scores", content))
    with pytest.raises(Exception, match="scores: score is not a bigint"):
        bulk_import.run(
            spark, [path], file_format, output, ["score"], "score >= 80", "score bigint"
        )
