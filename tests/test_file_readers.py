"""Tests for the delivered-file readers. All corrupt and edge-case files here are synthetic test data."""

import csv
import hashlib
import io
import json
import math
import re
import tarfile
from collections import Counter, defaultdict
from contextlib import suppress
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from partyframe.jobs.score_ingest import RECORD_SCHEMA
from partyframe.plans import files as queries
from partyframe.sources.crc32c import crc32c
from partyframe.sources.csv_files import parse_csv
from partyframe.sources.decoding import get_decode_errors, get_valid_rows
from partyframe.sources.files import filter_by_suffix
from partyframe.sources.images import parse_images
from partyframe.sources.json_lines import infer_schema, parse_json
from partyframe.sources.parquet_files import parse_parquet
from partyframe.sources.record_shards import parse_record_shards
from partyframe.sources.tables import load_table
from partyframe.sources.tar_shards import parse_tar_shards
from tests.awkward_tables import write_table
from tests.file_builders import (
    bitwise_crc32c,
    example,
    framed,
    build_parquet_file,
    build_png_file,
    build_tar_file,
)
from tests.support import INT64_MAX, INT64_MIN, assert_same_rows, read_rows

INVALID = (None, None, None, False)


def make_files_df(spark, contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def write_files_table(data_dir, contents):
    write_table(
        data_dir,
        "party_files",
        [(path, "sender", None, content) for path, content in contents.items()],
    )
    return str(data_dir)


def read_delivered_files(data_dir, suffix):
    return [
        row
        for row in read_rows(data_dir, "party_files")
        if row["path"].endswith(suffix)
    ]


def csv_records(content):
    records = [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]
    for record in records[1:]:
        is_well_formed = len(record) == 3 and re.fullmatch("(-?[0-9]+)?", record[2])
        if is_well_formed and INT64_MIN <= int(record[2] or 0) <= INT64_MAX:
            yield record[0] or None, record[1] or None, (
                int(record[2]) if record[2] else None
            ), True
        else:
            yield INVALID


def parse_json_values(content):
    for line in filter(str.strip, content.decode("utf-8-sig").split("\n")):
        try:
            yield json.loads(line)
        except ValueError:
            yield None


def json_records(content):
    for value in parse_json_values(content):
        party, name, score = (
            map(value.get, ("party", "name", "score"))
            if isinstance(value, dict)
            else (0, 0, 0)
        )
        is_valid_score = score is None or (
            type(score) is int and INT64_MIN <= score <= INT64_MAX
        )
        yield (
            (party, name, score, True)
            if is_valid_score and {type(party), type(name)} <= {str, type(None)}
            else INVALID
        )


def parquet_records(content):
    with suppress(pa.ArrowException, OSError):
        for row in pq.read_table(pa.BufferReader(content)).to_pylist():
            yield row.get("party"), row.get("name"), row.get("score"), True


def read_all_records(data_dir, suffix):
    reader = {".csv": csv_records, ".jsonl": json_records, ".parquet": parquet_records}[
        suffix
    ]
    return [
        (file["path"], *record)
        for file in read_delivered_files(data_dir, suffix)
        for record in reader(file["content"])
    ]


def test_csv_reader_matches_stdlib(spark, any_dir):
    assert_same_rows(
        queries.read_csv_scores(spark, any_dir), read_all_records(any_dir, ".csv")
    )


def test_json_reader_matches_stdlib(spark, any_dir):
    assert_same_rows(
        queries.read_json_scores(spark, any_dir), read_all_records(any_dir, ".jsonl")
    )


def test_parquet_query_returns_only_high_scores(spark, any_dir):
    high_scores = [
        record[:4]
        for record in read_all_records(any_dir, ".parquet")
        if (record[3] or 0) >= 80
    ]
    assert_same_rows(queries.read_parquet_scores(spark, any_dir), high_scores)


def test_ingest_keeps_valid_csv_json_and_parquet_records(spark, any_dir):
    valid_rows = [
        row[:4]
        for suffix in (".csv", ".jsonl", ".parquet")
        for row in read_all_records(any_dir, suffix)
        if row[4]
    ]
    assert_same_rows(queries.score_file_ingest_job(spark, any_dir), valid_rows)


def test_concat_attributes_file_records_to_sending_party(spark, any_dir):
    expected = [
        ("table", row["party"], row["name"], row["score"])
        for row in read_rows(any_dir, "party_scores")
    ]
    for file in read_delivered_files(any_dir, ".parquet"):
        expected += [
            ("file", file["party_id"], name, score)
            for _, name, score, _ in parquet_records(file["content"])
        ]
    assert_same_rows(queries.concat_party_scores(spark, any_dir), expected)


def test_text_reader_matches_stdlib(spark, any_dir):
    expected = [
        (file["path"], line.removesuffix("\n"))
        for file in read_delivered_files(any_dir, ".txt")
        for line in io.StringIO(
            file["content"].decode("utf-8-sig", "replace"), newline=None
        )
    ]
    assert_same_rows(queries.read_text_lines(spark, any_dir), expected)


def test_schema_inference_counts_fields_across_all_records(spark, any_dir):
    objects = [
        v
        for file in read_delivered_files(any_dir, ".jsonl")
        for v in parse_json_values(file["content"])
        if isinstance(v, dict)
    ]
    field_counts = Counter(name for value in objects for name in value)
    null_counts = Counter(
        name for value in objects for name in value if value[name] is None
    )
    actual_df = queries.infer_record_schema(spark, any_dir).drop("inferred_type")
    assert_same_rows(
        actual_df,
        [(name, count, null_counts[name]) for name, count in field_counts.items()],
    )


def test_tar_reader_matches_stdlib(spark, any_dir):
    samples = defaultdict(dict)
    for file in read_delivered_files(any_dir, ".tar"):
        with suppress(tarfile.TarError), tarfile.open(
            fileobj=io.BytesIO(file["content"]), mode="r|"
        ) as shard:
            for member in shard:
                dot_index = member.name.find(".", member.name.rfind("/") + 1)
                if member.isfile() and dot_index >= 0:
                    data = shard.extractfile(member).read()
                    samples[file["path"], member.name[:dot_index]][
                        member.name[dot_index + 1 :]
                    ] = data
    expected = []
    for key, members in samples.items():
        content = b"".join(data for _, data in sorted(members.items()))
        expected.append(
            (
                *key,
                ",".join(sorted(members)),
                len(content),
                hashlib.sha256(content).hexdigest(),
            )
        )
    assert_same_rows(queries.read_tar_shards(spark, any_dir), expected)


def test_random_csv_round_trip(spark):
    rng = np.random.default_rng(0)
    tokens = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "\0",
        "\U0001f331",
        "\x85",
    ]
    records = [
        ("".join(rng.choice(tokens, size)), "b" * size, size)
        for size in rng.integers(1, 6, 500).tolist()
    ]
    records.append(('"' * 100_000 + ",\n" * 100_000, "long", INT64_MIN))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("party", "name", "score"), *records])
    parsed_df = parse_csv(
        make_files_df(spark, {"f": buffer.getvalue().encode()}), RECORD_SCHEMA
    )
    assert_same_rows(
        get_valid_rows(parsed_df).drop("path"),
        [(party or None, *rest) for party, *rest in records],
    )


def test_malformed_csv_records_report_errors_without_affecting_valid_rows(spark):
    content = b'h\na,b"c,1\n"a"x,b,1\na,b,1,\n \na,b,1.0\na,b, 1\na,b,"1\n"\n"",b,"007"'
    parsed_df = parse_csv(make_files_df(spark, {"f": content}), RECORD_SCHEMA)
    assert Counter(row.error for row in get_decode_errors(parsed_df).collect()) == {
        "broken quoting": 2,
        "not 3 fields": 2,
        "score is not a bigint": 3,
    }
    assert_same_rows(get_valid_rows(parsed_df), [("f", None, "b", 7)])


def test_json_line_must_be_single_object_matching_schema(spark):
    valid_lines = [
        '{"score": -0, "Name": 5}',
        ' {"name": "\\u00e9\\n", "x": {"score": "a"}}\r',
        f'{{"score": {INT64_MIN}}}',
    ]
    invalid_lines = [
        '{"score": 1}{}',
        '{"score": 1},2',
        '{"score": 1}]',
        '{"score": 1e2}',
        '{"score": "77"}',
        '{"score": true}',
    ]
    invalid_lines += [
        f'{{"score": {INT64_MAX + 1}}}',
        '{"name": 5}',
        '{"name": []}',
        '{"x": NaN}',
        "{'x': 1}",
    ]
    invalid_lines += ["null", "[{}]", "{"]
    parsed_df = parse_json(
        spark.createDataFrame(
            zip([*valid_lines, *invalid_lines, "", " \t"]), "line string"
        ),
        RECORD_SCHEMA,
    )
    assert_same_rows(
        get_valid_rows(parsed_df),
        [(None, None, 0), (None, "\xe9\n", None), (None, None, INT64_MIN)],
    )
    assert_same_rows(
        parsed_df.filter("error IS NOT NULL").drop("error"),
        [(None, None, None, line) for line in invalid_lines],
    )


def test_valid_json_parses_regardless_of_size_or_nesting_depth(spark):
    extra_values = [
        "9" * 5000,
        "[" * 50_000 + "]" * 50_000,
        f'"{"x" * 21_000_000}"',
        '{"a": [{}, ":,"], "a": -1.5e3}',
    ]
    valid_lines = [
        f' {{"name": "\\u00e9,", "x": {value}, "score": 7, "party": null}}'
        for value in extra_values
    ]
    invalid_suffixes = [
        ",}",
        "]",
        "}}",
        "} {}",
        ', "score": "7"}',
        ', "y": v}',
        ', "y": 01}',
    ]
    invalid_lines = [f'{{"x": {extra_values[0]}{suffix}' for suffix in invalid_suffixes]
    lines = [*valid_lines, f'{{"party": {extra_values[2]}}}', *invalid_lines]
    parsed_df = parse_json(
        spark.createDataFrame(pa.table({"line": lines})), RECORD_SCHEMA
    )
    expected = [
        *[(None, "\xe9,", 7, True)] * 4,
        (21_000_000, None, None, True),
        *[INVALID] * len(invalid_lines),
    ]
    assert_same_rows(
        parsed_df.selectExpr("length(party)", "name", "score", "error IS NULL"),
        expected,
    )


def test_parses_double_boolean_and_tinyint_columns(spark):
    schema = "ratio double, ok boolean, small tinyint"
    lines = ['{"ratio": 1, "ok": true, "small": 7}', '{"small": 300}', '{"ok": 1}']
    lines_df = spark.createDataFrame(zip(lines), ["line"])
    assert_same_rows(get_valid_rows(parse_json(lines_df, schema)), [(1.0, True, 7)])
    files_df = make_files_df(spark, {"f": b"h\n0.5,true,7\n0.5,true,300\nx,true,1"})
    assert_same_rows(get_valid_rows(parse_csv(files_df, schema)), [("f", 0.5, True, 7)])


def test_inferred_types(spark):
    lines = [
        f'{{"int": {"9" * 5000}, "float": 1, "mixed": 1, "null": null, "twice": "a", "twice": [], "bool": true}}',
        '{"int": null, "float": 1.0, "mixed": "1", "exponent": 1e2, "Int": {}, "text": "7"}',
        '{"ignored": NaN}',
        '["ignored"]',
    ]
    actual_df = infer_schema(spark.createDataFrame(zip(lines), ["line"])).select(
        "field_name", "inferred_type"
    )
    assert dict(actual_df.collect()) == {
        "int": "integer",
        "float": "float",
        "exponent": "float",
        "mixed": "mixed",
        "null": "null",
        "twice": "array",
        "bool": "boolean",
        "Int": "object",
        "text": "string",
    }


def test_parquet_columns_are_matched_by_case_sensitive_name(spark):
    valid_file = build_parquet_file(
        score=pa.array([1], pa.int32()),
        extra=[0.5],
        party=pa.array(["a"]).dictionary_encode(),
    )
    contents = {
        "drifted": valid_file,
        "unrelated": build_parquet_file(Score=[1, 2], error=["x", "y"]),
        "cut": valid_file[:-9],
    }
    parsed_df = parse_parquet(make_files_df(spark, contents), RECORD_SCHEMA)
    assert_same_rows(
        get_valid_rows(parsed_df),
        [("drifted", "a", None, 1), *[("unrelated", None, None, None)] * 2],
    )
    assert [row.path for row in get_decode_errors(parsed_df).collect()] == ["cut"]


def test_png_round_trip_for_all_filter_types(spark, tmp_path):
    rng = np.random.default_rng(0)
    contents = {}
    expected = []
    for channels in (1, 2, 3, 4):
        for filters in ([0], [1], [2], [3], [4], [4, 3, 2, 1, 0]):
            for height, width in ((1, 1), (7, 5), (70, 90)):
                pixels = rng.integers(0, 256, (height, width, channels), dtype=np.uint8)
                path = f"{len(contents)}.png"
                contents[path] = build_png_file(pixels, filters)
                digest = hashlib.sha256(pixels.tobytes()).hexdigest()
                expected.append(
                    (path, True, width, height, channels, int(pixels.sum()), digest)
                )
    assert_same_rows(
        queries.read_images(spark, write_files_table(tmp_path, contents)), expected
    )


def test_delivered_images_match_jvm_decoder(spark, data_dir, tmp_path):
    contents = {
        f"{i}.png": file["content"]
        for i, file in enumerate(read_delivered_files(data_dir, ".png"))
    }
    decoded = get_valid_rows(parse_images(make_files_df(spark, contents))).collect()
    assert len(decoded) > 0.8 * len(contents)
    for image in decoded:
        (tmp_path / image.path).write_bytes(contents[image.path])
    expected = []
    for (image,) in spark.read.format("image").load(str(tmp_path)).collect():
        bgr_pixels = np.frombuffer(image.data, np.uint8).reshape(-1, image.nChannels)
        pixels = (
            bgr_pixels
            if image.nChannels == 1
            else bgr_pixels[:, [2, 1, 0, 3][: image.nChannels]]
        )
        shape = (image.width, image.height, image.nChannels)
        expected.append(
            (
                image.origin.rpartition("/")[2],
                *shape,
                pixels.tobytes(),
                int(pixels.sum()),
            )
        )
    assert_same_rows(decoded, expected)


def test_all_corrupt_images_are_reported(spark):
    pixels = np.zeros((2, 2, 3), np.uint8)
    valid_file = build_png_file(pixels)
    contents = {
        f"cut {length}": valid_file[:length] for length in range(len(valid_file))
    }
    contents |= {
        f"flip {pos}": valid_file[:pos]
        + bytes([valid_file[pos] ^ 1])
        + valid_file[pos + 1 :]
        for pos in range(len(valid_file))
    }
    contents |= {
        "filter": build_png_file(pixels, [5]),
        "depth": build_png_file(pixels, depth=16),
    }
    parsed_df = parse_images(make_files_df(spark, {**contents, "whole": valid_file}))
    assert {row.path for row in get_decode_errors(parsed_df).collect()} == set(contents)
    assert_same_rows(get_valid_rows(parsed_df), [("whole", 2, 2, 3, bytes(12), 0)])


def test_crc32c_matches_bitwise_reference_across_lengths():
    assert crc32c(b"123456789") == 0xE3069283
    data = np.random.default_rng(0).bytes(800)
    assert all(
        crc32c(data[:length]) == bitwise_crc32c(data[:length]) for length in range(800)
    )


def test_record_shard_round_trip(spark, tmp_path):
    records = [
        example(
            features=[0.5, math.nan],
            party_id=["\xe9".encode(), b"second"],
            sample_no=[INT64_MIN, 2],
            other=[1],
        ),
        example(sample_no=[1.0], party_id=[7], features=[]),
        example(party_id=[b""], features=[1.0] * 3000),
        example(party_id=[b"\xff"]),
        b"",
    ]
    data_dir = write_files_table(
        tmp_path, {"s.tfrecord": b"".join(map(framed, records)), "empty.tfrecord": b""}
    )
    assert_same_rows(
        queries.read_record_shards(spark, data_dir).drop("path"),
        [
            (0, INT64_MIN, "\xe9", [0.5, math.nan]),
            (1, None, None, None),
            (2, None, "", [1.0] * 3000),
            (3, None, "\N{REPLACEMENT CHARACTER}", None),
            (4, None, None, None),
        ],
    )


def test_delivered_shards_reencode_to_original_bytes(spark, data_dir):
    remaining_bytes = {
        file["path"]: file["content"]
        for file in read_delivered_files(data_dir, ".tfrecord")
    }
    for row in sorted(
        queries.read_record_shards(spark, data_dir).collect(), key=lambda row: row[:2]
    ):
        fields = {
            "sample_no": [row.sample_no],
            "party_id": [(row.party_id or "").encode()],
            "features": row.features,
        }
        non_null_fields = [
            (name, values) for name, values in fields.items() if row[name] is not None
        ]
        encodings = tuple(
            framed(example(**dict(ordered_fields)))
            for ordered_fields in permutations(non_null_fields)
        )
        assert remaining_bytes[row.path].startswith(encodings)
        remaining_bytes[row.path] = remaining_bytes[row.path][len(encodings[0]) :]
    files_df = filter_by_suffix(
        load_table(spark, data_dir, "party_files"), ".tfrecord"
    ).select("path", "content")
    assert {
        row.path for row in get_decode_errors(parse_record_shards(files_df)).collect()
    } == {path for path in remaining_bytes if remaining_bytes[path]}


@pytest.mark.parametrize("intact_records", [1, 40])
def test_shard_reader_stops_at_first_corrupt_record(spark, intact_records):
    record = framed(example(sample_no=[1], tags=[b"a", b"b"]))
    valid_prefix = record * intact_records
    contents = {
        f"cut {length}": valid_prefix + record[:length]
        for length in range(1, len(record))
    }
    for pos in range(len(record)):
        contents[f"flip {pos}"] = (
            valid_prefix
            + record[:pos]
            + bytes([record[pos] ^ 1])
            + record[pos + 1 :]
            + record
        )
    contents["not a message"] = valid_prefix + framed(b"\xff\xff") + record
    parsed_df = parse_record_shards(
        make_files_df(spark, contents), "sample_no int, tags array<string>"
    )
    assert_same_rows(
        get_valid_rows(parsed_df),
        [
            (path, record_no, 1, ["a", "b"])
            for path in contents
            for record_no in range(intact_records)
        ],
    )
    assert get_decode_errors(parsed_df).count() == len(contents)


def test_gradients_from_shards(spark, tmp_path):
    features = (
        np.random.default_rng(0).normal(size=(9, 5)).astype(np.float32).astype(float)
    )
    records = [
        framed(example(party_id=[b"p"], features=row)) for row in features.tolist()
    ]
    invalid_examples = [
        example(features=[1.0] * 5),
        example(party_id=[b"p"], features=[1.0, 2.0, 3.0, 4.0, math.inf]),
    ]
    shards = {
        "1.tfrecord": b"".join(records[:4]) + b"cut",
        "2.tfrecord": b"".join([*map(framed, invalid_examples), *records[4:]]),
    }
    gradient = features.T @ (features @ np.arange(1, 6)) / 9
    expected = [("p", pos, value, 9) for pos, value in enumerate(gradient.tolist())]
    assert_same_rows(
        queries.record_shard_gradients(spark, write_files_table(tmp_path, shards)),
        expected,
    )


def test_tar_members_are_grouped_by_key_until_first_corrupt_member(spark):
    members = [
        ("v1.2/a.txt", b"old"),
        ("b.x.y", b""),
        ("v1.2/a.txt", b"new"),
        ("v1.2/plain", b"?"),
        ("d.d", None),
    ]
    valid_file = build_tar_file(members)
    second_header_offset = 1024
    last_data_offset = 2048
    contents = {
        "whole": valid_file,
        "cut": valid_file[: last_data_offset + 2],
        "header": valid_file[:second_header_offset]
        + b"?"
        + valid_file[second_header_offset + 1 :],
        "empty": b"",
    }
    parsed_df = parse_tar_shards(make_files_df(spark, contents))
    assert_same_rows(
        get_valid_rows(parsed_df),
        [
            ("whole", "v1.2/a", {"txt": b"new"}),
            ("whole", "b", {"x.y": b""}),
            ("cut", "v1.2/a", {"txt": b"old"}),
            ("cut", "b", {"x.y": b""}),
            ("header", "v1.2/a", {"txt": b"old"}),
        ],
    )
    assert {row.path for row in get_decode_errors(parsed_df).collect()} == {
        "cut",
        "header",
    }


def test_delivery_health_counts_all_files_and_separates_unsupported_from_corrupt(
    spark, tmp_path
):
    contents = {
        "1.csv": b"h\na,b,1\na,b\na",
        "2.csv": b"",
        "1.tfrecord": framed(b"") * 2,
        "1.png": b"",
        "1.bin": b"",
    }
    contents |= {
        "2.png": build_png_file(np.zeros((1, 2, 1), np.uint8), depth=16),
        "1.txt": b"\xc3",
        "2.txt": b"ok",
    }
    contents |= {
        "1.jsonl": b'{}\n \n{"score": ""}',
        "1.tar": build_tar_file([("a.x", b"")]),
        "3.csv.tmp": b"",
        "a.b/c": b"",
    }
    assert_same_rows(
        queries.delivery_health_report(
            spark, write_files_table(tmp_path, contents)
        ).drop("party_id"),
        [
            ("csv", 2, 1, 0, 1, 2),
            ("jsonl", 1, 1, 0, 1, 1),
            ("tfrecord", 1, 0, 0, 2, 0),
            ("tar", 1, 0, 0, 1, 0),
            ("png", 2, 1, 1, 0, 1),
            ("txt", 2, 1, 0, 1, 1),
            *((extension, 1, 0, 1, 0, 0) for extension in ("bin", "tmp", "")),
        ],
    )


def test_delivery_health_file_counts_sum_to_total(spark, any_dir):
    report = queries.delivery_health_report(spark, any_dir).collect()
    assert sum(row.num_files for row in report) == len(
        read_rows(any_dir, "party_files")
    )
