"""Small synthetic input tables that cover the edge cases allowed by each table's constraints.

They include nulls, duplicates, ties, visually similar strings, non-finite numbers and 64-bit boundary values. Each
large table is skewed, with one hot key holding a third of its rows.
"""

import math
import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partyframe.sources.tables import SCHEMAS
from tests.file_builders import (
    example,
    framed,
    build_parquet_file,
    build_png_file,
    build_tar_file,
)
from tests.support import INT64_MAX, INT64_MIN

PARTIES = [
    "a",
    "A",
    " a",
    "",
    "b/c",
    "caf\u00e9",
    "cafe\u0301",
    "\uff5e",
    "\U0001f331",
    "null",
    "x" * 300,
]
NAMES = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    'a,"b"\nc',
    "\U0001f331",
    "bo",
    "cy",
    "di",
    "ed",
]
EXTREMES = [
    INT64_MAX,
    INT64_MIN,
    2**62,
    -(2**62),
    2**53 + 1,
    3037000499,
    3037000500,
    1518500249,
    1518500250,
    2**31,
]


def write_table(folder, name, rows):
    """Write an input table from tuples in schema column order, and return its path."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder / f"{name}.parquet")


def write_edge_case_tables(folder, seed=1):
    factory = _RowFactory(seed)
    for name in SCHEMAS:
        rows = list(getattr(factory, name)())
        factory.shuffle(rows)
        write_table(folder, name, rows)


class _RowFactory(random.Random):
    def __init__(self, seed):
        super().__init__(seed)
        self.runs = [self.run(run_id) for run_id in range(40)]

    def often(self, default, *alternatives, share=0.8):
        return default if self.random() < share else self.choice(alternatives)

    def party(self):
        return self.often("a", None, "stranger", *PARTIES, share=0.33)

    def time(self):
        # 02:30 on 9 March falls in the daylight saving time gap of the session time zone.
        return datetime(
            2025, 3, self.choice([9, 9, 10, 16, 23, 24, 29]), 2 + self.randrange(2), 30
        )

    def vector(self, dim, share=0.85):
        values = [self.gauss(0, 1) for _ in range(dim)]
        invalid_vectors = [
            [*values[1:], invalid_value]
            for invalid_value in (None, math.nan, math.inf, -math.inf)
        ]
        return self.often(
            values, None, [], values[1:], [0.0] * dim, *invalid_vectors, share=share
        )

    def with_copies(self, rows):
        rows = list(rows)
        return (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )

    def run(self, run_id):
        dim = self.choice([0, 1, 3, 3, 5, 5, 20])
        roster = self.often(
            self.choices([None, *PARTIES], k=self.randint(1, 3)),
            None,
            [],
            [None],
            share=0.9,
        )
        num_rounds = self.often(4, None, 0, -1, 1)
        learning_rate = self.often(0.2, None, 0.0, 1e-5)
        return (
            run_id,
            self.time(),
            dim,
            num_rounds,
            learning_rate,
            self.vector(dim, share=0.7),
            roster,
        )

    def parties(self):
        for party in [*PARTIES[:-1], "silent"]:
            yield party, self.choice(["clinic", "Clinic", "", None]), self.often(
                10, None
            ), self.often(5, None, 0, -2)

    def party_scores(self):
        rows = (
            (
                row_id,
                self.party(),
                self.choice(NAMES),
                self.often(
                    self.choice([-1, 0, 39, 40, 59, 60, 79, 80, 100]), None, *EXTREMES
                ),
                self.often(self.time(), None),
                self.time(),
            )
            for row_id in range(-5, 300)
        )
        return [
            *self.with_copies(rows),
            (INT64_MAX, "only nulls", "zed", None, None, self.time()),
        ]

    def party_samples(self):
        for sample_id in range(-3, 1200):
            features = self.vector(self.often(5, 1, 3, 20))
            signal = sum(
                x * weight
                for x, weight in zip(features or [], (2, -1, 0.5))
                if x and math.isfinite(x)
            )
            label = self.often(
                signal + self.gauss(0, 1), None, math.nan, math.inf, share=0.9
            )
            yield sample_id, self.party(), features, label, self.often(
                self.time(), None, datetime(2025, 3, 24)
            )

    def embeddings(self):
        for vec_id in range(250):
            yield vec_id, self.vector(64), self.often(0, None, 1, -1, share=0.5)

    def model_specs(self):
        yield 0, None, None, None, None
        yield 1, 3, 2, 0.5, None
        yield 2, -1, 2, 0.5, None
        for model_id in range(3, 25):
            weights = self.vector(self.choice([1, 3, 5, 5, 7, 20]), share=0.7)
            yield model_id, self.often(5, None, 0), self.often(
                2, None, 0, -4, 7
            ), self.often(0.3, None, 0.0), weights

    def training_runs(self):
        return self.runs

    def gradient_updates(self):
        senders = [
            (run_id, round_no, party, dim)
            for run_id, _, dim, _, _, _, roster in [
                *self.runs,
                (99, None, 2, None, None, None, ["a"]),
            ]
            for round_no in range(0, 6)
            for party in [*(roster or []), *self.often([], ["stranger"], ["A"])]
            for _ in range(self.often(1, 0, 2, 2, 3, share=0.6))
        ]
        updates = [
            (*sender[:3], self.vector(sender[3], share=0.9)) for sender in senders
        ]
        hot_sender = next(
            sender for sender in senders if sender[3] == 3 and sender[2] is not None
        )
        updates += [
            (*hot_sender[:3], self.vector(3, share=1.0))
            for _ in range(len(senders) // 2)
        ]
        self.shuffle(updates)
        for update_id, update in enumerate(updates):
            num_samples = self.often(
                self.choice([10, 10, 250]),
                None,
                0,
                -5,
                INT64_MAX,
                INT64_MAX,
                share=0.85,
            )
            yield update_id, *update, num_samples, self.often(
                self.time(), None
            ), self.time()

    def counters(self):
        for counter_id in range(25):
            yield counter_id, self.party(), self.often(
                self.randint(-5, 5), None, *EXTREMES[:5], share=0.6
            )

    def counter_calls(self):
        for call_id in range(900):
            seq = self.often(
                self.randrange(40),
                self.getrandbits(64) - 2**63,
                self.getrandbits(20),
                *EXTREMES[:2],
            )
            method = self.often("increment", "get_value", "Increment", "")
            delta = self.often(
                self.randint(-9, 8), None, None, 0, INT64_MAX, INT64_MIN, share=0.9
            )
            yield call_id, self.often(
                5, *range(5, 30), share=0.33
            ), seq, method, delta, self.time()

    def shared_objects(self):
        def random_list(*choices):
            return self.often(self.choices(choices, k=self.randrange(6)), None)

        entries = [
            None,
            *(
                {"key": key, "value": value}
                for key in (None, "", "k", "K")
                for value in (None, "v", "w")
            ),
        ]
        for object_id in range(40):
            payload = {
                "numbers": random_list(None, 0, *EXTREMES),
                "tags": random_list(*NAMES),
                "attrs": random_list(*entries),
                "scalar": self.often(42, None, INT64_MIN),
            }
            yield object_id, self.time(), self.often(payload, None)

    def array_chunks(self):
        return self.with_copies(
            (object_id, chunk_no, self.vector(6))
            for object_id in [*range(20), 77]
            for chunk_no in range(self.randrange(5))
        )

    def task_calls(self):
        funcs = [
            "add",
            "square",
            "double_square",
            "work",
            "scaled_sum",
            "count_offset",
            "ADD",
            "other",
        ]
        rows = (
            (
                task_id,
                "count_offset" if task_id > 2**62 else self.choice(funcs),
                self.often(self.randint(-9, 9), None, *EXTREMES, share=0.4),
                self.often(self.randint(-9, 9), None, *EXTREMES, share=0.4),
                self.often(1, None, 77, *range(25), share=0.33),
                self.often(2.5, None, 0.0, math.nan, -math.inf),
                self.often(self.randint(-2, 9), None),
                self.choice(
                    [
                        None,
                        "",
                        "n7",
                        "0123456789abcdef",
                        "\U0001f331" * 9,
                        "e\u0301" * 5,
                    ]
                ),
                self.time(),
            )
            for task_id in [*range(400), *range(INT64_MAX - 9, INT64_MAX + 1)]
        )
        return self.with_copies(rows)

    def party_files(self):
        shard = b"".join(
            framed(
                example(
                    sample_no=[i], party_id=[b"p%d" % (i % 2)], features=[i / 4] * dim
                )
            )
            for i, dim in enumerate([5, 5, 5, 4, 5])
        )
        base_files = {
            "scores/a/day 1.csv": b'\xef\xbb\xbfparty,name,score\r\na,"x,\r\n""y""",85\n\n,,\na,b\na,b,+1\na, b ,-0',
            "scores/a/resent/1.csv": b"party,name,score\na,b,9223372036854775808\na,b,-9223372036854775808\n",
            "scores/a/1.jsonl": b'{"name": "", "score": 90, "w": 1}\r\n \n[1]\n{"score": 64.0, "w": 0.5}\n{} x\n{}',
            "scores/a/1.parquet": build_parquet_file(
                score=pa.array([80, None, 79], pa.int32()), party=["z", "", None]
            ),
            "logs/a/deep/er/1.txt": b"\xef\xbb\xbfone\r\n\rtwo \xff\xed\xa0\x80\n\n",
            "images/a/1.png": build_png_file(
                np.arange(60, dtype=np.uint8).reshape(5, 4, 3), range(5)
            ),
            "shards/a/1.tfrecord": shard
            + framed(example(party_id=[b"p0"], features=[math.nan] * 5)),
            "shards/a/1.tar": build_tar_file(
                [
                    ("d", None),
                    ("d/k.b", b"2"),
                    ("j.a", b""),
                    ("d/k.a.z", b"1"),
                    ("none", b"3"),
                ]
            ),
        }
        for path, content in base_files.items():
            stem, extension = path.rsplit(".", 1)
            yield path, self.party(), self.time(), content
            yield f"{stem}-empty.{extension}", None, self.time(), b""
            yield f"{stem}-cut.{extension}", self.party(), self.time(), content[:-3]
            yield f"{path}.tmp", self.party(), self.time(), content
            yield path.upper(), self.party(), self.time(), content
        yield "logs", None, self.time(), b"\n"
