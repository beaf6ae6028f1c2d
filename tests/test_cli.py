import inspect

import pytest

from partyframe import cli
from partyframe.sources.tables import load_table, table_path
from partyframe.storage.tables import StoredTable
from partyframe.streaming.rounds import close_rounds
from tests.awkward_tables import write_table
from tests.file_builders import example, framed

INPUT_TABLES = {
    "scores": "party_scores",
    "samples": "party_samples",
    "specs": "model_specs",
    "runs": "training_runs",
    "updates": "gradient_updates",
    "calls": "counter_calls",
    "counters": "counters",
    "tasks": "task_calls",
    "objects": "shared_objects",
    "chunks": "array_chunks",
}
STREAMED_TABLES = {
    "stream-prepare-scores": "party_scores",
    "stream-party-statistics": "party_scores",
    "stream-pass-rates": "party_scores",
    "stream-counters": "counter_calls",
    "stream-coordinate": "gradient_updates",
    "stream-gradients": "party_samples",
    "stream-predict": "party_samples",
}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_runs_and_prints_rows(
    spark, awkward_dir, tmp_path, output, capsys, command
):
    options = {
        option: [table_path(awkward_dir, name)] for option, name in INPUT_TABLES.items()
    }
    options |= {
        option: [str(tmp_path / option)]
        for option in ("output", "inbox", "landing", "table", "target")
    }
    options |= {
        "extension": ["csv"],
        "load_no": ["0"],
        "cutoff": ["2025-03-24"],
        "weights": ["1", "-2", "0.5"],
    }
    options |= {"query": ["scores.top_five_scores"], "data_dir": [awkward_dir]}
    options |= {
        "sources": options["landing"],
        "file_format": ["csv"],
        "columns": ["name"],
        "robust": ["median"],
    }
    (tmp_path / "landing").mkdir()
    for name, text in {
        "1.csv": "party,name,score\na,x,1\n",
        "1.jsonl": '{"score": 1}',
        "1.txt": "line",
    }.items():
        (tmp_path / "landing" / name).write_text(text)
    if command == "ingest-samples":
        options["parties"] = [write_table(tmp_path, "parties", [("a", None, None, 1)])]
        (tmp_path / "landing" / "1.tfrecord").write_bytes(
            framed(example(party_id=[b"a"], features=[1.0]))
        )
    if command == "list-awaited":
        updates, runs = (
            load_table(spark, awkward_dir, name)
            for name in ("gradient_updates", "training_runs")
        )
        close_rounds(updates, runs, output, 0)
    if command == "show":
        StoredTable(spark, str(tmp_path / "table")).replace(spark.range(1))
    if command in STREAMED_TABLES:
        load_table(spark, awkward_dir, STREAMED_TABLES[command]).write.parquet(
            str(tmp_path / "inbox")
        )

    argv = ["--preview", "1", command]
    for option in (
        inspect.signature(cli.COMMANDS[command]).parameters.keys() & options.keys()
    ):
        argv += ["--" + option.replace("_", "-"), *options[option]]
    cli.main(argv)
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        == 2
    )


def test_train_reads_settings_from_cli_options(spark, awkward_dir, output):
    samples = table_path(awkward_dir, "party_samples")
    cli.main(
        [
            "train",
            "--samples",
            samples,
            "--output",
            output,
            "--start",
            "0.5",
            "-0.5",
            "0",
            "--rounds",
            "0",
        ]
    )
    assert StoredTable(spark, output, "model").read().first().weights == [
        0.5,
        -0.5,
        0.0,
    ]


def test_rule_option_selects_local_update_rule(spark, tmp_path, output):
    samples = write_table(
        tmp_path, "party_samples", [(1, "a", [1.0]), (2, "a", [1.0]), (3, "a", [9.0])]
    )
    rule = "partyframe.plans.training:clipped_median_update"
    cli.main(
        [
            "train",
            "--samples",
            samples,
            "--output",
            output,
            "--start",
            "1",
            "--rounds",
            "1",
            "--rule",
            rule,
        ]
    )
    assert StoredTable(spark, output, "model").read().first().weights == [0.9]


def test_invalid_input_exits_with_error_message(spark, awkward_dir, output, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                "train",
                "--samples",
                table_path(awkward_dir, "party_samples"),
                "--output",
                output,
                "--width",
                "99",
            ]
        )
    assert exc_info.value.code == 1
    assert "no usable samples of width 99" in capsys.readouterr().err
