"""Convert raw documents to training tokens in five sequential stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and ``sf_dir`` is
the directory containing the labels and benchmark tables. All stages except the last preserve the input columns. Every
stage accepts nulls, empty text, duplicate rows and empty input; see the underlying operator for how each is handled.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from partyframe.llm.corpus import (
    limit_arrow_batch_size,
    load_corpus_table,
    unused_column_name,
)
from partyframe.llm.decontamination import remove_contaminated
from partyframe.llm.line_dedup import dedup_lines
from partyframe.llm.queries import encode_and_decode, train_toxicity_model
from partyframe.llm.simhash import remove_near_duplicates
from partyframe.llm.toxicity import remove_toxic
from partyframe.session import get_session
from partyframe.sources.tables import count_and_digest, ensure_parallelism
from partyframe.storage import filesystem
from partyframe.storage.tables import StoredTable
from partyframe.storage.workspace import create_working_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``."""
    return remove_toxic(ensure_parallelism(docs), train_toxicity_model(spark, sf_dir))


def cut_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents, update ``n_chars``, and drop documents emptied as a result."""
    limit_arrow_batch_size(spark)
    count_col = unused_column_name(docs, "removed_lines")
    is_modified = col(count_col) > 0
    deduped = dedup_lines(docs, count=count_col).filter(
        ~is_modified | (col("text") != "")
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return deduped.drop(count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    limit_arrow_batch_size(spark)
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    return remove_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and digests of the IDs and the decoded bytes."""
    limit_arrow_batch_size(spark)
    return encode_and_decode(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_copied_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage.

    If ``output`` is set, one table per stage is retained there and an interrupted run resumes after the last completed
    stage. An output directory belongs to a single run: reusing it with different stages or inputs raises ValueError.
    """
    if output:
        tables = (
            load_corpus_table(spark, sf_dir, name)
            for name in ("documents", "labels", "benchmark")
        )
        manifest = json.dumps(
            {
                "stages": [name for name, _ in STAGES],
                "tables": list(map(count_and_digest, tables)),
            }
        )
        if not filesystem.claim_marker(
            spark, filesystem.join(output, "inputs.json"), manifest
        ):
            raise ValueError(
                f"{output} holds a run with other inputs or stages; choose a new output folder"
            )
    docs = load_corpus_table(spark, sf_dir, "documents")
    output = output or create_working_folder(spark, "corpus")
    for name, stage in STAGES:
        table = StoredTable(spark, output, name)
        docs = (
            table.read()
            if table.versions()
            else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the result of each stage")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data_dir, options.output).show()
