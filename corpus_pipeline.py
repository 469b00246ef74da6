"""Convert raw documents into token ids for training.

Filters out toxic, near-duplicate and benchmark-contaminated documents, redacts credentials, and tokenizes the
rest. The source directory must contain ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns,
regardless of their contents. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.frames import read_table, materialize
from playmart.llm.queries import read_training_labels
from playmart.llm.secret_scan import redact_secrets
from playmart.llm.sentence_pieces import sample_segmentations
from playmart.llm.simhash import drop_near_duplicates
from playmart.llm.toxicity import drop_toxic, train_toxicity
from playmart.session import start_session
from playmart.sources.scratch import release


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Train a toxicity classifier and drop flagged documents. Keep all documents if none are labeled toxic."""
    return drop_toxic(
        docs, train_toxicity(docs, read_training_labels(spark, source_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Also deduplicate identical rows and null or blank texts."""
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace credentials with placeholders and recompute ``n_chars``. Null texts remain null."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document. Null or empty text yields one empty encoding."""
    return sample_segmentations(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", hide_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all stages, keeping each output as Parquet in the shared directory until the next stage has read it."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = materialize(stage(spark, docs, source_dir))
        release(stage_input)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("sources", help="folder that holds the source tables")
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    run(start_session(), arguments.sources).write.parquet(arguments.output)
