"""End-to-end corpus jobs that read a source directory and return a result. Long outputs are reported as digests."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size, stack

from playmart.llm.context_tree import score_texts
from playmart.llm.decontamination import measure_contamination
from playmart.llm.frames import read_table, text
from playmart.llm.sentence_pieces import sample_segmentations
from playmart.llm.simhash import group_near_duplicates
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.token_files import read_token_files, write_token_files
from playmart.llm.toxicity import score_toxicity, train_toxicity
from playmart.llm.url_filter import classify_urls, lacks_prose
from playmart.llm.word_spans import normalize_whitespace
from playmart.sources.scratch import new_folder

# Documents are split into five folds by id. Each model holds out one fold for evaluation.
NUM_FOLDS = 5
TOXICITY_TEST_FOLD = 0
LANGUAGE_TEST_FOLD = 1

EOS_TOKEN_ID = 2

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def in_fold(fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS).eqNullSafe(
        fold
    )


def read_training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the toxicity labels, excluding the test fold."""
    return read_table(spark, source_dir, "labels").filter(~in_fold(TOXICITY_TEST_FOLD))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a context-tree model trained on four of the five folds."""
    return score_texts(
        read_table(spark, source_dir, "documents"), ~in_fold(LANGUAGE_TEST_FOLD)
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated passages and report each document's word counts and a hash of its remaining text."""
    cleaned_df = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    text_hash = sha2(normalize_whitespace(text()), 256)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", text_hash.alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging those held out from training."""
    docs = read_table(spark, source_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, source_dir))
    )
    return scored_df.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items they match."""
    overlap_df = measure_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("items")).alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page's URL using :data:`URL_RULES`, falling back to how many similar pages lack prose."""
    rules_df = spark.range(1).select(
        stack(lit(len(URL_RULES)), *map(lit, chain(*URL_RULES)))
    )
    rules_df = rules_df.toDF("verdict", "host", "path")
    return classify_urls(
        read_table(spark, source_dir, "pages"), lacks_prose(col("html")), rules_df
    )


def sampled_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document and check that each decodes to the original text."""
    return sample_segmentations(read_table(spark, source_dir, "documents"))


def packed_tokens(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, by default under the shared directory, and summarize their contents."""
    output_dir = output_dir or new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, source_dir, "documents"), output_dir, EOS_TOKEN_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _array_size(values: Column) -> Column:
    return size(values).cast("long")
