"""Test the pipeline end to end on a synthetic corpus with toxic text, duplicates, contamination and a credential."""

import pytest
from pyspark.sql.functions import coalesce, col, lit

import corpus_pipeline
from playmart.llm import queries
from playmart.llm.frames import read_table, materialize
from playmart.llm.sentence_pieces import decode_pieces
from tests.llm.corpora import (
    edge_case_rows,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_drops_or_redacts_only_its_target_rows(spark, tmp_path):
    clean = [(n, random_text(n, 60)) for n in range(300)]
    toxic = [(n, f"grobbish {random_text(n, 60)} snarfle") for n in range(300, 340)]
    duplicates = [
        (400, random_text(1, 60)),
        (401, random_text(2, 60).replace(" ", "\n")),
    ]
    contaminated_row = (500, f"{random_text(500, 60)} {random_text(501, 20)}")
    secret_row = (600, "Use token=Zk3pQ9xT7vLw2b now.")
    source_dir = write_corpus(
        tmp_path,
        documents=[
            *clean,
            *toxic,
            *duplicates,
            contaminated_row,
            secret_row,
            *edge_case_rows(),
        ],
        labels=[(n, int(n >= 300)) for n in range(0, 340, 2)],
        benchmark=[(1, random_text(501, 20))],
    )
    blank_or_duplicate = [
        (None, None),
        *edge_case_rows()[1:3],
        (903, random_text(903, 50)),
    ]
    removed_by_stage = [
        toxic,
        duplicates + blank_or_duplicate,
        [contaminated_row],
        [secret_row],
    ]

    docs_df = with_conflicting_columns(read_table(spark, source_dir, "documents"))
    for (_, stage), expected_removed in zip(corpus_pipeline.STAGES, removed_by_stage):
        output_df = materialize(stage(spark, docs_df, source_dir))
        assert output_df.dtypes == docs_df.dtypes
        assert sorted_tuples(
            docs_df.select("doc_id", "text").exceptAll(
                output_df.select("doc_id", "text")
            )
        ) == sorted_tuples(expected_removed)
        docs_df = output_df
    assert sorted_tuples(docs_df.filter("doc_id = 600").select("text", "n_chars")) == [
        ("Use token=[SECRET] now.", 23)
    ]

    encoded_df = corpus_pipeline.run(spark, source_dir).filter("sample = 0")
    decoded_df = encoded_df.select("doc_id", decode_pieces(spark, col("ids")))
    assert sorted_tuples(decoded_df) == sorted_tuples(
        docs_df.select("doc_id", coalesce("text", lit("")))
    )
