"""Source directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import edge_case_rows, random_text, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Source directory for an edge-case corpus with nulls and duplicates in every table."""
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=edge_case_rows(2000),
        labels=[(903, 1), (903, 0), (904, None), (None, 1), (905, 0)],
        benchmark=[
            (1, random_text(903, 20)),
            (1, random_text(904, 14)),
            (None, "one"),
            (2, None),
            (10, random_text(903, 15)),
        ],
        pages=[
            (1, None, None),
            (None, "http://a.com/", ""),
            (1, "", "<p>"),
            (1, "", "<p>"),
        ],
    )


@pytest.fixture(params=["sample_dir", "odd_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)
