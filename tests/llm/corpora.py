"""Small test corpora. Every text, name and credential in them is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playmart.sources.readers import create_local_dataframe

Document = tuple[int | None, str | None]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row fingerprint first size root count unit carried score toxic draw spans words hashes start hash host "
    "path shape bad rule seed sample ids findings origin next _position _table_key"
).split()

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "toxic": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def random_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate seeded random text from words of at least two syllables."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su té ro vi wa zu".split()
    word_ids = (10 + rng.randrange(vocabulary) for _ in range(num_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_rows(long_text_words: int = 20_000) -> list[Document]:
    """Return edge-case documents.

    Covers null and blank texts, null and duplicate IDs, duplicate rows, unusual characters, and a long text and word.
    """
    return [
        (-7, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (None, None),
        (None, random_text(900, 60)),
        *[(903, random_text(903, 50))] * 2,
        (904, random_text(904, 45)),
        (904, random_text(905, 45)),
        (905, "One"),
        (
            906,
            " ÉCOLE İstanbul ſ\u212a a\x00b c\x1cd e\xa0f g\x85h\u2028i 😀 漢字　語\n\nEnd. ",
        ),
        (907, random_text(907, long_text_words)),
        (2**63 - 1, "x" * 3000 + " y"),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and the :data:`CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_local_dataframe(spark, list(rows), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add any :data:`CONFLICTING_COLUMNS` that it lacks."""
    return df.repartition(3).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def write_corpus(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    tables["documents"] = [
        (*row, None, "test", row[1] and len(row[1]) or 0)
        for row in tables.get("documents", [])
    ]
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema.items())),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(source_dir: str, name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a source table as a list of tuples."""
    table = pq.read_table(f"{source_dir}/{name}.parquet", columns=[*columns])
    return [tuple(row.values()) for row in table.to_pylist()]


def sorted_tuples(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def split(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
