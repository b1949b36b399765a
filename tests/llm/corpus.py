"""Small test corpora. All texts are synthetic, including the garbled and toxic examples."""

import random
from itertools import product

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.definitions import build_query_sql
from tests.support import make_df

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "hé",
    "ki",
    "lo",
    "mü",
    "na",
    "po",
    "ru",
    "se",
    "ti",
]
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
_WEIGHTS = [1 / rank for rank in range(1, len(WORDS) + 1)]

# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = [
    *[
        "score",
        "kept",
        "label",
        "hash",
        "count",
        "row",
        "spans",
        "start",
        "ids",
        "parts",
        "tags",
    ],
    *["component", "fingerprint", "content", "changed", "key", "_salt", "dotted.name"],
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text from synthetic words with Zipf-distributed frequencies."""
    return " ".join(rng.choices(WORDS, _WEIGHTS, k=num_words))


_LONG_TEXT = generate_text(random.Random(0), 220_000)
_SHORT_TEXT = generate_text(random.Random(1), 60)

# `make_edge_case_documents` as normalized by the operators: one non-null text per id.
EDGE_CASE_TEXTS = {
    -(2**63): _SHORT_TEXT,
    -1: "",
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "One",
    3: "one",
    4: _SHORT_TEXT,
    5: _SHORT_TEXT.replace(" ", " \n "),
    6: "İ ΟΔΟΣ é Ærø 😀 no break \x00\x1c\x85 漢字 it's  <|endoftext|> 12,5.",
    7: _LONG_TEXT,
    8: "ab" * 3000,
    9: "the greater of two texts",
    2**63 - 1: "the last",
}


def documents(
    spark: SparkSession, texts: dict[int, str | None] | list[str]
) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build `EDGE_CASE_TEXTS` documents with nulls, duplicate rows and ids, and colliding columns."""
    duplicates = [(4, _SHORT_TEXT), (9, "a lesser"), (9, None)]
    rows = [*(EDGE_CASE_TEXTS | {-1: None}).items(), *duplicates, (None, "no id")]
    rows_with_metadata = [
        (doc_id, text, "en" if i % 2 else None, None, len(text) if text else None)
        for i, (doc_id, text) in enumerate(rows)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = make_df(spark, schema, rows_with_metadata)
    return docs.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, F.lit("extra")))


def make_labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id long, label int", rows)


def run_reference_sql(query_name: str, docs: DataFrame) -> list[tuple]:
    """Run the named reference query on `docs` in DuckDB and return the sorted rows."""
    with duckdb.connect() as conn:
        conn.execute("CREATE TABLE documents (doc_id BIGINT, text TEXT)")
        rows = [tuple(row) for row in docs.select("doc_id", "text").collect()]
        conn.executemany("INSERT INTO documents VALUES (?, ?)", rows)
        return sorted(conn.sql(build_query_sql(query_name)).fetchall())
