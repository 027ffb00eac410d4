"""Sample data and helpers for the corpus tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

import duckdb

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {
    "aa": "ka ki ku ma mi na no ta to shi".split(),
    "bb": "str ber gen sch ung ach üb er ei ölz".split(),
    "cc": "ло ви на ст ра ко ть ше ми да".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "12 34 ... !!",
    "a\u00a0b\u2003c\x1fd\u0085e \U0001f600 e\u0301 İ ΣΑΣ nul\x00byte",
    "same line\nsame line\n \n \nsame line\r\nother",
    "x" * 70_000,
]
CONFLICTING_COLUMN_NAMES = (
    "row Kept size rate target seed copy draw_id weight host path fit rule common fixed n_chars"
    " n_words n_tokens score lang_pred matches candidates text_hash serial shard offset group root"
    " count component_id piece ids _salt _key_source a.b a`b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def create_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect the rows and sort them by `id_col`."""
    return sorted(df.collect(), key=lambda row: row[id_col])


def run_duckdb_query(data_dir: str, table: str, query: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table and return the result rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection.sql(query).fetchall()
