"""Synthetic text generation and simple reference implementations of the operators."""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.support import make_df

_SYLLABLES = (
    "ba be do fa gi ho ju ka le mi no pu ra se ti vo wa xe yo zu an er in or us".split()
)
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases for word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\u00a0\u2003",
    "軽量 🚲 e\u0301",
    "\0 \x1f\x85",
    "a\nb\n\nb\n",
]


class TextGenerator(random.Random):
    """Generates reproducible synthetic text with prose-like statistics."""

    def words(self, n_words):
        return [
            "".join(self.choices(_SYLLABLES, k=self.choice((1, 2, 2, 3, 4))))
            for _ in range(n_words)
        ]

    def prose(self, n_words):
        words, sentences = self.words(n_words), []
        while words:
            length = self.randint(4, 14)
            sentences.append(" ".join(words[:length]).capitalize() + ".")
            del words[:length]
        return " ".join(sentences)

    def edited(self, text, n_edits):
        words = text.split()
        for position in self.sample(range(len(words)), n_edits):
            words[position] = "".join(self.words(3))
        return " ".join(words)


def make_documents_df(spark, texts):
    """Build a DataFrame of the texts with a sequential ``doc_id`` starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def collect_sorted_by_id(df):
    return sorted(df.collect(), key=lambda row: row[0])


def stored(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def query_parquet_table(data_dir, table, sql):
    with duckdb.connect() as connection:
        connection.register(table, pq.read_table(Path(data_dir) / f"{table}.parquet"))
        return connection.sql(sql).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shingle_set(words, width=5):
    return set(zip(*(words[start:] for start in range(width)))) or (
        {tuple(words)} if words else set()
    )


def word_shingles(text):
    return shingle_set(
        re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER_ASCII))
    )


def term_shingles(text):
    return shingle_set([term.lower() for term in re.findall(r"[^\W_]+", text or "")])


def brute_force_duplicate_groups(texts_by_id):
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each text, using all-pairs Jaccard similarity."""
    shingles = {doc_id: word_shingles(text) for doc_id, text in texts_by_id.items()}
    parents = {doc_id: doc_id for doc_id in texts_by_id}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    return [
        (doc_id, len(shingles[doc_id]), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id in texts_by_id
    ]
