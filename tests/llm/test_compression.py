import base64

import numpy as np
from zstandard import ZstdCompressor

from ordermill.llm.compression import WORD_COUNTS_SQL, QualityRules, apply_quality_rules
from ordermill.llm.jobs import compression_bands
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    collect_sorted_by_id,
    query_parquet_table,
    stored,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_counts_match_hand_computed_values(spark):
    phrase = "a b c d e"
    filler = [f"w{number}" for number in range(40)]
    texts = [
        None,
        "é# <b>\n\n \né# <b>\né# <b>\r\n",
        "x x x x x x y",
        " ".join([phrase, *filler, phrase]),
        " ".join([phrase, *filler[1:], phrase]),
    ]
    assert_same_rows(
        apply_quality_rules(make_documents_df(spark, texts)).select(*COUNT_COLUMNS),
        [
            (0, 0, 0, 0, 0, 0, True),
            (1, 6, 15, 9, 1, 0, True),
            (2, 7, 7, 0, 0, 6, True),
            (3, 50, 120, 0, 0, 10, False),
            (4, 49, 118, 0, 0, 10, True),
        ],
    )


def test_counts_match_reference_sql(spark, tmp_path):
    generator = TextGenerator(1)
    repetitive = [" ".join(generator.choices("ab\n", k=length)) for length in range(60)]
    make_documents_df(
        spark, [*EDGE_CASE_TEXTS, *repetitive, *repetitive]
    ).write.parquet(str(tmp_path / "documents.parquet"))
    expected = query_parquet_table(tmp_path, "documents", WORD_COUNTS_SQL)
    assert_same_rows(
        compression_bands(spark, str(tmp_path)).select(*COUNT_COLUMNS), expected
    )


def test_sample_counts_match_sql_and_high_quality_documents_are_prose(
    spark, sample_dir
):
    result_df = compression_bands(spark, sample_dir)
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS),
        query_parquet_table(sample_dir, "documents", WORD_COUNTS_SQL),
    )
    high_quality_ids = {
        label["doc_id"] for label in stored(sample_dir, "labels") if label["quality"]
    }
    assert all(
        row.kept != row.base_failed
        for row in result_df.collect()
        if row.doc_id in high_quality_ids
    )


def test_assigns_compression_bands(spark):
    generator = TextGenerator(2)

    def make_noise(n_words):
        return " ".join(
            base64.b85encode(generator.randbytes(20)).decode() for _ in range(n_words)
        )

    def make_repetitive_text(n_lines):
        return "\n".join(
            f"unfortunately unavailable article {number}" for number in range(n_lines)
        )

    cases = [
        *(
            (generator.prose(length), "prose")
            for length in (10, 30, 100, 1000, 300_000)
        ),
        *((make_repetitive_text(n_lines), "repetitive") for n_lines in (20, 5000)),
        *((make_noise(n_words), "incompressible") for n_words in (30, 5000)),
        (make_repetitive_text(600) + " " + make_noise(500), "repetitive"),
    ]
    rows = collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, [text for text, _ in cases]))
    )
    assert [(row.base_failed, row.band, row.kept) for row in rows] == [
        (False, b, b == "prose") for _, b in cases
    ]
    for row in rows:
        text_bytes = row.text.encode()
        assert row.compression_ratio == len(
            ZstdCompressor(level=3).compress(text_bytes)
        ) / len(text_bytes)
    # The last text has an acceptable overall ratio; only the per-chunk checks flag it.
    assert 0.3 < rows[-1].compression_ratio < 0.5
    assert rows[-1].n_repetitive_chunks and rows[-1].n_incompressible_chunks


def test_ratio_bounds_depend_on_length_and_are_inclusive():
    rules = QualityRules(bands=((100, 0.5, 1.0), (10_000, 0.25, 0.5)))
    lengths = np.array([99, 100, 100, 1000, 1000, 10**9])
    ratios = np.array([0.0, 0.5, 0.49, 0.37, 0.76, 0.5])
    too_low, too_high = rules.outside(lengths, ratios)
    assert np.flatnonzero(too_low).tolist() == [2, 3]
    assert np.flatnonzero(too_high).tolist() == [4]
