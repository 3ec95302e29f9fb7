import pytest

from ordermill.llm import near_duplicates
from ordermill.llm.jobs import duplicate_groups
from ordermill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    brute_force_duplicate_groups,
    make_documents_df,
    stored,
)
from tests.support import assert_same_rows, make_df

SMALL_BLOCK_SIMILARITY = SimilarityConfig(block_documents=8)


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_groups_match_hand_computed_values(spark):
    rows = [
        # A one-word shift shares 6 of 8 shingles, exactly the threshold. The ends of the chain share 5 of 9.
        (7, numbered_words(0, 11)),
        (-2, numbered_words(1, 12).upper()),
        (5, numbered_words(2, 13).replace(" ", "\n\t")),
        (6, numbered_words(4, 15)),
        (10, "Two words"),
        (11, " two  WORDS"),
        (12, "two words more"),
        (13, "É"),
        (14, "é"),
        (20, None),
        (21, None),
        (22, " "),
        (30, "a lesser text"),
        (30, "two words"),
        (30, "two words"),
        (None, "two words"),
    ]
    corpus_df = make_df(spark, "doc_id long, text string", rows)
    assert_same_rows(
        find_near_duplicate_groups(corpus_df),
        [
            *[(7, 7, -2, False), (-2, 7, -2, True), (5, 7, -2, False), (6, 7, 6, True)],
            *[
                (10, 1, 10, True),
                (11, 1, 10, False),
                (12, 1, 12, True),
                (13, 1, 13, True),
                (14, 1, 14, True),
            ],
            *[
                (20, 0, 20, True),
                (21, 0, 21, True),
                (22, 0, 22, True),
                (30, 1, 10, False),
                (None, 1, None, True),
            ],
        ],
    )


def test_drop_near_duplicates_returns_unique_rows_with_all_columns(spark):
    rows = [
        (1, "a b", 5, "x"),
        (1, "a b", 5, "x"),
        (2, "A B", 6, "y"),
        (3, None, 7, None),
        (None, "a b", 8, "z"),
    ]
    corpus_df = make_df(
        spark, "key long, body string, id int, `kept.size` string", rows
    )
    assert_same_rows(
        drop_near_duplicates(corpus_df, id_col="key", text_col="body"),
        [rows[0], *rows[3:]],
    )


def test_empty_input_returns_empty_result_with_schema(spark):
    result_df = find_near_duplicate_groups(make_documents_df(spark, []))
    assert result_df.collect() == []
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SMALL_BLOCK_SIMILARITY],
    ids=["one tile", "many tiles"],
)
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, like_a_cluster, similarity
):
    generator = TextGenerator(1)
    base_text = generator.prose(150)
    passage = generator.prose(100)
    long_text = generator.prose(60_000)
    chain = [generator.prose(120)]
    for _ in range(40):
        chain.append(generator.edited(chain[-1], 3))
    variants = [
        generator.edited(base_text, generator.randint(0, 7)) for _ in range(200)
    ]
    texts = [
        *variants,
        *(generator.edited(text, 2) for text in variants[:60]),
        *(f"{generator.prose(generator.randint(5, 60))} {passage}" for _ in range(150)),
        *chain,
        *[
            long_text,
            generator.edited(long_text, 1500),
            long_text[: len(long_text) * 7 // 10],
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts).repartition(3), similarity
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(dict(enumerate(texts))))


def test_large_clusters_and_common_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    generator = TextGenerator(2)
    max_tile_sizes = []
    original_link_in_tiles = near_duplicates._link_in_tiles
    dense_base = generator.prose(300)
    star_center = generator.prose(300)
    passage = generator.prose(100)
    texts = [
        *(generator.edited(dense_base, 1) for _ in range(600)),
        # These are near-duplicates of their original, which comes last, but not of one another.
        *(generator.edited(star_center, 8) for _ in range(599)),
        star_center,
        *(f"{passage} {generator.prose(20)}" for _ in range(600)),
    ]

    def record_max_tile_size(assignments_df, *args):
        max_tile_sizes.append(
            assignments_df.groupBy("hub", "tile")
            .count()
            .groupBy()
            .max("count")
            .first()[0]
        )
        return original_link_in_tiles(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_in_tiles", record_max_tile_size)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_MEMBERS", 0)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), SimilarityConfig(block_documents=32)
    )
    assert sorted(row.doc_id for row in groups_df.where("kept").collect()) == [
        0,
        600,
        *range(1200, 1800),
    ]
    chain_pass_max, center_pass_max, final_pass_max = max_tile_sizes
    assert chain_pass_max < 100 and center_pass_max < 60 and final_pass_max is None


def test_lsh_band_count_is_derived_from_threshold():
    for threshold in (0.5, 0.75, 0.9, 1):
        assert (1 - threshold**4) ** SimilarityConfig(threshold).n_bands <= 1e-6
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0)


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts_by_id = {
        document["doc_id"]: document["text"]
        for document in stored(sample_dir, "documents")
    }
    assert_same_rows(
        duplicate_groups(spark, sample_dir), brute_force_duplicate_groups(texts_by_id)
    )
