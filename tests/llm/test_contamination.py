import pytest

from ordermill.llm.contamination import ContainmentConfig, find_contamination
from ordermill.llm.jobs import benchmark_leaks
from tests.llm.support import (
    TextGenerator,
    make_documents_df,
    get_executed_plan,
    stored,
    term_shingles,
)
from tests.support import make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def collect_matches(df):
    rows = df.collect()
    assert all(row.contaminated == bool(row.matches) for row in rows)
    return {row.doc_id: [tuple(match) for match in row.matches] for row in rows}


def brute_force_matches(documents, items):
    item_shingles = {
        item_id: shingles
        for item_id, text in items
        if (shingles := term_shingles(text))
    }

    def find_matches(doc_shingles):
        scores = (
            (i, len(item_shingles[i] & doc_shingles) / len(item_shingles[i]))
            for i in sorted(item_shingles)
        )
        return [
            (item_id, containment)
            for item_id, containment in scores
            if containment >= 0.75
        ]

    return {doc_id: find_matches(term_shingles(text)) for doc_id, text in documents}


def test_finds_expected_matches_without_shuffle(spark):
    items = [
        (1, "a b c d e f g h"),
        (1, "a b c d e f g h"),
        (2, "yes no"),
        (3, None),
        (4, "?!"),
        (None, "p q r s t"),
    ]
    texts = [
        "x A, b; c-d\n'e' F g. y",
        "a b c d e f x",
        "c d e f g h x a b c d e",
        "Yes, no!",
        "yes no x y z w",
    ]
    result_df = find_contamination(
        make_documents_df(spark, [*texts, None, "?!", "p q r s t"]),
        make_benchmark_df(spark, items),
    )
    expected = {
        0: [(1, 0.75)],
        1: [],
        2: [(1, 0.75)],
        3: [(2, 1)],
        4: [(2, 1)],
        5: [],
        6: [],
        7: [(None, 1)],
    }
    assert collect_matches(result_df) == expected
    assert "Exchange" not in get_executed_plan(result_df)


def test_finds_items_shorter_than_a_shingle_in_longer_texts(spark):
    items = [(1, "q"), (2, "r s"), (3, "t u v"), (4, "w x y z"), (5, "R, s!")]
    long_text = TextGenerator(2).prose(20_000)
    texts = [
        f"{long_text} W x; y-z",
        f"Q {long_text} r s q r s",
        "t u v w",
        "w x y a z s r",
        "t u",
        "v",
        None,
    ]
    result_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_matches(result_df) == {
        0: [(4, 1)],
        1: [(1, 1), (2, 1), (5, 1)],
        2: [(3, 1)],
        3: [],
        4: [],
        5: [],
        6: [],
    }


def test_empty_benchmark_matches_nothing(spark):
    assert collect_matches(
        find_contamination(
            make_documents_df(spark, ["a b c d e", None]), make_benchmark_df(spark, [])
        )
    ) == {0: [], 1: []}


@pytest.mark.parametrize(
    "containment",
    [ContainmentConfig(), ContainmentConfig(block_bytes=30_000)],
    ids=["one block", "blocks"],
)
def test_exact_truncated_edited_and_split_items_match_brute_force(spark, containment):
    generator = TextGenerator(1)
    items = [
        generator.prose(length) for length in (5, 6, 8, 12, 20, 35, 36, 70, 300) * 6
    ]
    texts = [generator.prose(200_000) + " " + items[0] + " " + items[4]]
    for item in items * 3:
        words = item.split()
        end = generator.randint(len(words) * 2 // 3, len(words))
        middle = len(words) // 2
        split_item = [*words[: middle + 2], generator.prose(300), *words[middle - 2 :]]
        for passage in (
            item,
            " ".join(words[:end]),
            generator.edited(item, 1 + len(words) // 20),
            " ".join(split_item),
        ):
            texts.append(
                f"{generator.prose(generator.randint(0, 200))} {passage} {generator.prose(generator.randint(0, 200))}"
            )
    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
        containment,
    )
    assert collect_matches(result_df.drop("text")) == brute_force_matches(
        enumerate(texts), enumerate(items)
    )


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    texts = [
        (document["doc_id"], document["text"])
        for document in stored(sample_dir, "documents")
    ]
    expected = brute_force_matches(
        texts,
        [(item["item_id"], item["text"]) for item in stored(sample_dir, "benchmark")],
    )
    assert any(expected.values())
    assert collect_matches(benchmark_leaks(spark, sample_dir)) == expected
