import math
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ordermill import cli
from ordermill.llm.jobs import JOBS, URL_RULES, URL_RULES_SQL, read_table
from ordermill.llm.urls import Rule, UrlModel, filter_urls, train_url_model, split_url
from tests.llm.support import get_executed_plan, query_parquet_table
from tests.support import assert_same_rows, make_df, collect_tuples

BLOCKS_NOTHING = UrlModel([-9.0, 0.0])
BLOCKS_ALL = UrlModel([9.0, 0.0])


def make_pages_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic labelled URLs whose classes differ only in their topic keywords."""
    topics = (
        "library college research garden northern daily museum",
        "casino jackpot viagra cheap pills poker warez",
    )
    url_templates = "https://{}-{}.example.com/", "http://www.example.org/{}/{}.html"
    rows = [
        (template.format(*pair), label)
        for label, words in enumerate(topics)
        for pair in permutations(words.split(), 2)
        for template in url_templates
    ]
    return make_df(spark, "url string, label int", rows)


@pytest.fixture(scope="module")
def model(labelled):
    return train_url_model(labelled.where("crc32(url) % 5 != 0"))


def test_url_parsing_and_rule_matching(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("http://A.Éxample.NET/X?y/z", "a.Éxample.net", "/X", "net/", "block"),
        (
            "http://example.net/en/a#b",
            "example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://www.example.net/en", "www.example.net", "/en", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?next=http://a.org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        (
            "x\n://m.example.com/de/\nb",
            "m.example.com",
            "/de/\nb",
            "example.com/de/",
            "block",
        ),
    ]
    verdicts_df = filter_urls(
        make_pages_df(spark, [case[0] for case in cases]), BLOCKS_NOTHING, URL_RULES
    )
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_rule_overrides_model_and_first_rule_wins_ties(spark):
    rules = [Rule("allow", "A.org"), Rule("block", "a.org")]
    verdicts_df = filter_urls(
        make_pages_df(spark, ["http://a.org/", "http://b.org/"]), BLOCKS_ALL, rules
    )
    assert_same_rows(
        verdicts_df.select("host", "verdict"), [("a.org", "allow"), ("b.org", "block")]
    )
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(verdicts_df, BLOCKS_ALL, [Rule("deny", "a.org")])


def test_rules_match_reference_sql_on_sample_data(spark, sample_dir):
    verdicts_df = filter_urls(
        read_table(spark, sample_dir, "pages"), BLOCKS_NOTHING, URL_RULES
    )
    actual_df = verdicts_df.select(
        "page_id", "host", "path", "rule", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(actual_df, query_parquet_table(sample_dir, "pages", URL_RULES_SQL))


def test_classifies_held_out_and_unseen_urls(spark, labelled, model):
    held_out_df = filter_urls(labelled.where("crc32(url) % 5 = 0"), model)
    assert (
        held_out_df.agg(
            F.avg(F.expr("int((verdict = 'block') = (label = 1))"))
        ).first()[0]
        >= 0.95
    )
    # These URLs are made up for the test.
    expected = {
        "https://best-casinos-jackpots.test/": "block",
        "http://host.test/viagra/cheap-pills.php": "block",
        "https://library.northern-college.test/research/2024": "allow",
        "https://qwzx.test/": "allow",
        "https://a.test/" + "gardening/" * 50_000: "allow",
    }
    assert (
        dict(
            collect_tuples(
                filter_urls(make_pages_df(spark, expected), model).select(
                    "url", "verdict"
                )
            )
        )
        == expected
    )


def test_score_is_sigmoid_of_summed_distinct_ngram_weights(spark, model):
    verdicts_df = filter_urls(make_pages_df(spark, ["http://aaaa/a1-23"]), model)
    score, buckets = verdicts_df.select(
        "score", model.features(*split_url(F.col("url")))
    ).first()
    # " aaaa " has 3 + 3 + 2 distinct character n-grams of length 3 to 5, and " a0 0 " has 4 + 3 + 2.
    assert len(buckets) == 1 + 8 + 9
    assert score == pytest.approx(
        1 / (1 + math.exp(-sum(model.weights[bucket] for bucket in buckets)))
    )
    assert not any(
        operator in get_executed_plan(verdicts_df)
        for operator in ("Python", "Exchange")
    )


def test_every_url_scores_one_half_without_labels(spark):
    model = train_url_model(
        make_df(spark, "url string, label int", [(None, 1), ("http://a/", None)]),
        steps=1,
    )
    assert collect_tuples(
        filter_urls(make_pages_df(spark, ["http://a/"]), model).select("score")
    ) == [(0.5,)]


def test_job_trains_on_labels_table_in_data_dir(spark, labelled, tmp_path):
    labelled.write.parquet(str(tmp_path / "url_labels.parquet"))
    urls = [
        "https://casino-poker.test/",
        "https://garden-museum.test/",
        "https://casino.org/fr/",
    ]
    make_df(spark, "page_id long, url string", enumerate(urls)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    cli.main(["url_verdicts", str(tmp_path), "--save", str(tmp_path / "out")], JOBS)
    verdicts_df = spark.read.parquet(str(tmp_path / "out")).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(0, None, "block"), (1, None, "allow"), (2, "org/fr/", "allow")]
    )
