"""Tests for URL classification with rules and boosted trees. All hostnames are fictitious."""

import random
import re

import pytest
from pyspark.sql import functions as F

from parcelwatch.llm.boosting import BoostingSettings
from parcelwatch.llm.reports import URL_RULES
from parcelwatch.llm.urls import (
    ALLOW,
    BLOCK,
    UrlModel,
    entropy,
    fit_url_model,
    classify_urls,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import make_df, random_words


def labelled_url(number: int) -> tuple[int, str, str]:
    """Return (page_id, url, verdict) for a benign URL or one with one of four suspicious lexical patterns."""
    rng, (site, page) = random.Random(number), random_words(2, number)
    suspicious_urls = [
        f"http://{rng.getrandbits(64):x}.example/{page}",
        f"https://{site}.example/{page}?a=1&b=2&c=3&d=4",
        f"https://{site}.invalid/{page}",
        f"https://{site}.example/{page}.exe",
    ]
    benign_url = f"https://{site}.example/{page}{rng.choice(['', '.html', '?page=2'])}"
    return (
        (number, rng.choice(suspicious_urls), BLOCK)
        if number % 3 == 0
        else (number, benign_url, ALLOW)
    )


def test_held_out_accuracy_without_python_udfs(spark, capsys):
    pages = make_df(
        spark,
        list(map(labelled_url, range(1500))),
        "page_id long, url string, verdict string",
    )
    model = fit_url_model(pages.filter("page_id < 1000"), BoostingSettings(trees=4))
    predictions = classify_urls(pages.filter("page_id >= 1000"), [], model)
    assert (
        sum(
            row.verdict == labelled_url(row.page_id)[2] for row in predictions.collect()
        )
        >= 0.97 * 500
    )
    predictions.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_trees_are_independent_of_partitioning_and_broadcast_joins(spark, request):
    pages = make_df(
        spark,
        list(map(labelled_url, range(300))),
        "page_id long, url string, verdict string",
    )
    trees = fit_url_model(pages, BoostingSettings(trees=2, depth=2)).trees
    request.getfixturevalue("as_if_large")
    assert (
        fit_url_model(pages.repartition(7), BoostingSettings(trees=2, depth=2)).trees
        == trees
    )


def test_rules_handle_edge_cases_column_collisions_and_missing_labels(spark):
    cases = [
        (
            "http://A.Example.NET/en/x?y=/z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("ftp://net/#http://org/fr/", "net", "/", "net/", BLOCK),
        ("http://example.net?x=/", "example.net", "", None, ALLOW),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, ALLOW),
        (
            "://É.example.com/de/\n" + "x" * 50_000,
            "É.example.com",
            "/de/\n" + "x" * 50_000,
            "example.com/de/",
            BLOCK,
        ),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ] * 2
    schema = "page_id long, url string, verdict string, host string, score string, affix string"
    pages = make_df(
        spark,
        [(None, url, None, "extra", "extra", "extra") for url, *_ in cases],
        schema,
    )
    model = fit_url_model(pages)
    assert_same_rows(
        classify_urls(pages, URL_RULES, model).collect(),
        [(None, *case, 0.5) for case in cases],
    )
    assert classify_urls(pages.limit(0), URL_RULES, model).collect() == []


def test_model_save_and_load_preserves_trees_and_statistics(spark, output_dir):
    pages = make_df(
        spark,
        list(map(labelled_url, range(300))),
        "page_id long, url string, verdict string",
    )
    model = fit_url_model(pages, BoostingSettings(trees=1, depth=2))
    model.save(spark, output_dir)
    loaded = UrlModel.load(spark, output_dir)
    assert loaded.trees == model.trees and model.trees[1].children
    assert sorted(loaded.statistics.collect()) == sorted(model.statistics.collect())


def test_entropy(spark):
    expected_bits = {"": 0, "aaaa": 0, "abab": 1, "a\n😀a": 1.5}
    actual = make_df(spark, [(text,) for text in expected_bits], "text string").select(
        "text", entropy(F.col("text"))
    )
    assert dict(actual.collect()) == pytest.approx(expected_bits)
