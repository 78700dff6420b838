"""Test URL rules against brute-force matching and the boosted trees on held-out data. All URLs are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curbline.llm import queries
from curbline.llm.boosted_trees import fit_forest
from curbline.llm.url_filter import (
    drop_blocked,
    features,
    classify_urls,
    train_url_model,
)
from curbline.llm.url_rules import apply_rules
from curbline.operators.scratch import materialize
from tests.llm.corpora import generate_text, collect_tuples

_RULES = [
    *queries.URL_RULES,
    ("A.Example.org", None, "block"),
    ("b.test", "/x", "allow"),
    ("b.test", "/x", "block"),
    ("test", "/x/y", "allow"),
    (None, "/", "block"),
]
_EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "x://ORG/",
        "http://org",
        "http://borg/",
        "http://org.net/?u=http://org/",
    ),
    *(
        "HTTP://WWW.EXAMPLE.ORG/es/É?q#f",
        "http://example.org/ES/",
        "http://example.org/en/19",
    ),
    *(
        "http://example.org/en/2",
        "http://example.org?/es/",
        "http://example.org:80/es/",
        "http://É.com/de/\n",
    ),
    *("http://x.a.example.org/es/1", "http://a.example.org", "http://b.test/x/y"),
    "http://" + "a." * 100_000 + "com/fr/" + "b" * 500_000,
]


def _pages_df(spark, urls):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return pages_df.selectExpr(
        "*",
        *(f"'own' AS {name}" for name in ("host", "rule", "place", "score", "suffix")),
    )


def _rules_df(spark, rules=_RULES):
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def _expected_rule_match(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    rules = [
        (host_suffix.lower(), path_prefix or "", verdict)
        for host_suffix, path_prefix, verdict in _RULES
        if host_suffix
    ]
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(None, None))
    return url, host, path, rule, verdict


def _generate_labelled_urls(seed):
    """Return a (url, verdict) pair: a normal article, or spam with a random host, suspicious query string or spam TLD."""
    rng = random.Random(seed)
    host, path = (
        generate_text(seed + offset, n).replace(".", "").replace(" ", "/")
        for offset, n in ((0, 1), (1, seed % 4 + 1))
    )
    noise = "".join(rng.choices(string.ascii_lowercase + string.digits * 3, k=12))
    spam_urls = [
        f"{noise}.example/{path}",
        f"{host}.example/{path}?a=1&b={noise}&c=3",
        f"{host}.invalid/{path}",
    ]
    benign_url = f"{host}.{rng.choice(['example', 'test'])}/{path}{rng.choice(['', '?page=2', '.html'])}"
    return (
        (f"http://{rng.choice(spam_urls)}", "block")
        if seed % 3 == 0
        else (f"http://{benign_url}", "allow")
    )


def test_longest_matching_rule_takes_precedence(spark, without_broadcasts):
    pages_df = _pages_df(spark, _EDGE_CASE_URLS)
    actual = collect_tuples(apply_rules(pages_df.union(pages_df), _rules_df(spark)))
    assert Counter(actual) == Counter(
        [
            (page_id, *_expected_rule_match(url))
            for page_id, url in enumerate(_EDGE_CASE_URLS)
        ]
        * 2
    )
    with pytest.raises(ValueError, match="1 rules have a verdict other"):
        apply_rules(pages_df, _rules_df(spark, [("org", "/", "deny")]))


def test_extracts_lexical_features():
    parts = ("http://a-1.b/c/22/?x=%20&y#z&", "a-1.b", "/c/22/", "x=%20&y")
    (actual,) = features(
        *(pa.array([part]) for part in parts[:3]), pa.array([[0.1, 0.2, 0.3, 0.4]])
    )
    expected = []
    for part in parts:
        char_freqs = [count / len(part) for count in Counter(part).values()]
        expected += [
            len(part),
            sum(map(str.isdigit, part)) / len(part),
            -sum(p * math.log2(p) for p in char_freqs),
        ]
    assert actual.tolist() == pytest.approx(
        [*expected, 2, 2, 2, 1, 1, 0.1, 0.2, 0.3, 0.4]
    )


def test_trees_learn_feature_interaction_and_respect_monotonic_constraint():
    examples = np.random.default_rng(1).random((4000, 3)).round(1)
    labels = (examples[:, 0] > 0.7) != (examples[:, 1] > 0.3)
    forest = fit_forest(examples[:3000], labels[:3000], n_trees=30, depth=2, rate=0.3)
    assert np.array_equal(forest.probabilities(examples[3000:]) > 0.5, labels[3000:])
    constrained_forest = fit_forest(
        examples[:, :1], examples[:, 0] < 0.5, n_trees=5, depth=2, rate=0.3, rising=[0]
    )
    assert len(set(constrained_forest.probabilities(examples[:, :1]))) == 1


def test_classifies_held_out_urls_and_rules_override_model(spark):
    train_rows = [_generate_labelled_urls(seed) for seed in range(1500)]
    held_out = dict(map(_generate_labelled_urls, range(2000, 2300)))
    train_df = spark.createDataFrame(
        train_rows * 2 + [(None, "block"), ("x", None)], "url string, verdict string"
    )
    pages_df = _pages_df(spark, [*held_out, *_EDGE_CASE_URLS])
    verdicts_df = classify_urls(
        apply_rules(pages_df, _rules_df(spark)),
        train_url_model(train_df, max_examples=1000),
    )
    verdicts_df = materialize(verdicts_df, "verdicts")
    actual = dict(collect_tuples(verdicts_df, "url", "verdict"))
    assert (
        np.mean([actual[url] == verdict for url, verdict in held_out.items()]) >= 0.98
    )
    assert all(
        _expected_rule_match(url)[-1] in (None, actual[url])
        and actual[url] in ("allow", "block")
        for url in _EDGE_CASE_URLS
    )
    allowed_df = drop_blocked(pages_df, verdicts_df)
    assert allowed_df.columns == pages_df.columns
    assert {url for (url,) in collect_tuples(allowed_df, "url")} == {
        url for url, verdict in actual.items() if verdict == "allow"
    }


@pytest.mark.parametrize("urls", [[], [None, "http://a.test/"]], ids=len)
def test_allows_all_urls_without_rules_or_labels(spark, urls):
    rule_results_df = apply_rules(_pages_df(spark, urls), _rules_df(spark, []))
    assert collect_tuples(
        classify_urls(rule_results_df, train_url_model(rule_results_df)),
        "verdict",
        "score",
    ) == [("allow", 0.5)] * len(urls)


def test_url_verdicts_query_blocks_abusive_hosts_without_matching_rule(
    spark, data_root
):
    unmatched_rows = (
        queries.url_verdicts(spark, f"{data_root}/sf0.1")
        .where("rule IS NULL")
        .collect()
    )
    is_abusive = [
        bool(set(re.split(r"\W", row.host)) & set(queries.ABUSE_WORDS))
        for row in unmatched_rows
    ]
    assert (
        sum(is_abusive) > 20
        and [row.verdict == "block" for row in unmatched_rows] == is_abusive
    )
