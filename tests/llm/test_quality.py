"""Test perplexity against a reference Kneser-Ney model and the quality filter against labels. Junk text is synthetic."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbline.llm import queries
from curbline.llm.kneser_ney import FALLBACK_DISCOUNTS, discounts, train_ngram_model
from curbline.llm.perplexity import compute_perplexities
from curbline.llm.quality import classify_quality, drop_rejected
from curbline.llm.word_classes import N_SYMBOLS, encode_symbols
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_tuples,
)


def _words(text):
    words = re.findall(r"\w+|[^ ]", (text or "").strip())
    return [
        f"{word} again" if word == prev_word else word
        for prev_word, word in zip([None, *words], words)
    ]


def _prose_with_random_words(seed, n_words):
    """Generate prose with long words replaced by random letters, so it differs from clean text only in vocabulary."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return re.sub(
        r"\w{6,}",
        lambda match: "".join(rng.choices(letters, k=len(match[0]))),
        generate_text(seed, n_words),
    )


class _ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(
            ngram for text in filter(None, texts) for ngram in self.grams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for context_length in reversed(range(order)):
            self.discounts[context_length] = (0, *discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        symbols = ["<start>"] * (self.order - 1) + _words(text) + ["<end>"]
        return list(zip(*(symbols[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if ngram[1:] else 1 / N_SYMBOLS
        if not (follower_counts := self.followers.get(ngram[:-1])):
            return lower_order_prob
        count = follower_counts.get(ngram[-1], 0)
        discount = self.discounts[len(ngram) - 1]
        backoff_mass = sum(discount[min(n, 3)] for n in follower_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(follower_counts.values())

    def perplexity(self, text):
        return math.exp(
            -sum(map(math.log, map(self.probability, self.grams(text))))
            / len(self.grams(text))
        )


def _leave_one_out_perplexity(text, train_texts, order):
    """Return the perplexity of `text` under a model trained without it, using discounts from the full training set."""
    model = _ReferenceNgramModel(
        [other for other in train_texts if other != text], order
    )
    model.discounts = _ReferenceNgramModel(train_texts, order).discounts
    return model.perplexity(text)


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 100, 2: 50})
        == discounts({1: 100, 2: 1, 3: 90, 4: 1})
        == FALLBACK_DISCOUNTS
    )


def test_distinct_tokens_get_distinct_symbols():
    symbols, offsets = encode_symbols(
        pa.array(["the the cat,dog Dog\ttiger tiger", None, "tiger"])
    )
    the, the_again, cat, comma, dog, capital_dog, tiger, tiger_again, next_tiger = (
        symbols
    )
    assert offsets.tolist() == [0, 8, 8, 9] and next_tiger == tiger
    assert len({the, the_again, cat, comma, dog, capital_dog, tiger, tiger_again}) == 8
    words = ["a" * length for length in range(1, 50)] + [
        "a" * pos + "b" + "a" * (40 - pos) for pos in range(41)
    ]
    assert (
        len(set(encode_symbols(pa.array([" ".join(words), ",".join(words)]))[0]))
        == len(words) + 1
    )


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexities_match_reference_model(spark, without_broadcasts, order):
    train_texts = [generate_text(seed, 150) for seed in (*range(20), 1)] + [None, ""]
    texts = train_texts[:3] + [
        generate_text(99, 300),
        generate_text(98, 50, "bb"),
        "ka",
        "### ###\n" * 9,
    ]
    model = train_ngram_model(
        documents(spark, list(enumerate(train_texts))),
        order,
        shard_grams=90,
        block_bytes=1500,
    )
    reference = _ReferenceNgramModel(train_texts, order)
    context = reference.grams(train_texts[0])[5][:-1]
    vocab_probs = [
        reference.probability((*context, word)) for word in reference.followers[()]
    ]
    assert sum(vocab_probs) + (N_SYMBOLS - len(vocab_probs)) * reference.probability(
        (*context, "<unseen>")
    ) == pytest.approx(1)
    scored_df = compute_perplexities(
        documents(spark, list(enumerate(texts))).toDF("key", "text"),
        model,
        block_bytes=900,
    )
    _, actual, held_out = zip(
        *sorted(collect_tuples(scored_df, "key", "perplexity", "held_out"))
    )
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )
    assert held_out[:3] == pytest.approx(
        [_leave_one_out_perplexity(text, train_texts, order) for text in texts[:3]],
        rel=1e-5,
    )
    assert held_out[3:] == (None,) * 4


def test_small_model_is_replicated_to_score_many_blocks_in_waves(spark):
    train_texts = [generate_text(seed, 50) for seed in range(5)]
    texts = [generate_text(seed, 50) for seed in range(100, 160)]
    model = train_ngram_model(documents(spark, list(enumerate(train_texts))))
    reference = _ReferenceNgramModel(train_texts, 3)
    scored_df = compute_perplexities(
        documents(spark, list(enumerate(texts))).toDF("key", "text"),
        model,
        block_bytes=600,
        waves=2,
    )
    actual = [
        perplexity
        for _, perplexity in sorted(collect_tuples(scored_df, "key", "perplexity"))
    ]
    assert actual == pytest.approx(
        [reference.perplexity(text) for text in texts], rel=1e-6
    )


def test_thresholds_use_per_language_held_out_quantiles(spark):
    rows = [
        (n, generate_text(n, 5 + 2 * n, lang), lang)
        for n, lang in enumerate(["aa", "aa", "bb"] * 14 + ["cc"] * 4)
    ]
    rows += [
        (101 + 2 * n, _prose_with_random_words(n, 9 * n + 3), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 3)
    ]
    rows += [(201, _prose_with_random_words(1, 300).upper(), "aa")]
    train_texts = [text for doc_id, text, _ in rows if doc_id % 2 == 0]
    log_perplexities = defaultdict(list)
    for _, text, lang in (row for row in rows if row[0] % 2 == 0):
        log_perplexities[lang].append(
            round(math.log(_leave_one_out_perplexity(text, train_texts, 3)), 3)
        )
    verdicts_df = classify_quality(
        documents(spark, rows), spark.range(0, 100, 2).toDF("doc_id")
    )
    actual = sorted(verdicts_df.drop("key").collect())
    for (_, text, lang), row in zip(rows, actual, strict=True):
        median, p90 = np.quantile(log_perplexities[lang], [0.5, 0.9])
        margin = max(
            3 * (p90 - median), math.log(2.5) * (1 + 20 / len(log_perplexities[lang]))
        )
        threshold = math.exp(median + margin * (1 + 20 / len(_words(text))))
        assert row.threshold == pytest.approx(threshold, rel=0.02)
        assert row.keep == (
            _ReferenceNgramModel(train_texts, 3).perplexity(text) <= threshold
        )
    assert {row.keep for row in actual} == {True, False}


def test_vocabulary_grows_with_training_data(spark):
    model = train_ngram_model(
        documents(spark, [(0, " ".join(f"w{i}" for i in range(70_000)))])
    )
    texts_df = documents(
        spark, list(enumerate(["w69990 w69991", "w69991 w69990", "w79991 w79990"]))
    ).toDF("key", "text")
    seen, reordered, unseen = (
        ppl
        for _, ppl in sorted(
            collect_tuples(compute_perplexities(texts_df, model), "key", "perplexity")
        )
    )
    assert seen < reordered < unseen


def test_rejects_documents_with_random_words(spark):
    clean = [(i, generate_text(i, 300), "aa") for i in range(200)]
    junk = [(1000 + i, _prose_with_random_words(i, 300), "aa") for i in range(10)]
    verdicts_df = classify_quality(
        documents(spark, clean + junk), spark.range(0, 200, 2).toDF("doc_id")
    )
    assert sorted(collect_tuples(verdicts_df.where("NOT keep"), "doc_id")) == [
        row[:1] for row in junk
    ]


def test_duplicates_and_near_duplicates_do_not_affect_threshold(spark):
    clean = [(i, generate_text(i, 200), "aa") for i in range(120)]
    junk = [
        (200 + i, " | ".join(generate_text(200 + i, 100).split()), "aa")
        for i in range(5)
    ]
    junk_duplicates = [(300 + i, *junk[0][1:]) for i in range(80)]
    junk_duplicates += [(500 + i, f"{junk[0][1]} {i}", "aa") for i in range(120)]
    trusted_duplicates = [(400 + i, *clean[0][1:]) for i in range(35)]
    trusted_df = spark.range(0, 120, 2).toDF("doc_id")
    columns = ("doc_id", "threshold", "keep")
    baseline = sorted(
        collect_tuples(
            classify_quality(documents(spark, clean + junk), trusted_df), *columns
        )
    )
    duplicated_df = documents(
        spark, clean + junk + junk_duplicates + trusted_duplicates
    )
    actual = sorted(
        collect_tuples(classify_quality(duplicated_df, trusted_df), *columns)
    )
    assert [doc_id for doc_id, _, keep in actual[len(clean) :] if not keep] == [
        row[0] for row in junk + junk_duplicates
    ]
    assert actual[: len(baseline)] == baseline


def test_drops_junk_and_blank_texts_and_keeps_clean_texts(spark):
    clean = [
        (100 + n, generate_text(100 + n, 10 + 3 * n, lang), lang, "web")
        for n, lang in enumerate(["aa", "bb", "cc"] * 40)
    ]
    junk = [
        (50, " | ".join(generate_text(1, 80).split()), "aa", "web"),
        (51, generate_text(2, 80, "bb").upper(), "bb", "web"),
    ]
    docs_df = documents(spark, clean + junk + make_edge_case_rows(), clashing=True)
    verdicts_df = classify_quality(docs_df, spark.range(100, 220, 2).toDF("doc_id"))
    assert verdicts_df.count() == docs_df.count()
    filtered_df = drop_rejected(docs_df, verdicts_df)
    assert filtered_df.columns == docs_df.columns
    dropped = Counter(clean + junk + make_edge_case_rows()) - Counter(
        row[:4] for row in collect_tuples(filtered_df)
    )
    assert set(dropped) - {make_edge_case_rows()[3]} == {
        *junk,
        *(row for row in make_edge_case_rows() if not (row[1] or "").strip()),
    }


@pytest.mark.parametrize(
    "rows", [[(1, "ka lo", "aa"), (2, "### !", "aa")], []], ids=len
)
def test_keeps_all_documents_when_trusted_set_is_empty(spark, rows):
    verdicts_df = classify_quality(
        documents(spark, rows), spark.range(0).toDF("doc_id")
    )
    assert collect_tuples(verdicts_df, "keep") == [(True,)] * len(rows)
    assert (
        sorted(
            row[:3]
            for row in collect_tuples(
                drop_rejected(documents(spark, rows), verdicts_df)
            )
        )
        == rows
    )


def test_perplexity_filter_query_agrees_with_sample_labels(spark, sample_dir):
    keep_by_id = dict(
        collect_tuples(queries.perplexity_filter(spark, sample_dir), "doc_id", "keep")
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    clean_flags, junk_flags = (
        [keep_by_id[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert (
        all(clean_flags)
        and sum(junk_flags) <= 0.3 * len(junk_flags)
        and sum(keep_by_id.values()) > 0.8 * len(keep_by_id)
    )
