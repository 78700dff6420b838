"""Test source mixing against a reference water-filling allocation computed with exact fractions."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from curbline.llm import queries
from curbline.llm.mixing import mix_documents, plan_mix
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    collect_tuples,
)


def _size(text):
    return len((text or "").encode().split())


def _expected_targets(sizes, weights, budget=Fraction(3, 2), epochs=2):
    targets, remaining, uncapped = (
        dict.fromkeys(sizes, 0),
        budget * sum(sizes.values()),
        set(sizes) & set(weights),
    )
    while uncapped:
        level = remaining / sum(map(weights.get, uncapped))
        targets |= {
            source: min(level * weights[source], epochs * sizes[source])
            for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if targets[source] < level * weights[source]
            }
        ):
            break
        remaining, uncapped = (
            remaining - sum(map(targets.get, capped)),
            uncapped - capped,
        )
    return targets


def _assert_plan_meets_targets(plan, targets):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    assert by_source.keys() == targets.keys()
    for source, rows in by_source.items():
        assert all(row.target == pytest.approx(float(targets[source])) for row in rows)
        assert all(
            row.source_size == sum(other.size for other in rows) and row.repeats <= 2
            for row in rows
        )
        assert (
            abs(sum(row.size * row.repeats for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def _weights_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_query_meets_source_targets(spark, sample_dir):
    sizes = Counter()
    for row in read_sample_documents(sample_dir):
        sizes[row["source"]] += _size(row["text"])
    weights = dict(zip(sorted(sizes), cycle([5, 2, 1])))
    _assert_plan_meets_targets(
        queries.source_mix(spark, sample_dir).collect(),
        _expected_targets(sizes, weights),
    )


def test_epoch_caps_cascade_and_sampling_is_deterministic_per_seed(
    spark, without_broadcasts
):
    counts = {"tiny": 2, "small": 30, "hot": 300, "unlisted": 5}
    weights = {"tiny": 50, "small": 3, "hot": 1}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "aa", source)
            for doc_id, source in enumerate(sources)
        ],
    )
    baseline_plan, repartitioned_plan, reseeded_plan = (
        sorted(plan_mix(df, _weights_df(spark, weights), 1.5, 2, seed).collect())
        for df, seed in (
            (docs_df, 0),
            (docs_df.repartition(7, "text"), 0),
            (docs_df, 1),
        )
    )
    _assert_plan_meets_targets(
        baseline_plan,
        _expected_targets(
            {source: 10 * count for source, count in counts.items()}, weights
        ),
    )
    assert baseline_plan == repartitioned_plan != reseeded_plan


def test_non_blank_edge_case_rows_appear_twice_when_budget_exceeds_all_caps(spark):
    docs_df = documents(spark, make_edge_case_rows(), clashing=True)
    weights_df = queries.build_source_weights(docs_df)
    assert dict(collect_tuples(weights_df)) == {"": 5, "books": 2, "web": 1, None: 5}
    plan = collect_tuples(
        plan_mix(docs_df, weights_df, 3, 2), "doc_id", "source", "size", "repeats"
    )
    assert Counter(plan) == Counter(
        (doc_id, source, _size(text), 2 * bool(_size(text)))
        for doc_id, text, _, source in make_edge_case_rows()
    )
    mixed_df = mix_documents(docs_df, weights_df, 3, 2)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[:4] for row in collect_tuples(mixed_df)) == Counter(
        row for row in make_edge_case_rows() * 2 if _size(row[1])
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), _weights_df(spark, {}), 1.5, 2).isEmpty()
