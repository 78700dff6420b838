"""Test license scanning against brute-force template matching. The corrupted notices are synthetic."""

import random
import re
from collections import Counter

import pytest

from curbline.llm import queries
from curbline.llm.license_templates import FAMILY_TEMPLATES, TEMPLATES, LicenseTemplate
from curbline.llm.licenses import scan_licenses
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    collect_tuples,
)


def _words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def _brute_force_matches(text, templates=TEMPLATES):
    words, matches = dict(enumerate(_words(text))), []
    for template_id, template in enumerate(templates):
        template_words = _words(template.wording)
        for start in range(-len(template_words), len(words)):
            aligned = [
                word if words.get(start + i) == word else b"?"
                for i, word in enumerate(template_words)
            ]
            has_excluded_prefix = (
                words.get(start - 1, b"").decode() in template.not_after
            )
            if (
                100 * aligned.count(b"?") <= 20 * len(template_words)
                and not has_excluded_prefix
            ):
                phrases = (
                    b" %s " % b" ".join(_words(key))
                    for key in template.key_phrases or [template.wording]
                )
                matches += [(start, template_id)] * all(
                    phrase in b" %s " % b" ".join(aligned) for phrase in phrases
                )
    return sorted(matches)


def test_scan_matches_brute_force_on_corrupted_notices(spark):
    rng = random.Random(3)
    texts = [
        " ".join(
            "zz" if rng.random() < 0.12 else word
            for word in template.wording.split()[rng.randrange(2) :]
        )
        for template in TEMPLATES * 6
    ]
    texts += [
        f"{generate_text(n, n)}\n{texts[n].upper()} // {texts[-n]}" for n in range(60)
    ]
    results = {
        row.doc_id: row
        for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect()
    }
    for doc_id, text in enumerate(texts):
        assert [
            (match.start, match.template) for match in results[doc_id].matches
        ] == _brute_force_matches(text)
        assert results[doc_id].labels == sorted(
            {
                TEMPLATES[template_id].label
                for _, template_id in _brute_force_matches(text)
            }
        )
    assert all(0 <= row.score <= 1 for row in results.values()) and any(
        0 < row.score < 1 for row in results.values()
    )


def test_handles_edge_case_rows_and_ignores_only_ascii_case(spark):
    rows = [row[:2] for row in make_edge_case_rows()] + [
        (8, "mit mit_LICENSE mit licensed MİT license émit license")
    ]
    actual = collect_tuples(
        scan_licenses(documents(spark, rows, clashing=True)),
        "doc_id",
        "n_words",
        "score",
    )
    assert Counter(actual) == Counter(
        (doc_id, len(_words(text)), float(doc_id == 8)) for doc_id, text in rows
    )


def test_lgpl_and_agpl_do_not_get_versioned_gpl_labels(spark):
    version_by_variant = {"": "3", "Lesser": "2.1", "Library": "2", "Affero": "3"}
    texts = [
        f"Under the GNU {variant} General Public License, version {version}."
        for variant, version in version_by_variant.items()
    ]
    actual = sorted(
        collect_tuples(
            scan_licenses(documents(spark, list(enumerate(texts)))), "doc_id", "labels"
        )
    )
    expected = [
        "gpl gpl-3.0",
        "gpl lgpl lgpl-2.1",
        "gpl lgpl lgpl-2.0",
        "agpl agpl-3.0 gpl",
    ]
    assert [" ".join(labels) for _, labels in actual] == expected


def test_finds_notice_at_end_of_long_text(spark):
    (row,) = scan_licenses(
        documents(spark, [(1, generate_text(1, 100_000) + " Apache License")])
    ).collect()
    assert [(match.start, match.label) for match in row.matches] == [
        (100_000, "apache")
    ]


def test_handles_empty_input_and_rejects_invalid_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "share alike", ("share freely",))],
        )


def test_query_reports_license_families_without_python_udfs(spark, sample_dir):
    expected = []
    for row in read_sample_documents(sample_dir):
        matches = _brute_force_matches(row["text"], FAMILY_TEMPLATES)
        starts = [start for start, _ in matches] or [None]
        labels = {FAMILY_TEMPLATES[template_id].label for _, template_id in matches}
        counts = (len(_words(row["text"])), len(matches))
        expected.append(
            (row["doc_id"], *counts, starts[0], starts[-1], ",".join(sorted(labels)))
        )
    scan_df = queries.license_scan(spark, sample_dir)
    assert sorted(row[:6] for row in collect_tuples(scan_df)) == sorted(expected)
    assert not re.search(
        "Python|Arrow|Pandas", scan_df._jdf.queryExecution().executedPlan().toString()
    )
