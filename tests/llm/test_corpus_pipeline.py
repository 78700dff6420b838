"""Stage-by-stage tests of the corpus pipeline. The injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from curbline.llm import queries
from curbline.llm.sentence_pieces import decode_pieces
from curbline.operators.scratch import materialize
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_documents,
    collect_tuples,
)


def test_each_stage_consumes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    rows = read_sample_documents(sample_dir)
    trusted_ids = {
        doc_id for (doc_id,) in collect_tuples(queries.trusted_ids(spark, sample_dir))
    }
    original = max(
        (row for row in rows if row["doc_id"] in trusted_ids),
        key=lambda row: row["n_chars"],
    )
    injected = {
        1001: "### $$$ | " * 200,
        1002: ".",
        1003: original["text"],
        1004: original["text"] + " and the",
    }
    rows += [
        original | {"doc_id": doc_id, "text": text} for doc_id, text in injected.items()
    ]
    schema = queries.read_documents(spark, sample_dir).schema
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sample_dir}/labels.parquet").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    stage_inputs = []

    def spy_on(stage):
        def wrapper(session, docs_df, data_dir):
            assert docs_df.dtypes == [
                (field.name, field.dataType.simpleString()) for field in schema
            ]
            stage_inputs.append(
                Counter(doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id"))
            )
            return stage(session, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    _, after_quality, after_language, after_dedup, after_mix = stage_inputs
    remaining_injected = [
        sorted(injected.keys() & id_counts)
        for id_counts in (after_quality, after_language, after_dedup)
    ]
    assert remaining_injected == [[1002, 1003, 1004], [1003, 1004], []]
    assert (
        trusted_ids <= after_quality.keys()
        and len(after_language) >= len(after_quality) - 2
    )
    assert after_mix.keys() <= after_dedup.keys() <= after_language.keys()
    assert set(after_mix.values()) == {1, 2}
    text_by_id = {row["doc_id"]: row["text"] for row in rows}
    decoded = collect_tuples(
        decode_pieces(encoded_df, queries.piece_vocabulary()), "doc_id", "text"
    )
    assert Counter(decoded) == Counter(
        (doc_id, text_by_id[doc_id]) for doc_id in after_mix.elements()
    )


_EDGE_CASE_ROWS = make_edge_case_rows() + [
    (9, "Сегодня хорошая погода, и мы идём гулять.", None, "web")
]
_TYPICAL_ROWS = [
    (100 + n, generate_text(100 + n, 60, lang), lang, "web")
    for n, lang in enumerate([*SYLLABLES] * 20)
]


@pytest.mark.parametrize("rows", [[], _TYPICAL_ROWS + _EDGE_CASE_ROWS], ids=len)
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, rows):
    spark.range(100, 160).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df, row_counts = documents(spark, rows, clashing=True), [Counter(rows)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, str(tmp_path)), name
        )
        row_counts.append(Counter(row[:4] for row in collect_tuples(docs_df)))
        assert docs_df.columns == input_columns
    initial, after_quality, after_language, after_dedup, after_mix = row_counts
    assert initial - after_quality >= Counter(
        row for row in rows if not (row[1] or "").strip()
    )
    assert initial - after_language == initial & Counter(
        [*_EDGE_CASE_ROWS[:5], _EDGE_CASE_ROWS[11], _EDGE_CASE_ROWS[-1]]
    )
    assert after_language - after_dedup == initial & Counter(
        [_EDGE_CASE_ROWS[6], _EDGE_CASE_ROWS[9], _EDGE_CASE_ROWS[13]]
    )
    assert after_mix.keys() <= after_dedup.keys() and set(after_mix.values()) == (
        {1, 2} if rows else set()
    )

    encoded_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    decoded = collect_tuples(
        decode_pieces(encoded_df, queries.piece_vocabulary()),
        "doc_id",
        "text",
        "lang",
        "source",
        "ids_",
    )
    assert Counter(decoded) == Counter(
        (*row, "own ids") for row in after_mix.elements()
    )
