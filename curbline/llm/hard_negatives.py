"""Hard negative mining for contrastive training: rows of other labels that score close to an anchor's positives.

Rows are sorted by label and partitioned into cells of bounded size, so a skewed label spans many cells. Each task
builds a cover tree for one cell and queries it with blocks of anchors. The positive search routes an anchor only to
cells containing its label; the negative search routes it to cells containing any other label.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from curbline.functions.expressions import struct
from curbline.llm.batches import runs
from curbline.llm.cover_tree import CoverTree
from curbline.operators.frames import (
    window_clause,
    row_hash_sql,
    aggregate_by,
    with_columns,
)
from curbline.operators.lookups import left_join_lookup
from curbline.operators.numbering import number_rows
from curbline.operators.scratch import materialize

CELL_COMPONENTS = 2**22

_BLOCK_COMPONENTS = 2**17
_MAX_SCORE = 2**62
_ROW_COLUMNS = ["row_no", "id", "label", "vector"]
_HITS_SCHEMA = "anchor_no long, window_no int, row_no long, id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: str = "true",
    n_positives: int = 5,
    n_negatives: int = 3,
    percent_window: tuple[int, int] = (50, 95),
    scale: int = 256,
    cell_components: int = CELL_COMPONENTS,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The input needs ``vec_id``, ``embedding`` and an integer ``label``; anchors are the rows matching the SQL predicate
    ``is_anchor``. Components are quantized by multiplying by ``scale`` and flooring, so scores are exact inner
    products. An anchor's positives are the top-scoring other rows with its label. Each positive's negatives are the
    top-scoring rows of other labels within ``percent_window`` of its score; positives scoring below 0 are skipped.

    Ties go to the lower id. Rows with a null id, label or vector, or a null or non-finite component, are dropped.
    Shorter vectors are zero-padded. Duplicate rows are kept, both as anchors and as each other's positives. Other
    columns are ignored, and empty input gives empty output. Raises ``ValueError`` if scores could exceed 2 ** 62.
    """
    low_pct, high_pct = percent_window
    if not 0 <= low_pct < high_pct <= 100 or min(n_positives, n_negatives) < 1:
        raise ValueError(
            "the window must rise within 0 to 100 percent, and at least one row must be asked for"
        )
    df = _number_embeddings(embeddings, is_anchor, scale)
    sq_norm = "aggregate(vector, 0D, (total, x) -> total + pow(x, 2))"
    n_rows, width, max_sq_norm = df.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)", f"max({sq_norm})"
    ).first()
    if (max_sq_norm or 0) >= _MAX_SCORE:
        raise ValueError(
            "some vectors are too long for their scores to fit 64 bits; choose a smaller scale"
        )
    cell_rows = max(
        min(
            cell_components // width,
            ceil(n_rows / df.sparkSession.sparkContext.defaultParallelism),
        ),
        1,
    )
    df = with_columns(df, cell=f"int(row_no DIV {cell_rows})")
    search = partial(_search_top_k, df, n_rows // cell_rows + 1, width)

    label_ranges = materialize(
        aggregate_by(df, ["label"], first_no="min(row_no)", last_no="max(row_no)"),
        "labels",
    )
    anchors = left_join_lookup(df.where("is_anchor"), label_ranges, "label")
    label_cells = f"sequence(first_no DIV {cell_rows}, last_no DIV {cell_rows})"
    unbounded_window = f"array({struct(low=f'-{_MAX_SCORE}L', high=f'{_MAX_SCORE}L')})"
    positives = search(
        with_columns(anchors, cells=label_cells, windows=unbounded_window),
        n_positives,
        same_label=True,
    )
    sorted_by_rank = "sort_array(collect_list(struct(rank, id, score)))"
    positives = aggregate_by(
        positives.where("score >= 0"), ["anchor_no"], positives=sorted_by_rank
    )

    # Negatives can only be in cells with rows before the label's first row or after its last.
    cells_before = (
        f"IF(first_no > 0, sequence(0, (first_no - 1) DIV {cell_rows}), array())"
    )
    cells_after = (
        f"sequence((last_no + 1) DIV {cell_rows}, {n_rows - 1} DIV {cell_rows})"
    )
    other_cells = f"array_union({cells_before}, IF(last_no < {n_rows - 1}, {cells_after}, array()))"
    decimal_score = "CAST(positive.score AS decimal(20))"
    window = struct(
        low=f"({decimal_score} * {low_pct} + 99) DIV 100",
        high=f"{decimal_score} * {high_pct} DIV 100",
    )
    paired = materialize(
        anchors.join(positives, anchors.row_no == positives.anchor_no), "anchors"
    )
    negative_queries = with_columns(
        paired, cells=other_cells, windows=f"transform(positives, positive -> {window})"
    )
    negatives = search(negative_queries, n_negatives, same_label=False)
    return negatives.join(
        paired.selectExpr("anchor_no", "id AS anchor_id", "positives"), "anchor_no"
    ).selectExpr(
        "anchor_id",
        "positives[window_no].id AS positive_id",
        "rank",
        "id AS negative_id",
        "positives[window_no].score AS positive_score",
        "score AS negative_score",
    )


def _number_embeddings(embeddings: DataFrame, is_anchor: str, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = embeddings.where(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    ).selectExpr(
        "bigint(vec_id) AS id",
        "bigint(label) AS label",
        f"({is_anchor}) IS TRUE AS is_anchor",
        f"transform(embedding, x -> floor({scale} * double(x))) AS vector",
    )
    df = materialize(with_columns(df, tie=row_hash_sql(df)), "vectors")
    return number_rows(df, ["label", "id", "vector", "tie"], "row_no", first=0).drop(
        "tie"
    )


def _search_top_k(
    rows: DataFrame,
    n_cells: int,
    width: int,
    anchors: DataFrame,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top k rows, with their ``rank``, from an anchor's ``cells`` for each of its score ``windows``."""
    queries = anchors.selectExpr(
        *_ROW_COLUMNS,
        "windows",
        "1 AS asks",
        "explode(CAST(cells AS array<int>)) AS cell",
    )
    combined = rows.selectExpr(*_ROW_COLUMNS, "0 AS asks", "cell").unionByName(
        queries, allowMissingColumns=True
    )
    partitioned = combined.repartitionById(n_cells, "cell").sortWithinPartitions(
        "cell", "asks", "id", "row_no"
    )
    hits = partitioned.mapInArrow(
        partial(_search_cells, width, k, same_label), _HITS_SCHEMA
    )
    rank = f"row_number() {window_clause(['anchor_no', 'window_no'], ['score DESC', 'id', 'row_no'])}"
    return with_columns(hits, rank=rank).where(f"rank <= {k}")


def _search_cells(
    width: int, k: int, same_label: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build and search a cover tree per cell. Each cell's rows must sort before the anchors that query it."""
    rows = tree = None
    block_rows = ceil(_BLOCK_COMPONENTS / width)
    for (_, is_query), group in runs(batches, ["cell", "asks"]):
        if is_query:
            blocks = (
                batch.slice(start, block_rows)
                for batch in group
                for start in range(0, len(batch), block_rows)
            )
            yield from (
                _search_block(tree, rows, anchors, width, k, same_label)
                for anchors in blocks
            )
        else:
            rows = pa.concat_batches(list(group))
            tree = CoverTree(_to_matrix(rows["vector"], width))


def _search_block(
    tree: CoverTree,
    rows: pa.RecordBatch,
    anchors: pa.RecordBatch,
    width: int,
    k: int,
    same_label: bool,
) -> pa.RecordBatch:
    anchor_idx = np.repeat(
        np.arange(len(anchors)), anchors["windows"].value_lengths().to_numpy()
    )
    lows, highs = (
        bounds.to_numpy() for bounds in anchors["windows"].flatten().flatten()
    )
    anchor_nos, anchor_labels = (
        anchors[name].to_numpy()[anchor_idx] for name in ("row_no", "label")
    )
    row_nos, labels, ids = (rows[name].to_numpy() for name in ("row_no", "label", "id"))

    def is_eligible(queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return ((anchor_labels[queries] == labels[members]) == same_label) & (
            anchor_nos[queries] != row_nos[members]
        )

    queries, members, scores = tree.search(
        _to_matrix(anchors["vector"], width)[anchor_idx], lows, highs, k, is_eligible
    )
    window_nos = (queries - np.searchsorted(anchor_idx, anchor_idx[queries])).astype(
        np.int32
    )
    columns = [anchor_nos[queries], window_nos, row_nos[members], ids[members], scores]
    return pa.record_batch(columns, ["anchor_no", "window_no", "row_no", "id", "score"])


def _to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
