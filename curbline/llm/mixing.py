"""Mix sources to target weights using capped water-filling, with full epochs and a seeded fractional sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import double, regex_literal
from curbline.llm.selection import unique_column_name
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import with_join_hint, left_join_lookup
from curbline.operators.numbering import with_running_total
from curbline.operators.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Null-safe join key, since a null source would never match in an equi-join.
_SOURCE_KEY = "coalesce(concat('=', source), '') AS source_key"


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and ``repeats``.

    Sizes are in words. A total of ``budget`` times the corpus size is allocated in proportion to each ``source``'s
    ``weight`` in ``weights``, with every source capped at ``max_epochs`` times its own size; see
    :func:`water_fill`. Every document is repeated once per full epoch of its source. For the remaining
    fraction, documents are sampled in a seeded order until the target is met to within half a document.

    Null is treated as a regular source, and a source without a positive weight gets a target of 0. A null or blank
    text has size 0 and is never selected; long texts are not truncated. Duplicate rows each count towards the size
    and are sampled together. Other columns are ignored, and empty input gives empty output.
    """
    sizes_df, plan_df = _build_plan(docs, weights, budget, max_epochs, seed)
    joined_df = left_join_lookup(sizes_df.select("key", "size"), plan_df, "key")
    return joined_df.select(
        "key.doc_id", "key.source", "size", "source_size", "target", "repeats"
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, leaving its columns unchanged."""
    _, plan_df = _build_plan(docs, weights, budget, max_epochs, seed)
    key_col = unique_column_name(docs, "key")
    repeats_col = unique_column_name(docs, "repeats")
    repeats_df = with_join_hint(
        plan_df.where("repeats > 0").select("key", "repeats").toDF(key_col, repeats_col)
    )
    selected_df = docs.join(
        repeats_df, F.expr(f"{_sampling_key_sql(seed)} = {key_col}")
    )
    return with_columns(
        selected_df, **{repeats_col: f"explode(sequence(1, {repeats_col}))"}
    ).drop(key_col, repeats_col)


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` size to a materialized table of ``source_size`` and ``weight``.

    ``total`` is allocated by weight. Sources above their cap are clamped and the excess is redistributed to the
    others, until none exceeds its cap. If all are clamped, the targets sum to less than the total.
    """
    cap_sql = f"{double(max_epochs)} * source_size"
    water_level = 0.0
    prev_n_clamped = -1
    while True:
        is_clamped = f"weight * {double(water_level)} > {cap_sql}"
        n_clamped, clamped_size, unclamped_weight = sources.selectExpr(
            f"count_if({is_clamped})",
            f"sum(IF({is_clamped}, source_size, 0))",
            f"sum(CAST(IF({is_clamped}, 0, weight) AS decimal(38, 18)))",
        ).first()
        if n_clamped <= prev_n_clamped or not unclamped_weight:
            return with_columns(
                sources, target=f"least(weight * {double(water_level)}, {cap_sql})"
            )
        water_level = (total - max_epochs * clamped_size) / float(unclamped_weight)
        prev_n_clamped = n_clamped


def _sampling_key_sql(seed: int) -> str:
    """Build SQL for a key that identifies distinct rows and sorts them in a seeded random order."""
    return f"named_struct('draw', xxhash64({seed}L, doc_id, text), 'doc_id', doc_id, 'source', source)"


def _build_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return two materialized tables: the key and size of every row, and the repeat count of every distinct key."""
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    size_sql = f"CAST(coalesce(regexp_count(text, {regex_literal(WORD_PATTERN)}), 0) AS bigint) AS size"
    sizes_df = materialize(
        docs.selectExpr(f"{_sampling_key_sql(seed)} AS key", _SOURCE_KEY, size_sql),
        "sizes",
    )
    weights = aggregate_by(
        weights.selectExpr(_SOURCE_KEY, "weight"), ["source_key"], weight="max(weight)"
    )
    sources = aggregate_by(sizes_df, ["source_key"], source_size="sum(size)").join(
        weights, "source_key", "left"
    )
    sources = materialize(
        with_columns(sources, weight="greatest(CAST(weight AS double), 0D)"), "sources"
    )
    total = budget * (sources.selectExpr("sum(source_size)").first()[0] or 0)

    # Use one global, range-partitioned running total ordered by source, so a large source spreads over many tasks.
    sources = with_running_total(
        water_fill(sources, total, max_epochs),
        ["source_key"],
        "source_size",
        "source_end",
    )
    key_totals_df = aggregate_by(sizes_df, ["source_key", "key"], words="sum(size)")
    key_totals_df = with_running_total(
        key_totals_df, ["source_key", "key"], "words", "reached"
    )
    full_epochs_sql = "floor(target / source_size)"
    is_sampled = f"reached - (source_end - source_size) - words / 2 < target - {full_epochs_sql} * source_size"
    repeats_sql = f"CAST(IF(words = 0, 0, {full_epochs_sql} + IF({is_sampled}, 1, 0)) AS int) AS repeats"
    plan_df = left_join_lookup(
        key_totals_df, materialize(sources, "targets"), "source_key"
    )
    return sizes_df, materialize(
        plan_df.selectExpr("key", "source_size", "target", repeats_sql), "mix"
    )
