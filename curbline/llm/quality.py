"""A quality filter that rejects per-language perplexity outliers under a model trained on trusted text."""

from pyspark.sql import DataFrame

from curbline.functions.expressions import double
from curbline.llm.kneser_ney import train_ngram_model
from curbline.llm.perplexity import compute_perplexities
from curbline.llm.selection import exclude_by_keys, filter_by_keys
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize, scratch_step

_ROW_KEY = "named_struct('doc_id', doc_id, 'lang', lang, 'text_hash', xxhash64(text))"
_LANGUAGE_KEY = "coalesce(concat('=', key.lang), '')"


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    spreads: float = 3.0,
    min_ratio: float = 2.5,
    short_tokens: int = 20,
    few_texts: int = 20,
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``threshold`` and ``keep`` for each row.

    A Kneser-Ney model is trained on all documents whose ``doc_id`` is in ``trusted_ids``. The leave-one-out
    perplexities of the distinct trusted texts then set each language's threshold:
    median * max((p90 / median) ** ``spreads``, ``min_ratio``). Untrusted rows therefore cannot affect the threshold,
    and no fixed fraction of a clean corpus is dropped. The log-scale margin widens for small samples: it doubles for
    a text of ``short_tokens`` tokens, and its lower bound doubles for a language with ``few_texts`` trusted texts.
    A language with no trusted texts has no threshold, and its texts are kept.

    Null is treated as a separate language. Null or blank texts have no perplexity and are rejected; long texts are
    not truncated. The threshold is inclusive, duplicate rows get identical results, other columns are ignored,
    and empty input gives empty output.
    """
    trusted_ids = materialize(
        trusted_ids.selectExpr("CAST(doc_id AS bigint) AS doc_id"), "trusted-ids"
    )
    with scratch_step(docs.sparkSession, "scores") as store:
        model = train_ngram_model(
            filter_by_keys(
                docs.select("doc_id", "text"), "bigint(doc_id)", trusted_ids
            ),
            order,
        )
        scores = compute_perplexities(
            docs.selectExpr(f"{_ROW_KEY} AS key", "text"), model
        )
        scored = store(with_columns(scores, language=_LANGUAGE_KEY).hint("rebalance"))

    quantiles = materialize(
        _log_perplexity_quantiles(
            filter_by_keys(scored, "bigint(key.doc_id)", trusted_ids)
        ),
        "quantiles",
    )
    min_margin = f"ln({double(min_ratio)}) * (1 + {few_texts} / n_texts)"
    margin = f"greatest({double(spreads)} * (decile - median), {min_margin})"
    threshold = f"exp(median + {margin} * (1 + {short_tokens} / greatest(n_tokens, 1)))"
    with_thresholds = with_columns(
        left_join_lookup(scored, quantiles, "language"), threshold=threshold
    )
    keep_sql = "coalesce(perplexity <= threshold, n_tokens > 0) AS keep"
    return with_thresholds.selectExpr(
        "key", "key.doc_id", "key.lang", "n_tokens", "perplexity", "threshold", keep_sql
    )


def drop_rejected(docs: DataFrame, classified: DataFrame) -> DataFrame:
    """Drop the rows rejected by :func:`classify_quality`, leaving the schema unchanged."""
    return exclude_by_keys(
        docs,
        _ROW_KEY,
        materialize(classified.where("NOT keep").select("key").distinct(), "rejected"),
    )


def _log_perplexity_quantiles(trusted_scores: DataFrame) -> DataFrame:
    """Return the ``median`` and 90th percentile (``decile``) of log perplexity for each language.

    Rounding bounds the size of the histogram that the exact percentile aggregate builds.
    """
    held_out_scores = trusted_scores.where("held_out IS NOT NULL").select(
        "language", "key.text_hash", "held_out"
    )
    log_perplexities = aggregate_by(
        held_out_scores,
        ["language", "text_hash"],
        surprise="round(ln(min(held_out)), 3)",
    )
    return aggregate_by(
        log_perplexities,
        ["language"],
        n_texts="count(*)",
        median="percentile(surprise, 0.5)",
        decile="percentile(surprise, 0.9)",
    )
