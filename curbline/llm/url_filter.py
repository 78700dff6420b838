"""A supervised URL filter: gradient-boosted trees on lexical features and target-encoded suffixes.

The target encoding measures how far the block rate of each host suffix and file extension deviates from the
overall rate. It is computed over all labelled URLs and stored in a table. Training uses out-of-fold encodings,
so a URL's label never leaks into its features. Half of the sites are assigned entirely to a single fold, so the
trees also learn to classify sites that are missing from the table.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import double, extract
from curbline.functions.spans import iter_batch_slices
from curbline.llm.batches import to_byte_buffer, value_sizes
from curbline.llm.boosted_trees import Forest, fit_forest
from curbline.llm.selection import exclude_by_keys
from curbline.llm.url_rules import ALLOW, BLOCK, HOST_SQL, PATH_SQL
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize

_SUFFIX_EXPRS = [
    *(f"concat('{n}', substring_index(host, '.', -{n}))" for n in (1, 2, 3)),
    "concat('.', lower({}))".format(extract("path", r"\.(\w{1,8})\z", 1)),
]
_NUM_FOLDS = 5
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 5
_SLICE_BYTES = 2**20
_URL_KEY = "coalesce(concat('=', url), '')"


@dataclass(frozen=True)
class UrlModel:
    """The fitted trees and each ``suffix``'s target encodings (``leanings``): one per held-out fold, then all data."""

    forest: Forest
    suffixes: DataFrame


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> UrlModel:
    """Train on rows of ``url`` and ``verdict``, fitting the trees on at most ``max_examples`` with the lowest hashes.

    Rows with a null URL or a verdict other than 'allow' or 'block' are ignored, and duplicate rows count once.
    With no usable training data, the model scores every URL 0.5.
    """
    valid_rows = labelled.where(
        f"url IS NOT NULL AND verdict IN ('{ALLOW}', '{BLOCK}')"
    )
    urls = with_columns(
        valid_rows.selectExpr("url", f"verdict = '{BLOCK}' AS blocked").distinct(),
        host=HOST_SQL,
        path=PATH_SQL,
    )
    site_hash = "hash(substring_index(host, '.', -3))"
    urls = materialize(
        with_columns(
            urls,
            fold=f"pmod(IF({site_hash} % 2 = 0, {site_hash}, hash(url)), {_NUM_FOLDS})",
        ),
        "labelled",
    )
    (base_rate,) = urls.selectExpr("coalesce(avg(int(blocked)), 0)").first()
    encoding_exprs = (
        f"(count_if(blocked AND fold != {fold}) - {double(base_rate)} * count_if(fold != {fold}))"
        f" / (count_if(fold != {fold}) + {_PRIOR_WEIGHT})"
        for fold in range(_NUM_FOLDS + 1)
    )
    suffix_rows = urls.selectExpr(
        "blocked", "fold", f"explode(array({', '.join(_SUFFIX_EXPRS)})) AS suffix"
    )
    suffixes = materialize(
        aggregate_by(
            suffix_rows, ["suffix"], leanings=f"array({', '.join(encoding_exprs)})"
        ),
        "suffixes",
    )

    encoded = _with_target_encoding(urls, suffixes, "fold").select(
        "url", "host", "path", "suffix_leanings", "blocked"
    )
    sample = encoded.orderBy(F.xxhash64("url"), "blocked").limit(max_examples).toArrow()
    *columns, labels = (column.combine_chunks() for column in sample.columns)
    labels = labels.to_numpy(zero_copy_only=False)
    encoding_indices = range(-len(_SUFFIX_EXPRS), 0)
    return UrlModel(
        fit_forest(
            features(*columns), labels, n_trees, depth, learning_rate, encoding_indices
        ),
        suffixes,
    )


def classify_urls(
    rule_results: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add the model's ``score`` to the output of :func:`apply_rules`, and fill in ``verdict`` where no rule matched.

    The score is the predicted probability of being blocked; a score equal to ``threshold`` is allowed. Null URLs are
    treated as empty, and long URLs are not truncated. Duplicates get the same result; empty input gives empty output.
    """
    forest = model.forest

    def predict_scores(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for columns in batches:
            for batch_slice in iter_batch_slices(value_sizes(columns[0]), _SLICE_BYTES):
                yield pa.array(
                    forest.probabilities(
                        features(*(column[batch_slice] for column in columns))
                    ).round(6)
                )

    encoded = _with_target_encoding(rule_results, model.suffixes, str(_NUM_FOLDS))
    scored = encoded.withColumn(
        "score",
        F.arrow_udf(predict_scores, "double")("url", "host", "path", "suffix_leanings"),
    )
    verdict_expr = (
        f"coalesce(verdict, IF(score > {double(threshold)}, '{BLOCK}', '{ALLOW}'))"
    )
    return with_columns(scored, verdict=verdict_expr).select(
        *rule_results.columns, "score"
    )


def drop_blocked(pages: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop rows whose ``url`` is blocked in the output of :func:`classify_urls`, leaving the columns unchanged."""
    blocked = (
        verdicts.where(f"verdict = '{BLOCK}'")
        .selectExpr(f"{_URL_KEY} AS url")
        .distinct()
    )
    return exclude_by_keys(pages, _URL_KEY, materialize(blocked, "blocked"))


def features(
    urls: pa.Array, hosts: pa.Array, paths: pa.Array, target_encodings: pa.ListArray
) -> np.ndarray:
    """Build the feature matrix: lexical features of each URL and its parts, pattern counts and target encodings."""
    urls = urls.fill_null("")
    queries = pc.struct_field(pc.extract_regex(urls, r"^[^?#]*\??(?P<query>[^#]*)"), 0)
    # Count path segments, query parameters, host labels, host hyphens and percent-encoded bytes.
    count_patterns = (
        (paths, "[^/]+"),
        (queries, "[^&;]+"),
        (hosts, "[^.]+"),
        (hosts, "-"),
        (urls, "%"),
    )
    return np.column_stack(
        [
            *(
                feature
                for texts in (urls, hosts, paths, queries)
                for feature in _lexical_features(texts)
            ),
            *(
                pc.count_substring_regex(texts, pattern).to_numpy()
                for texts, pattern in count_patterns
            ),
            target_encodings.flatten().to_numpy().reshape(-1, len(_SUFFIX_EXPRS)),
        ]
    )


def _lexical_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's byte length, digit ratio and byte entropy in bits."""
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    row_byte_keys, counts = np.unique(
        np.repeat(256 * np.arange(len(texts)), lengths) + data, return_counts=True
    )
    row_indices, byte_values = np.divmod(row_byte_keys, 256)
    freqs = counts / lengths[row_indices]
    digit_ratios = np.bincount(
        row_indices,
        freqs * ((byte_values >= ord("0")) & (byte_values <= ord("9"))),
        len(texts),
    )
    return (
        lengths,
        digit_ratios,
        np.bincount(row_indices, -freqs * np.log2(freqs), len(texts)),
    )


def _with_target_encoding(
    urls: DataFrame, suffixes: DataFrame, fold_expr: str
) -> DataFrame:
    """Add ``suffix_leanings``, the target encodings with fold ``fold_expr`` held out. Unseen suffixes encode as 0."""
    df = with_columns(urls, suffix_leanings="CAST(array() AS array<double>)")
    for suffix_expr in _SUFFIX_EXPRS:
        joined = left_join_lookup(
            with_columns(df, suffix=suffix_expr), suffixes, "suffix"
        )
        df = with_columns(
            joined,
            suffix_leanings=f"array_append(suffix_leanings, coalesce(leanings[{fold_expr}], 0D))",
        )
        df = df.drop("suffix", "leanings")
    return df
