"""Language identification with a small byte-level convolutional network.

Filters of several widths are convolved over a window of one-hot encoded bytes, followed by max pooling, ReLU
and a softmax over the languages. Each text is split into fixed-length windows that cover all of it, and
their probabilities are averaged. The network is trained in NumPy on a bounded sample of windows.

A softmax predicts one of its languages even for an unseen script. The model therefore also stores the byte bigrams
that are common in any training language, and the language filter requires most of a text's bigrams to be known.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbline.functions.expressions import matches
from curbline.functions.spans import lengths_to_offsets, span_indices
from curbline.llm.batches import make_batched_udf, to_byte_buffer
from curbline.llm.selection import unique_column_name
from curbline.operators.frames import with_columns

UNDETERMINED = "und"
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
WINDOW_BYTES = 96

# Windows overlap by the widest filter, so byte sequences that span a window boundary are not missed.
_PADDED_WINDOW_BYTES = WINDOW_BYTES + max(FILTER_WIDTHS)
_LETTER_PATTERN = r"\p{L}"
_SPACE_BYTE = ord(" ")
_WINDOWS_PER_DOCUMENT = 16
_WINDOWS_PER_STEP = 128
_WINDOWS_PER_BATCH = 1024
_SLICE_BYTES = 2**20
# A byte bigram is known if it occurs in at least this fraction of any one language's windows.
_KNOWN_BIGRAM_SHARE = 0.02
# Pseudocount of known bigrams added to every text, because very short texts give little evidence.
_CREDITED_BIGRAMS = 6


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, known-bigram mask, convolution kernels indexed by (tap, byte, filter), and softmax layer."""

    languages: list[str]
    is_familiar: np.ndarray
    taps: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its mean probability over the whole text."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.languages and has_letter.any():
            windows, lengths, text_offsets = _split_into_windows(
                texts.filter(has_letter)
            )
            batches = np.split(
                windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
            )
            probs = np.concatenate(
                [self.chances(self._strongest(batch))[1] for batch in batches]
            )
            weighted_probs = np.add.reduceat(probs * lengths[:, None], text_offsets)
            predictions[has_letter] = np.array(self.languages, object)[
                weighted_probs.argmax(axis=1)
            ]
            scores[has_letter] = (
                weighted_probs.max(axis=1) / weighted_probs.sum(axis=1)
            ).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )

    def familiarity(self, texts: pa.Array) -> np.ndarray:
        """Return the smoothed fraction of each text's byte bigrams that are known, ignoring ASCII case."""
        data, offsets = to_byte_buffer(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()).fill_null(""), "")
        )
        bigrams = _byte_bigrams(np.append(data, np.uint8(_SPACE_BYTE)))
        n_known = np.add.reduceat(
            self.is_familiar.take(bigrams), offsets[:-1], dtype=np.int64
        )
        return (n_known + _CREDITED_BIGRAMS) / (np.diff(offsets) + _CREDITED_BIGRAMS)

    def chances(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ReLU features and language probabilities, given its max-pooled activations."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @cached_property
    def _pair_taps(self) -> list[np.ndarray]:
        """Activations of each pair of adjacent taps for every byte bigram, precomputed to halve the lookups."""
        taps = [*self.taps, np.zeros_like(self.taps[0])]
        return [
            (first[:, None] + second).reshape(256 * 256, -1)
            for first, second in zip(taps[::2], taps[1::2])
        ]

    def _strongest(self, windows: np.ndarray) -> np.ndarray:
        """Convolve and max-pool all windows, one position at a time for cache locality."""
        columns = np.ascontiguousarray(windows.T).astype(np.intp)
        bigrams = columns[:-1] << 8 | columns[1:]
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, np.float32)
        for position in range(WINDOW_BYTES):
            activation = self._pair_taps[0].take(bigrams[position], axis=0)
            for i, table in enumerate(self._pair_taps[1:], 1):
                activation += table.take(bigrams[position + 2 * i], axis=0)
            np.maximum(pooled, activation, out=pooled)
        return pooled


def train_language_model(
    labelled_df: DataFrame,
    max_windows: int = 64_000,
    max_languages: int = 1000,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train the network on at most ``max_windows`` windows, sampled evenly by ``lang`` from any offset in ``text``.

    The sample is deterministic for the given texts and seed. Rows with a null language or no letters are
    ignored, and duplicate texts count once. If no rows are usable, the model has no languages. Raises
    ``ValueError`` if there are more than ``max_languages`` languages.
    """
    valid_df = labelled_df.select("lang", "text").where(
        f"lang IS NOT NULL AND {matches('text', _LETTER_PATTERN)}"
    )
    hashed_df = with_columns(valid_df, draw=f"xxhash64({seed}L, text)")
    counts = (
        hashed_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    texts_per_lang = max_windows / _WINDOWS_PER_DOCUMENT / max(len(counts), 1)
    fractions = F.create_map(
        *(
            F.lit(value)
            for lang, count in counts
            for value in (lang, texts_per_lang / max(count, 1))
        )
    )
    sampled_df = hashed_df.where(
        F.expr(f"pmod(draw, {2**53}) / {2**53}") < fractions[F.col("lang")]
        if counts
        else F.lit(False)
    )
    sampled_df = with_columns(sampled_df, text="CAST(concat(' ', text) AS binary)")
    window_sql = f"substring(text, 1 + CAST(pmod(xxhash64(draw, i), length(text) - 1) AS int), {_PADDED_WINDOW_BYTES})"
    windows_sql = f"explode(transform(sequence(1, {_WINDOWS_PER_DOCUMENT}), i -> {window_sql})) AS bytes"
    windows_df = (
        sampled_df.selectExpr("lang", windows_sql)
        .distinct()
        .orderBy(F.xxhash64("bytes"), "bytes", "lang")
    )
    rows = windows_df.limit(max_windows).collect()

    languages = sorted({row.lang for row in rows})
    lang_to_index = {lang: index for index, lang in enumerate(languages)}
    examples = np.frombuffer(
        b"".join(row.bytes.ljust(_PADDED_WINDOW_BYTES) for row in rows), np.uint8
    ).reshape(-1, _PADDED_WINDOW_BYTES)
    return _fit(
        languages,
        examples,
        np.array([lang_to_index[row.lang] for row in rows]),
        steps if rows else 0,
        seed,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` column only.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ties go to the language that sorts first. Rows are scored independently, so duplicates get the same
    result and empty input gives empty output. Existing columns with these two names are replaced; others pass through.
    """
    predict_udf = make_batched_udf(
        model.predict, "struct<lang_pred: string, score: double>", _SLICE_BYTES
    )
    prediction_col = unique_column_name(docs, "guess")
    predicted_df = docs.withColumn(prediction_col, predict_udf("text"))
    return with_columns(
        predicted_df,
        lang_pred=f"{prediction_col}.lang_pred",
        score=f"{prediction_col}.score",
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Keep the rows written in one of the model's languages, leaving their columns unchanged.

    A row's :func:`identify_languages` score and its :meth:`LanguageModel.familiarity` must both meet the given
    thresholds. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(matches("text", _LETTER_PATTERN))

    def meets_thresholds(texts: pa.Array) -> pa.Array:
        scores = model.predict(texts).field("score").to_numpy()
        return pa.array(
            (scores > 0)
            & (scores >= min_score)
            & (model.familiarity(texts) >= min_familiarity)
        )

    return docs.where(
        make_batched_udf(meets_thresholds, "boolean", _SLICE_BYTES)("text")
    )


def _byte_bigrams(data: np.ndarray) -> np.ndarray:
    """Encode each row's byte bigrams as 16-bit integers, after ASCII lowercasing."""
    lowered = np.frombuffer(data.tobytes().lower(), np.uint8).reshape(data.shape)
    return lowered[..., :-1].astype(np.uint16) << 8 | lowered[..., 1:]


def _find_known_bigrams(examples: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_known = np.zeros(256 * 256, bool)
    for label in np.unique(labels):
        bigrams = np.sort(_byte_bigrams(examples[labels == label]))
        distinct_per_window = np.append(
            bigrams[:, 0], bigrams[:, 1:][bigrams[:, 1:] != bigrams[:, :-1]]
        )
        is_known |= np.bincount(
            distinct_per_window, minlength=len(is_known)
        ) >= _KNOWN_BIGRAM_SHARE * len(bigrams)
    return is_known


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded windows covering the texts, their unpadded lengths, and each text's first window index."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            " ", texts.cast(pa.string()), " " * _PADDED_WINDOW_BYTES, ""
        )
    )
    lengths = np.diff(offsets) - _PADDED_WINDOW_BYTES
    counts = -(-lengths // WINDOW_BYTES)
    window_starts = WINDOW_BYTES * span_indices(np.zeros_like(counts), counts)
    windows = sliding_window_view(data, _PADDED_WINDOW_BYTES)[
        np.repeat(offsets[:-1], counts) + window_starts
    ]
    return (
        windows,
        np.minimum(np.repeat(lengths, counts) - window_starts, WINDOW_BYTES),
        lengths_to_offsets(counts)[:-1],
    )


def _fit(
    languages: list[str],
    examples: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> LanguageModel:
    """Minimise cross-entropy with Adam. Windows are randomly truncated so the model also handles short texts."""
    rng = np.random.default_rng(seed)
    tap_mask = np.arange(max(FILTER_WIDTHS))[:, None, None] < np.repeat(
        FILTER_WIDTHS, FILTERS_PER_WIDTH
    )
    n_filters = tap_mask.shape[-1]
    parameters = [
        (
            0.05 * rng.standard_normal((max(FILTER_WIDTHS), 256, n_filters)) * tap_mask
        ).astype(np.float32),
        np.zeros(n_filters),
        0.1 * rng.standard_normal((n_filters, len(languages))),
        np.zeros(len(languages)),
    ]
    model = LanguageModel(languages, _find_known_bigrams(examples, labels), *parameters)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(examples), size=_WINDOWS_PER_STEP)
        length_mask = np.arange(_PADDED_WINDOW_BYTES) < rng.integers(
            8, 3 * _PADDED_WINDOW_BYTES, size=(len(batch), 1)
        )
        gradients = _compute_gradients(
            model, np.where(length_mask, examples[batch], _SPACE_BYTE), labels[batch]
        )
        gradients[0] *= tap_mask
        learning_rate = 0.02 * (1 - (step - 1) / steps)
        for parameter, gradient, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute gradients of the mean cross-entropy. Max pooling routes each filter's gradient to its argmax only."""
    activations = sum(
        tap.take(windows[:, offset : offset + WINDOW_BYTES], axis=0)
        for offset, tap in enumerate(model.taps)
    )
    max_positions = activations.argmax(axis=1)
    features, grad_logits = model.chances(
        np.take_along_axis(activations, max_positions[:, None], axis=1)[:, 0]
    )
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = (grad_logits @ model.weights.T * (features > 0)).astype(np.float32)
    grad_taps = np.zeros_like(model.taps)
    for offset, grad_tap in enumerate(grad_taps):
        np.add.at(
            grad_tap,
            (
                np.take_along_axis(windows, max_positions + offset, axis=1),
                np.arange(max_positions.shape[1]),
            ),
            grad_pooled,
        )
    return [
        grad_taps,
        grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
