"""A model of the probability that a geocode is close to the true location.

Geocodes are bucketed by a few discrete predictors. A bucket's estimate is its fraction of close
geocodes, shrunk toward the estimate of its parent bucket. The model consists only of per-bucket
counts, so training is a single deterministic aggregation.
"""

from pyspark.sql import DataFrame, SparkSession

from curbline.batch.rows import make_room
from curbline.evaluation.errors import with_distance
from curbline.evaluation.regression import CLOSE_THRESHOLD_METERS
from curbline.functions.text import leading_number
from curbline.geocoding.geocoder import Geocoder, deduplicate_addresses
from curbline.geocoding.parsing import parse_text
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize

# Ordered from most to least informative. Each has a fixed set of values, which bounds the model size.
_PREDICTOR_EXPRS = {
    "precision": "precision",
    "number_gap": "CASE WHEN asked_number = 0 THEN -1 ELSE int(least(2, log(30, 1 + abs(asked_number - house)))) END",
    "is_scattered": "scatter > 0.001D",
    "score_tenth": "int(score * 10)",
    "score_fiftieth": "int(score * 50)",
}

NUM_FOLDS = 10

# Weight of the parent bucket's estimate, as a pseudo-count of rows.
_SHRINKAGE = 4

_INFERENCE_FOLD = -1


def add_geocode_predictors(df: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Add ``lat``, ``lon`` and the predictor columns from the top result for each row's ``address``."""
    requests_df = deduplicate_addresses(df)
    house_numbers_df = parse_text(requests_df, geocoder.lexicon).selectExpr(
        "request", f"{leading_number('number')} AS asked_number"
    )
    window = window_clause(["request"])
    results_df = with_columns(
        geocoder.all_results(requests_df),
        scatter=f"coalesce(max(lat) {window} - min(lat) {window} + max(lon) {window} - min(lon) {window}, 0D)",
        house=leading_number("coalesce(number, '')"),
    )
    predictors_df = with_columns(
        results_df.where("result_no = 1").join(house_numbers_df, "request"),
        **_PREDICTOR_EXPRS,
    )
    lookup_df = materialize(
        predictors_df.selectExpr("request AS address", "lat", "lon", *_PREDICTOR_EXPRS),
        "traits",
    )
    return left_join_lookup(
        make_room(df, ["lat", "lon", "fold", "probability", *_PREDICTOR_EXPRS]),
        lookup_df,
        "address",
    )


def label_sample(sample_df: DataFrame, geocoder: Geocoder) -> DataFrame:
    """Return the distinct test rows with their predictors, an ``is_close`` label and a ``fold`` hashed from ``loc_id``.

    Rows whose distance error cannot be computed are dropped.
    """
    distinct_df = sample_df.select(
        "loc_id", "address", "true_lat", "true_lon"
    ).distinct()
    errors_df = with_distance(add_geocode_predictors(distinct_df, geocoder))
    labelled_df = with_columns(
        errors_df,
        is_close=f"distance <= {CLOSE_THRESHOLD_METERS}",
        fold=f"pmod(hash(loc_id), {NUM_FOLDS})",
    )
    return materialize(labelled_df, "labelled").where("is_close IS NOT NULL")


class ConfidenceModel:
    """A confidence model backed by counts of total and close geocodes per bucket and fold."""

    def __init__(self, counts: DataFrame):
        self._counts = counts

    @classmethod
    def train(cls, labelled_df: DataFrame, path: str) -> "ConfidenceModel":
        """Train on all rows from :func:`label_sample` and save the model to a new directory."""
        aggregate_by(
            labelled_df,
            [*_PREDICTOR_EXPRS, "fold"],
            n="count(*)",
            n_close="count_if(is_close)",
        ).write.parquet(path)
        return cls.load(labelled_df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConfidenceModel":
        """Load a saved model."""
        return cls(spark.read.parquet(path))

    def predict(self, predictors_df: DataFrame) -> DataFrame:
        """Score new rows from :func:`add_geocode_predictors`, replacing the predictors with a ``probability``.

        The probability is null for rows with no geocoding result.
        """
        inference_df = with_columns(predictors_df, fold=str(_INFERENCE_FOLD))
        zero_counts_df = inference_df.where("precision IS NOT NULL").selectExpr(
            *_PREDICTOR_EXPRS, "fold", "0L AS n", "0L AS n_close"
        )
        return _estimate_confidence(
            inference_df, self._counts.unionByName(zero_counts_df.distinct())
        ).drop("fold", *_PREDICTOR_EXPRS)

    def cross_predict(self, labelled_df: DataFrame) -> DataFrame:
        """Add an out-of-fold ``probability`` to each training row."""
        return _estimate_confidence(labelled_df, self._counts)


def _estimate_confidence(df: DataFrame, counts: DataFrame) -> DataFrame:
    predictors = list(_PREDICTOR_EXPRS)
    probability = "0.5D"
    for depth in range(1, len(predictors) + 1):
        n, n_close = (
            f"sum({count_col}) {window_clause(predictors[:depth])} - sum({count_col}) {window_clause([*predictors[:depth], 'fold'])}"
            for count_col in ("n", "n_close")
        )
        probability = (
            f"({n_close} + {_SHRINKAGE} * {probability}) / ({n} + {_SHRINKAGE})"
        )
    estimates_df = counts.repartition(predictors[0]).selectExpr(
        *predictors, "fold", f"{probability} AS probability"
    )
    return df.join(estimates_df.hint("broadcast"), [*predictors, "fold"], "left")
