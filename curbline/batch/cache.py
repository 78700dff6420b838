"""Persistent result cache for incremental geocoding, so that later batches geocode only new addresses."""

from pyspark.sql import DataFrame

from curbline.functions.text import clean_address
from curbline.geocoding.geocoder import Geocoder
from curbline.operators.frames import aggregate_by, with_columns
from curbline.operators.lookups import with_join_hint, left_join_lookup, look_up
from curbline.operators.numbering import with_running_total
from curbline.operators.scratch import compact_scratch, materialize, short_lived_scratch
from curbline.sources.store import TableStore

ARRIVAL_ORDER_COLUMNS = ["received_at", "file_name"]

_TABLE = "results"


class ResultCache:
    """Cache of each cleaned address's top result (nulls if unmatched) and the file it first appeared in.

    A cache is valid for a single gazetteer; create a new one when the gazetteer changes.
    """

    def __init__(self, geocoder: Geocoder, path: str):
        self._geocoder = geocoder
        self._store = TableStore(geocoder.spark, path)

    def entries(self) -> DataFrame:
        """Return the cache entries, one row per ``cleaned`` address."""
        return self._store.read(_TABLE)

    @short_lived_scratch()
    @compact_scratch()
    def refresh(self, df: DataFrame) -> None:
        """Geocode and append uncached addresses. ``df`` must have ``address``, ``file_name`` and ``received_at``."""
        cleaned_df = with_columns(
            df.where("address IS NOT NULL"), cleaned=clean_address("address")
        )
        addresses_df = aggregate_by(
            cleaned_df,
            ["cleaned"],
            first_file=f"min(struct({', '.join(ARRIVAL_ORDER_COLUMNS)})).file_name",
        )
        if _TABLE in self._store:
            addresses_df = look_up(
                addresses_df, self.entries().select("cleaned"), ["cleaned"], "left_anti"
            )
        new_df = materialize(addresses_df, "unseen")
        if _TABLE in self._store and new_df.isEmpty():
            return
        results_df = self._geocoder.first_results(
            new_df.selectExpr("cleaned AS request", "cleaned")
        )
        self._store.append(
            _TABLE,
            new_df.join(
                results_df.withColumnRenamed("request", "cleaned"), "cleaned", "left"
            ),
        )
        self._store.publish()

    def look_up(self, df: DataFrame) -> DataFrame:
        """Left join each row to the cache entry for its ``address``."""
        return left_join_lookup(
            with_columns(df, cleaned=clean_address("address")),
            self.entries(),
            "cleaned",
        )

    def usage_by_file(self, df: DataFrame) -> DataFrame:
        """Count the new and already cached addresses in each file that the cache was refreshed with."""
        addresses_df = aggregate_by(
            with_columns(df, cleaned=clean_address("address")),
            [*ARRIVAL_ORDER_COLUMNS, "cleaned"],
            n_rows="count(*)",
        )
        file_stats_df = aggregate_by(
            addresses_df.join(with_join_hint(self.entries()), "cleaned", "left"),
            ARRIVAL_ORDER_COLUMNS,
            n_rows="sum(n_rows)",
            n_texts="count(cleaned)",
            n_new="count_if(first_file = file_name)",
            n_located="sum(IF(lat IS NOT NULL AND lon IS NOT NULL, n_rows, 0))",
        )
        return with_running_total(
            file_stats_df, ARRIVAL_ORDER_COLUMNS, "n_new", "cache_size"
        ).selectExpr(
            "file_name",
            "n_rows",
            "n_texts",
            "n_new",
            "n_texts - n_new AS n_cached",
            "cache_size",
            "n_located",
        )
