"""Reader for county street files named ``tl_YYYY_CODE_LAYER``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from curbline.functions import lines
from curbline.functions.expressions import extract, matches, string_array, struct
from curbline.operators.frames import window_clause, aggregate_by, with_columns
from curbline.operators.lookups import left_join_lookup
from curbline.operators.scratch import materialize
from curbline.sources.file_sets import (
    DEFAULT_ENCODING,
    FileSets,
    find_cast_failures,
    cast_attribute_sql,
)
from curbline.sources.layers import log_cast_failures, log_problems
from curbline.sources.store import TableStore
from curbline.sources.tables import get_declared_types

# Maps each layer to its staging table.
LAYER_TABLES = {
    "edges": "street_edges",
    "featnames": "street_names",
    "addr": "street_ranges",
}

PROBLEM_TABLE = "delivery_problems"
MISFIT_TABLE = "delivery_misfits"


class CountyFileSets:
    """Decoded file sets for the given layers, at any folder depth, optionally filtered by county.

    Sets are deduplicated to one per county and layer. An archive takes precedence over loose files next to it,
    then the first readable set in path order is selected. The rest are reported as delivered twice.
    """

    def __init__(
        self,
        files: DataFrame,
        layers: Sequence[str] = tuple(LAYER_TABLES),
        counties: Sequence[str] | None = None,
        encoding: str = DEFAULT_ENCODING,
    ):
        self._layers, self._counties = layers, counties
        stem_pattern = rf"^((?:[^/]*/)*?tl_\d{{4}}_([^_/]+)_({'|'.join(layers)}))"
        file_pattern = stem_pattern + r"\.\w+$"
        set_pattern = stem_pattern + r"(?i:\.zip(?:/.*)?)?$"
        matching_files = files.where(matches("file_name", file_pattern))
        if counties is not None:
            matching_files = matching_files.where(
                f"array_contains({string_array(counties)}, {extract('file_name', file_pattern, 2)})"
            )
        file_sets = FileSets(matching_files, encoding)
        path_columns = {
            name: extract("set_path", set_pattern, n)
            for n, name in enumerate(("stem", "county", "layer"), 1)
        }
        self._sets = materialize(
            _flag_duplicate_sets(
                with_columns(file_sets.sets, **path_columns), file_sets.records()
            ),
            "sets",
        )
        self._records = left_join_lookup(
            file_sets.records().drop("problem"), self._sets, "set_path"
        ).where("problem IS NULL")

    def rows(self, layer: str) -> DataFrame:
        """Return a layer's records cast to its staging schema, with ``county`` and ``record_no``.

        Undeclared fields are kept as strings in ``other_attributes``. Lines are reduced to 2D, repeated
        vertices are removed, and empty lines become null.
        """
        records = self._records.where(f"layer = '{layer}'")
        types = {
            name: sql_type
            for name, sql_type in get_declared_types(LAYER_TABLES[layer]).items()
            if name != "county"
        }
        columns = {
            name: cast_attribute_sql(name, sql_type) for name, sql_type in types.items()
        }
        if "the_geom" in columns:
            records = with_columns(
                records,
                line=f"transform(parts[0], vertex -> {struct(x='vertex.x', y='vertex.y')})",
            )
            columns["the_geom"] = lines.remove_repeated_vertices("line")
        other_attributes_sql = f"map_filter(attributes, (name, value) -> NOT array_contains({string_array(types)}, name))"
        return records.selectExpr(
            "county",
            "record_no",
            *(f"{sql} AS {name}" for name, sql in columns.items()),
            f"{other_attributes_sql} AS other_attributes",
        )

    def counties_with(self, layer: str) -> DataFrame:
        """Return the counties that have a readable file set for this layer."""
        return self._sets.where(f"layer = '{layer}' AND problem IS NULL").select(
            "county"
        )

    def problems(self) -> DataFrame:
        """Return the ``county``, ``layer``, ``set_path`` and ``problem`` of every missing or rejected set."""
        counties = self._sets.select("county")
        if self._counties is not None:
            counties = counties.sparkSession.sql(
                f"SELECT explode({string_array(self._counties)}) AS county"
            )
        expected = counties.distinct().selectExpr(
            "county", f"explode({string_array(self._layers)}) AS layer"
        )
        joined = expected.join(self._sets, ["county", "layer"], "left")
        return with_columns(
            joined, problem="IF(set_path IS NULL, 'missing', problem)"
        ).where("problem IS NOT NULL")

    def misfits(self) -> DataFrame:
        """Return the values that :meth:`rows` sets to null because they cannot be cast to their numeric column type."""
        cast_failures = []
        for layer in self._layers:
            numeric_types = {
                name: sql_type
                for name, sql_type in get_declared_types(LAYER_TABLES[layer]).items()
                if sql_type == "bigint"
            }
            cast_failures.append(
                find_cast_failures(
                    self._records.where(f"layer = '{layer}'"), numeric_types
                )
            )
        return reduce(DataFrame.union, cast_failures)

    def report_problems(self, store: TableStore) -> None:
        """Append all :meth:`problems` and :meth:`misfits` to the store with a timestamp, and log their counts."""
        cast_failures = store.append(
            MISFIT_TABLE, with_columns(self.misfits(), found_at="current_timestamp()")
        )
        log_cast_failures(cast_failures, MISFIT_TABLE)
        problems = store.append(
            PROBLEM_TABLE, with_columns(self.problems(), found_at="current_timestamp()")
        )
        log_problems(
            problems,
            "format_string('county %s, layer %s: %s', county, layer, problem)",
            PROBLEM_TABLE,
        )


def _flag_duplicate_sets(sets: DataFrame, records: DataFrame) -> DataFrame:
    """Flag unreadable and duplicate sets with a ``problem``, leaving at most one valid set per county and layer."""
    with_part_counts = sets.join(
        aggregate_by(records, ["set_path"], most_parts="max(array_size(parts))"),
        "set_path",
        "left",
    )
    validated = with_columns(
        with_part_counts,
        problem="""CASE
            WHEN status = 'unreadable' THEN concat('unreadable: ', problem)
            WHEN status = 'no_attributes' THEN 'unreadable: there is no .dbf file'
            WHEN layer = 'edges' AND status != 'shapes' THEN 'unreadable: no shapes'
            WHEN layer = 'edges' AND most_parts > 1 THEN 'unreadable: an edge has several lines' END""",
        beside_archive=f"set_path = stem AND count(*) {window_clause(['stem'])} > 1",
    )
    order_by = [
        "beside_archive",
        "problem IS NOT NULL",
        "NOT endswith(set_path, layer)",
        "set_path",
    ]
    duplicate_problem_sql = f"IF(row_number() {window_clause(['county', 'layer'], order_by)} > 1, 'delivered twice', NULL)"
    return validated.selectExpr(
        "set_path",
        "county",
        "layer",
        f"coalesce(problem, {duplicate_problem_sql}) AS problem",
    )
