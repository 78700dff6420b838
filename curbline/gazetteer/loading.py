"""Jobs that load county source files into staging tables or directly into a gazetteer.

Each job appends missing, unreadable or duplicate file sets to the store's ``delivery_problems`` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from curbline.gazetteer.building import add_counties
from curbline.gazetteer.model import StoredGazetteer
from curbline.gazetteer.staging import StagedStreets
from curbline.sources.county_files import LAYER_TABLES, CountyFileSets
from curbline.sources.file_sets import DEFAULT_ENCODING, EMPTY_SHAPE_POLICIES
from curbline.sources.layers import write_table
from curbline.sources.store import TableStore

ATTRIBUTE_LAYERS = ("featnames", "addr")


def load_shapefiles(
    files: DataFrame,
    path: str,
    mode: str = "create",
    empty_shapes: str = "insert",
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Load all edge file sets into the staging store at ``path`` and return the stored table.

    ``mode``: create the table (failing if it exists), append to it, drop and recreate it, or create it
    empty. ``empty_shapes``: insert them with a null geometry, skip them, or abort the load.
    """
    if empty_shapes not in EMPTY_SHAPE_POLICIES:
        raise ValueError(f"empty_shapes must be one of {EMPTY_SHAPE_POLICIES}")
    file_sets = CountyFileSets(files, ["edges"], encoding=encoding)
    edges = file_sets.rows("edges")
    if empty_shapes == "skip":
        edges = edges.where("the_geom IS NOT NULL")
    elif empty_shapes == "abort" and (
        empty_row := edges.where("the_geom IS NULL").first()
    ):
        raise ValueError(
            f"record {empty_row.record_no} of county {empty_row.county} has an empty shape"
        )
    store = TableStore(files.sparkSession, path)
    write_table(store, LAYER_TABLES["edges"], edges, mode)
    file_sets.report_problems(store)
    store.publish()
    return store.read(LAYER_TABLES["edges"])


def load_attribute_files(
    files: DataFrame, path: str, encoding: str = DEFAULT_ENCODING
) -> dict[str, DataFrame]:
    """Append all name and range file sets to the staging store at ``path`` and return the new rows by layer."""
    store = TableStore(files.sparkSession, path)
    file_sets = CountyFileSets(files, ATTRIBUTE_LAYERS, encoding=encoding)
    file_sets.report_problems(store)
    appended_by_layer = {
        layer: store.append(LAYER_TABLES[layer], file_sets.rows(layer))
        for layer in ATTRIBUTE_LAYERS
    }
    store.publish()
    return appended_by_layer


def import_counties(
    files: DataFrame,
    places: DataFrame,
    path: str,
    counties: Sequence[str] | None = None,
    encoding: str = DEFAULT_ENCODING,
) -> StoredGazetteer:
    """Add counties with a readable edge file set to the gazetteer at ``path``, optionally limited to ``counties``.

    A missing or unreadable name or range file set is reported and treated as empty.
    """
    file_sets = CountyFileSets(files, counties=counties, encoding=encoding)
    counties_with_edges = file_sets.counties_with("edges")
    staged = StagedStreets(*map(file_sets.rows, LAYER_TABLES))
    staged = staged.transform(
        lambda df: df.join(counties_with_edges, "county", "left_semi")
    )
    store = TableStore(files.sparkSession, path)
    file_sets.report_problems(store)
    store.publish()
    add_counties(staged, path, places)
    return StoredGazetteer(files.sparkSession, path)
