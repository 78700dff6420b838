"""Tests for the table invariants guaranteed by the gazetteer load and maintenance jobs."""

import pytest

from curbline.gazetteer import loading
from curbline.gazetteer.model import StoredGazetteer
from curbline.gazetteer.staging import StagedStreets
from curbline.sources.tables import read_table
from tests.brute_force import gazetteer as expected


@pytest.fixture
def staged(spark, odd_dir):
    return StagedStreets.read(spark, odd_dir)


@pytest.fixture
def places(spark, odd_dir):
    return read_table(spark, odd_dir, "places")


@pytest.fixture
def delivered(spark, odd_dir):
    return read_table(spark, odd_dir, "landing_files")


def with_failing_ranges(staged):
    """Return the staged data with an injected error that affects only the range table."""
    return staged._replace(
        ranges=staged.ranges.selectExpr(
            "* EXCEPT (side)", "string(raise_error('lost')) AS side"
        )
    )


def test_load_modes_and_empty_shape_handling(odd_dir, delivered, tmp_path):
    shapes = [row.the_geom for row in expected.shapefile_load(odd_dir)]
    non_null_count = len(shapes) - shapes.count(None)
    assert loading.load_shapefiles(delivered, tmp_path, "schema_only").count() == 0
    with pytest.raises(FileExistsError):
        loading.load_shapefiles(delivered, tmp_path, "create")
    with pytest.raises(ValueError, match="empty shape"):
        loading.load_shapefiles(delivered, tmp_path, "append", "abort")
    assert loading.load_shapefiles(delivered, tmp_path, "append").count() == len(shapes)
    assert (
        loading.load_shapefiles(delivered, tmp_path, "append", "skip").count()
        == len(shapes) + non_null_count
    )
    assert (
        loading.load_shapefiles(delivered, tmp_path, "recreate", "skip").count()
        == non_null_count
    )
