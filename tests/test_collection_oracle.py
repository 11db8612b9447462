"""Collection and loading queries against DuckDB statements over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same
from postlens.plans import collection

FOLDERS = ["sf0.01", "odd"]


def _tables(folder: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("name", [
    "theme_quota", "distinct_authors", "attach_followers", "validate_raw_posts", "dedup_posts", "snapshot_history",
    "author_follower_growth", "run_quality",
])
@pytest.mark.parametrize("folder", FOLDERS)
def test_collection_matches_duckdb(spark, name, folder):
    tables = _tables(folder)
    assert_same(getattr(collection, name)(spark, tables), tables, getattr(collection, name.upper() + "_SQL"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_raw_posts_types_every_row_with_unique_stable_ids(spark, folder):
    tables = _tables(folder)
    loaded = collection.load_raw_posts(spark, tables)
    assert_same(loaded.drop("id"), tables, collection.LOAD_RAW_POSTS_WITHOUT_ID_SQL)
    ids = [r.id for r in loaded.select("id").collect()]
    assert len(ids) == len(set(ids))
    history_ids = {r.id for r in spark.read.parquet(os.path.join(tables, "posts.parquet")).select("id").collect()}
    assert not history_ids & set(ids)
    again = {r.id for r in collection.load_raw_posts(spark, tables).select("id").collect()}
    assert again == set(ids)


@pytest.mark.parametrize("folder", FOLDERS)
def test_segmentation_features_match_duckdb(spark, folder):
    from postlens.plans import segmentation

    tables = _tables(folder)
    assert_same(segmentation.segmentation_features(spark, tables), tables, segmentation.SEGMENTATION_FEATURES_SQL)
