"""Reading extracts from the catalog with a name prefix, and declared schemas."""

from __future__ import annotations

import os

from carefeed.plans import cohort
from carefeed.sources.schemas import SCHEMAS
from carefeed.sources.tables import read_table
from tests.conftest import data_root


def test_catalog_tables_with_prefix(spark):
    base = os.path.join(data_root(), "sf0.001")
    for name in ("cin_episodes",):
        spark.read.parquet(os.path.join(base, f"{name}.parquet")).createOrReplaceTempView(f"ssd_{name}")
    from_catalog = cohort.referrals_in_window(spark, "catalog::ssd_")
    from_files = cohort.referrals_in_window(spark, base)
    assert sorted(from_catalog.collect()) == sorted(from_files.collect())


def test_declared_schema_is_used(spark):
    df = read_table(spark, os.path.join(data_root(), "sf0.001"), "person")
    assert df.schema == SCHEMAS["person"]
    empty = read_table(spark, os.path.join(data_root(), "sf0.001"), "linked_identifiers", optional=True)
    assert empty.count() == 0 and empty.schema.names == SCHEMAS["linked_identifiers"].names
