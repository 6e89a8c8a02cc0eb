"""Test the bucketing that replaces shuffles for large extracts by forcing it on small inputs."""

import pytest

from tests.support import item, write_source
from tillbook.operators import buckets
from tillbook.plans.curate import curate
from tillbook.sources.folder import FolderSource
from tillbook.sources.lake import ORDER_FACT


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 1)


def test_skips_bucketing_when_key_is_skewed(spark, tmp_path):
    items_df = FolderSource(
        spark,
        write_source(tmp_path, order_items=[item(1, str(n)) for n in range(30_000)]),
    ).items
    assert buckets.bucket_tables([items_df], "order_id")[0] is items_df
