"""Loading existing warehouse tables, and the tables behind a dashboard."""

from __future__ import annotations

import uuid

import pytest
from marketlake.plans import layers, reports, warehouse
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dashboard_tables_follow_published_gold(spark, data_root, tmp_path, folder):
    data_dir = str(data_root / folder)
    assert_same_rows(warehouse.dashboard_refresh(spark, data_dir), duck(data_dir), warehouse.DASHBOARD_REFRESH_SQL)
    gold = layers.gold_all_snapshots(spark, data_dir).where("date < '2025-06-01'")
    gold.write.parquet(str(tmp_path / "gold"))
    cards = warehouse.dashboard_refresh(spark, data_dir, str(tmp_path))
    assert cards.count() == gold.select("ticker").distinct().count()
    movers = spark.read.parquet(str(tmp_path / "top_bottom_movers"))
    assert sorted(movers.collect()) == sorted(reports.ops.top_bottom_movers(reports.ops.top_movers(gold)).collect())
