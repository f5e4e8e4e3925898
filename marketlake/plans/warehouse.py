"""Jobs that load warehouse tables and the tables behind a dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import reports
from marketlake.operators.metrics import gold_metrics
from marketlake.operators.publishing import prepare_for_warehouse
from marketlake.plans import sqlparts
from marketlake.plans.layers import gold_all_snapshots, silver_prices
from marketlake.session import fresh_dir
from marketlake.sources import filesystem
from marketlake.sources.sinks import full_refresh, scan_published

SILVER_TABLE = "STOCK_PRICES_CLEAN"
GOLD_TABLE = "STOCK_DAILY_METRICS"

_PER_TICKER = """
SELECT '{name}' AS table_name, ticker, count(*) AS rows_count, strftime(min(date), '%Y-%m-%d') AS first_date,
  strftime(max(date), '%Y-%m-%d') AS last_date
FROM ({layer}) GROUP BY ticker
"""
WAREHOUSE_REFRESH_SQL = (
    _PER_TICKER.format(name=SILVER_TABLE, layer=sqlparts.SILVER_NEWEST)
    + "UNION ALL"
    + _PER_TICKER.format(name=GOLD_TABLE, layer=sqlparts.GOLD_NEWEST)
)

DASHBOARD_REFRESH_SQL = f"""
SELECT ticker, max(date) AS latest_date, arg_max_null(close, date) AS latest_close,
  arg_max_null(daily_return_pct, date) AS latest_return, arg_max_null(volatility_30, date) AS latest_volatility,
  {sqlparts.round3('avg(daily_return_pct)')} AS avg_return,
  row_number() OVER (ORDER BY avg(daily_return_pct) DESC NULLS LAST, ticker) AS position,
  CASE WHEN arg_max_null(ma_7, date) > arg_max_null(ma_30, date) THEN 'Bullish' ELSE 'Bearish' END AS signal
FROM ({sqlparts.GOLD_ALL}) GROUP BY ticker
"""


def warehouse_refresh(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """Load the newest snapshot's Silver and Gold into two existing tables; verify them per ticker.

    Both tables of ``database`` keep their definition, and values go to the columns of their
    name. Both layers are computed before either table is emptied. The first load that fails
    ends the job, so Gold is never newer than Silver.
    """
    targets = {name: f"{database}.{name}" for name in (SILVER_TABLE, GOLD_TABLE)}
    absent = [target for target in targets.values() if not spark.catalog.tableExists(target)]
    if absent:
        raise ValueError(f"no such warehouse table: {', '.join(absent)}")
    staging = fresh_dir(spark, "staging")
    try:
        silver_prices(spark, data_dir).write.parquet(f"{staging}/{SILVER_TABLE}")
        gold_metrics(spark.read.parquet(f"{staging}/{SILVER_TABLE}")).write.parquet(f"{staging}/{GOLD_TABLE}")
        for name, target in targets.items():
            try:
                full_refresh(prepare_for_warehouse(spark.read.parquet(f"{staging}/{name}")), f"table:{target}")
            except Exception as error:
                raise RuntimeError(f"loading {target} failed; later tables were not touched") from error
    finally:
        filesystem.remove_own_folder(spark, staging)
    silver, gold = (
        scan_published(spark, f"table:{target}")
        .groupBy(F.lit(name).alias("table_name"), F.col("TICKER").alias("ticker"))
        .agg(F.count(F.lit(1)).alias("rows_count"), F.min("DATE").alias("first_date"), F.max("DATE").alias("last_date"))
        for name, target in targets.items()
    )
    return silver.union(gold)


def dashboard_refresh(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the dashboard's tables from published Gold and return the summary cards.

    Writes ``cards``, ``recent_performance`` and ``top_bottom_movers`` below ``warehouse``. Gold
    is read from ``gold`` in there; a job without a warehouse publishes it to a new one first.
    """
    if warehouse is None:
        warehouse = fresh_dir(spark, "warehouse")
        full_refresh(gold_all_snapshots(spark, data_dir), f"{warehouse}/gold")
    gold = scan_published(spark, f"{warehouse}/gold")
    tables = {
        "cards": reports.summary_cards(gold),
        "recent_performance": reports.recent_performance(gold),
        "top_bottom_movers": reports.top_bottom_movers(reports.top_movers(gold)),
    }
    for name, table in tables.items():
        full_refresh(table, f"{warehouse}/{name}")
    return scan_published(spark, f"{warehouse}/cards")
