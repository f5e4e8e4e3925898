"""A price provider as a Spark data source that fetches only what a query asks for.

Once registered, the provider reads like a table::

    register_bar_source(spark, fetch, "daily_bars")
    bars = spark.read.format("daily_bars").option("tickers", "AAA,BBB,CCC").load()
    bars.where("ticker = 'AAA' AND date >= '2026-01-01'")

Filters on ``ticker`` and ``date`` reach the provider: other tickers are never requested,
and requests carry the first and the last date wanted. Tickers are fetched in groups, one
task each; a task that is lost fetches its group again.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, "
    "volume double, dividends double, stock_splits double"
)
VALUES = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
#: ``fetch(ticker, first_date, last_date)``: daily bars with the columns of ``SCHEMA`` but the ticker; None: unbounded.
Fetch = Callable[[str, dt.date | None, dt.date | None], pd.DataFrame | None]
DAY = dt.timedelta(days=1)


class _Tickers(InputPartition):
    def __init__(self, names: list[str]) -> None:
        super().__init__(names)


class _BarReader(DataSourceReader):
    def __init__(self, fetch: Fetch, tickers: list[str], group_size: int) -> None:
        self.fetch, self.tickers, self.group_size = fetch, tickers, group_size
        self.first: dt.date | None = None
        self.last: dt.date | None = None

    def _not_before(self, date: dt.date) -> None:
        self.first = date if self.first is None else max(self.first, date)

    def _not_after(self, date: dt.date) -> None:
        self.last = date if self.last is None else min(self.last, date)

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requests. Date filters are returned too, as a provider may answer with more days."""
        for condition in filters:
            match condition:
                case EqualTo(("ticker",), name):
                    self.tickers = [t for t in self.tickers if t == name]
                    continue
                case In(("ticker",), names):
                    self.tickers = [t for t in self.tickers if t in names]
                    continue
                case EqualTo(("date",), date):
                    self._not_before(date)
                    self._not_after(date)
                case GreaterThanOrEqual(("date",), date):
                    self._not_before(date)
                case GreaterThan(("date",), date):
                    self._not_before(date + DAY)
                case LessThanOrEqual(("date",), date):
                    self._not_after(date)
                case LessThan(("date",), date):
                    self._not_after(date - DAY)
            yield condition

    def partitions(self) -> list[InputPartition]:
        groups = [self.tickers[k : k + self.group_size] for k in range(0, len(self.tickers), self.group_size)]
        return [_Tickers(names) for names in groups] or [_Tickers([])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for ticker in partition.value:
            bars = self.fetch(ticker, self.first, self.last)
            if bars is None:
                continue
            for bar in bars.to_dict("records"):
                numbers = (bar.get(name) for name in VALUES)
                yield (ticker, pd.Timestamp(bar["date"]).date(), *(None if pd.isna(n) else float(n) for n in numbers))


def register_bar_source(spark: SparkSession, fetch: Fetch, name: str = "daily_bars") -> None:
    """Make a provider readable as ``spark.read.format(name)``.

    Options: ``tickers``, separated by commas, and ``groupSize``, the tickers fetched by
    one task (default 20). A provider that fails fails the query, since a table with
    missing tickers would pass for a whole one. Filter pushdown is switched on for the session.
    """

    class BarSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            tickers = [t for t in dict.fromkeys(self.options.get("tickers", "").split(",")) if t]
            return _BarReader(fetch, tickers, int(self.options.get("groupSize", "20")))

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(BarSource)
