"""Content checks find every row that differs, and nothing else."""

from __future__ import annotations

from marketlake.operators.verification import content_differences

COLUMNS = "ticker string, date int, open double, volume long"


def _found(source, loaded, **settings):
    return sorted((r["ticker"], r["date"], r["difference"], r["changed_columns"]) for r in content_differences(source, loaded, **settings).collect())


def test_one_changed_value_among_equal_row_counts(spark):
    rows = [(f"T{k % 50}", k, float(k), k) for k in range(5000)]
    changed = [(t, d, o, v + (d == 1234)) for t, d, o, v in rows]
    source, loaded = spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(changed[::-1], COLUMNS)
    assert _found(source, loaded) == [("T34", 1234, "changed", ["volume"])]
    assert _found(source, source) == []


def test_missing_extra_and_null_values(spark):
    nan = float("nan")
    source = spark.createDataFrame([("A", 1, None, 5), ("A", 2, nan, 1), ("B", 1, 1.0, None), ("C", 1, None, None)], COLUMNS)
    loaded = spark.createDataFrame([("A", 1, 5.0, None), ("A", 2, nan, 1), ("D", 1, 1.0, None), ("C", 1, None, None)], COLUMNS)
    for buckets in (1, 1 << 16):
        assert _found(source, loaded, buckets=buckets) == [
            ("A", 1, "changed", ["open", "volume"]), ("B", 1, "missing", []), ("D", 1, "extra", [])
        ]
        assert [row[2] for row in _found(loaded, source, buckets=buckets)] == ["changed", "extra", "missing"]
    # The columns may stand in another order.
    assert _found(source, source.select("volume", "date", "ticker", "open")) == []
    assert len(_found(source, source.limit(0))) == 4
