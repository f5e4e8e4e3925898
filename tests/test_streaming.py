"""Streaming upserts and ingest, with restarts and late snapshots, against batch results."""

from __future__ import annotations

import os
import shutil
import tempfile
from marketlake.operators.typing import type_bronze
from marketlake.streaming.ingest import start_bronze_ingest
from tests.rows import day, raw_frame, raw_line

SNAP = ["raw/2026-01-0{}_00-00-00.csv".format(i) for i in range(1, 5)]


def feed_lines():
    lines = []
    seq = 0
    for s, snap in enumerate(SNAP):
        for t in ("AAA", "BBB"):
            for n in range(s, s + 6):
                seq += 1
                close = 10.0 + n + s / 10
                if t == "BBB" and s == 3 and n == 5:
                    close = None  # the newest line of this key is bad
                lines.append(raw_line(seq, ticker=t, date=day(n), close=close, high=30.0, snapshot=snap))
    return lines


def land(spark, lines, folder, snap):
    part = tempfile.mkdtemp(prefix="part-")
    raw_frame(spark, [x for x in lines if x[1] == snap]).coalesce(1).write.mode("overwrite").parquet(part)
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(part, name), os.path.join(folder, snap[4:14] + "-" + name))


def test_ingest_is_exactly_once_across_restarts(spark):
    lines = feed_lines()
    source, table, checkpoint = (tempfile.mkdtemp(prefix=p) for p in ("src-", "tbl-", "ck-"))
    for batch in ([SNAP[1]], [SNAP[0], SNAP[3]], [], [SNAP[2]]):
        for snap in batch:
            land(spark, lines, source, snap)
        start_bronze_ingest(spark, source, table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == len(lines)
    assert sorted(got.collect()) == sorted(type_bronze(raw_frame(spark, lines)).collect())
