from pyspark.sql import functions as F

from marketlake.llm.sharding import shard_of, write_shards


def test_shards_hold_every_row_in_a_repeatable_random_order(spark, tmp_path):
    rows = [(k, "text " * (k % 7), "kept") for k in range(400)] + [(3, "text " * 3, "kept"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    first = write_shards(docs, str(tmp_path / "a"), 5, bucket_bytes=500)
    again = write_shards(docs.repartition(7), str(tmp_path / "b"), 5, bucket_bytes=500)
    placed = {}
    for row in first.collect():
        placed.setdefault(row.shard, {})[row.slot] = (row.doc_id, row.text)
    assert sorted(map(str, (r for s in placed.values() for r in s.values()))) == sorted(str((a, b)) for a, b, _ in rows)
    assert all(sorted(slots) == list(range(len(slots))) for slots in placed.values())
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    order = [placed[0][slot][0] for slot in sorted(placed[0])]
    assert order != sorted(order, key=lambda k: k or 0)
    assert write_shards(docs.limit(0), str(tmp_path / "c"), 5).count() == 0


def test_another_shard_takes_rows_only_into_itself(spark):
    moved = spark.range(5000).select(shard_of(F.col("id"), 8).alias("old"), shard_of(F.col("id"), 9).alias("new"))
    assert moved.where("old <> new and new <> 8").isEmpty()
    counts = [row["count"] for row in moved.groupBy("new").count().collect()]
    assert len(counts) == 9 and min(counts) > 400
