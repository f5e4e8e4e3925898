import random

import pytest
import xxhash

from marketlake.llm.components import connected_components
from marketlake.llm.near_duplicates import fingerprint, group_near_duplicates, keep_one_per_group


def _groups(prints):
    ids = sorted(prints)
    root = {k: k for k in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] != min(root[a], root[b]):
                    root[b] = root[a] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", ["One two\tthree\x0bFOUR", "one", "É é é", "a b a b a b a b"])
def test_fingerprint_bit_by_bit(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).replace("\t", " ").replace("\x0b", " ").split(" ")
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert fingerprint(text) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [draw.choice("red blue green black white grey pink".split()) + str(draw.randrange(50)) for _ in range(300)]
    texts = {0: None, 1: " \n", 2: ""}
    for k in range(3, 60):
        words = list(base) if k % 3 else [f"w{draw.randrange(500)}" for _ in range(200)]
        for _ in range(k % 5):
            words[draw.randrange(len(words))] = f"new{k}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    want = _groups({k: fingerprint(text) for k, text in texts.items()})
    rows = group_near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 1
    assert {row.doc_id: row.component_id for row in rows} == want
    assert 1 < len(set(want.values())) < len(want)
    kept = keep_one_per_group(docs.union(spark.createDataFrame([(None, "x")], docs.schema)))
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(want.values()))
    assert kept.where("doc_id is null").count() == 1


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k + 1, k) for k in range(1, 30)]
    links = spark.createDataFrame([*chain, *[(100, k) for k in range(101, 130)], (5, 5), (None, 3), (1, 2)], "a long, b long")
    got = {row.node: row.component for row in connected_components(links).collect()}
    assert got == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 130)}
    assert connected_components(links.limit(0)).count() == 0


def test_every_group_keeps_its_own_text_when_ids_repeat(spark):
    a, b, c = ("one text about apples and pears", "quite another story of ships at sea", "a third report on winter roads")
    rows = [(3, a), (5, a), (5, b), (6, c), (6, a), (5, b), (7, b)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert sorted(map(tuple, keep_one_per_group(docs).collect())) == [(3, a), (5, b), (6, c)]
    both = spark.createDataFrame([(1, a), (1, b), (1, a)], docs.schema)
    assert sorted(map(tuple, keep_one_per_group(both).collect())) == [(1, a), (1, b)]
