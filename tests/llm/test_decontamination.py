from marketlake.llm.decontamination import drop_leaked, find_leaks

ITEM = "Which of these rivers reaches the northern sea after passing three capital cities on its way down?"
OTHER = "A farmer sells nine crates of pears and keeps two. How many crates did the farmer have at first?"


def test_leaks_are_found_in_long_texts_and_nothing_else(spark):
    filler = " ".join(f"word{k}" for k in range(30_000))
    words = ITEM.split()
    rows = [
        (1, f"{filler} {ITEM.upper().replace(' ', '  ')} {filler}"),
        (2, f"{filler} {' '.join(words[:9])} {filler}"),  # half of the item
        (3, f"{OTHER} {ITEM}"),
        (4, None),
        (5, ""),
        (6, "of these rivers"),
        (3, f"{OTHER} {ITEM}"),
        (None, ITEM),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (11, OTHER), (12, ITEM), (13, "too short"), (14, None)], "item_id long, text string")
    found = {(row.doc_id, row.item_id): row.containment for row in find_leaks(docs, items).collect()}
    assert found == dict.fromkeys([(1, 10), (1, 12), (3, 10), (3, 11), (3, 12), (None, 10), (None, 12)], 1.0)
    assert sorted(row.doc_id or 0 for row in drop_leaked(docs, items).collect()) == [0, 2, 4, 5, 6]
    assert find_leaks(docs.limit(0), items).count() == find_leaks(docs, items.limit(0)).count() == 0
