from collections import Counter

from marketlake.llm.site_lines import drop_boilerplate


def test_lines_of_a_site_go_only_on_that_site(spark):
    menu = "Home | About"
    rows = [(k, "a", f"{menu}\npage {k}\n\n {menu} ", "x") for k in range(8)]
    rows += [(k, "b", f"{menu}\npage {k}", "x") if k == 10 else (k, "b", f"page {k}\nrest", "x") for k in range(10, 14)]
    rows += [(20, None, menu, "x"), (21, "a", None, "x"), (22, "a", "", "x"), (0, "a", f"{menu}\npage 0\n\n {menu} ", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, site string")
    got = Counter(map(tuple, drop_boilerplate(docs).select("doc_id", "text", "n_dropped_lines", "site").collect()))
    want = Counter({(k, f"page {k}\n", 2, "x"): 1 + (k == 0) for k in range(8)})
    want.update([(10, f"{menu}\npage 10", 0, "x"), *[(k, f"page {k}\nrest", 0, "x") for k in range(11, 14)]])
    want.update([(20, menu, 0, "x"), (21, None, 0, "x"), (22, "", 0, "x")])
    assert got == want
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    story = "A story\n\nprinted in many places"
    rows = [(k, "a", story) for k in range(10)] + [(k, "a", f"Menu\npage {k}") for k in range(10, 20)] + [(20, "a", " Menu\n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {row.doc_id: (row.text, row.n_dropped_lines) for row in drop_boilerplate(docs, ratio=0.1).collect()}
    want = {k: (story, 0) for k in range(10)} | {k: (f"page {k}", 1) for k in range(10, 20)} | {20: (" Menu\n", 0)}
    assert got == want


def test_copies_do_not_hide_the_lines_of_other_pages(spark):
    rows = [(k, "a", "one text") for k in range(200)] + [(k, "a", f"Menu\npage {k}") for k in range(200, 206)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {row.doc_id: row.text for row in drop_boilerplate(docs).collect()}
    assert got == {k: "one text" for k in range(200)} | {k: f"page {k}" for k in range(200, 206)}
