import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm.packing import _best_fit, pack_documents, plan_sequences
from marketlake.llm.token_files import pack_planes, read_token_files, unpack_planes, write_token_files
from marketlake.llm.tokens import WordEncoder, tokenizer_path

LONG = " ".join(f"number{k} don't\tstop" for k in range(2500))
ROWS = [(5, "Hello, World!\nIt's 2024."), (2, None), (9, LONG), (2, "two"), (None, "lost"), (7, "  é <|endoftext|> "), (11, "x" * 5000)]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)


def test_ids_equal_those_of_the_tokenizer_library():
    characters = " ".join(chr(code) for code in range(33, 0x250))
    texts = [characters, "Ångström!? ÅNGSTRÖM ß ẞ İ ı ŉ x_y don't 12ab ab12 ...", "e\u0301 \xa0a\x85b\x1fc", "ΣΑΣ 's 'super !'s they'll'd ''re", "<|startoftext|> <|ENDOFTEXT|>", "\x1c \U00016ea0 new"]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for text, ids in zip(texts, WordEncoder(tokenizer_path()).encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]


def test_planes_round_trip():
    for n in (0, 1, 65_536, 150_001):
        ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype="<u4").tobytes()
        assert unpack_planes(*pack_planes(ids)) == ids


def test_files_hold_all_ids_in_document_order(spark, docs, encoded, tmp_path):
    write_token_files(docs, str(tmp_path / "tokens"))
    rows = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda row: row.start)
    ordered = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""))
    start = 0
    for row, (number, text) in zip(rows, ordered, strict=True):
        assert (row.doc_id, row.start, row.n_tokens) == (number, start, len(encoded[text]))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == encoded[text]
        start += row.n_tokens
    write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packed_pieces_hold_every_id_once(docs, encoded):
    rows = pack_documents(docs, capacity=512).collect()
    sequences, texts = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, dtype="<u4").tolist()
        assert len(ids) == row.length <= 512
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        if row.doc_id not in (2, None):
            texts.setdefault(row.doc_id, {})[row.start] = ids
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    for number, text in ROWS:
        if number not in (2, None):
            assert [i for start in sorted(texts[number]) for i in texts[number][start]] == encoded[text]
    assert sum(row.length for row in rows) == sum(len(encoded[text]) for _, text in ROWS)
    assert pack_documents(docs.limit(0)).count() == 0


def test_plan_holds_the_histogram_and_finds_tight_fits():
    draw = random.Random(1)
    for _ in range(100):
        capacity = draw.choice([10, 17, 100])
        histogram = {draw.randint(1, capacity): draw.randint(1, 60) for _ in range(draw.randint(0, 12))}
        held = Counter()
        for room, sequences, contents in plan_sequences(histogram, capacity, rounds=40):
            assert sum(length * copies for length, copies in contents) == capacity - room <= capacity
            for length, copies in contents:
                held[length] += copies * sequences
        assert held == Counter(histogram)
    # Longest-first alone needs 10,834 sequences here.
    assert sum(group[1] for group in plan_sequences({2000: 10_000, 1096: 10_000, 1000: 10_000})) == 10_000
    # No more than best-fit needs, on lengths like those of documents.
    for size in (30, 300, 3000):
        lengths = Counter(min(4096, 1 + int(draw.lognormvariate(6.3, 1.2))) for _ in range(size))
        planned, fitted = plan_sequences(lengths), _best_fit(lengths, 4096, [])
        assert sum(group[1] for group in planned) <= sum(group[1] for group in fitted)
