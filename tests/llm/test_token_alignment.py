import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketlake.llm.storage import saved
from marketlake.llm.token_alignment import ByteTokenizer, align_documents, pack, unpack, weigh_links

TEXTS = [
    "The quick brown fox isn't late: 12,345 foxes!",
    "The  quick\tbrown\nfox isn't late.",
    "naïve Straße — 漢字かな 🙂🙂 é é",
    "<|endoftext|> <s> </s> <unk> <0x41> literal",
    "ends with blanks   ",
    "▁already marked",
    "",
    None,
    "zero\x00byte",
    "x" * 3000 + " word" * 500,
    "The quick brown fox isn't late: 12,345 foxes!",
]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def _letters():
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in kept]
    return {chr(b): b for b in kept} | {chr(256 + k): b for k, b in enumerate(others)}


def _by_definition(models, texts):
    """Token by token, with every pair of ranges compared."""
    first, second = models
    letters, links, rows = _letters(), [], []
    for text in texts:
        spaced = f" {text or ''}".encode()
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in first.id_to_token(k)) for k in a]
        pieces = [second.id_to_piece(k) for k in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(b, pieces)]
        if b"".join(bytes_a) != spaced or b"".join(bytes_b) != spaced:
            a = b = []
        spans = []
        for ids, spelled in ((a, bytes_a), (b, bytes_b)):
            ends = np.cumsum([0, *map(len, spelled)]).tolist()
            spans.append([(k, lo, hi) for k, lo, hi in zip(ids, ends, ends[1:])])
        links.append([(x, y) for x, lo, hi in spans[0] for y, start, end in spans[1] if lo < end and start < hi])
        groups, start = [], 0
        for end in sorted({hi for _, _, hi in spans[0]} & {hi for _, _, hi in spans[1]}):
            groups.append("|".join(",".join(str(k) for k, lo, hi in side if start <= lo and hi <= end) for side in spans))
            start = end
        rows.append([len(a), len(b), len(groups), len(links[-1]), ";".join(groups)])
    count, most = Counter(pair for held in links for pair in held), defaultdict(int)
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(*row, sum(count[p] == most[p[1]] for p in held), sum(count[p] for p in held)) for row, held in zip(rows, links)]


@pytest.mark.parametrize("run_links", [1, 1 << 20])
def test_alignment_equals_the_definition(spark, models, run_links):
    want = _by_definition(models, TEXTS)
    assert sum(row[0] > 0 for row in want) >= 7
    rows = [(k if k != 3 else None, text, "mine") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    found = weigh_links(saved(align_documents(docs, parts=7, run_links=run_links), "aligned")).collect()
    got = {(row.doc_id if row.doc_id is not None else 3): tuple(row)[1:] for row in found}
    assert len(found) == len(TEXTS) and got == dict(enumerate(want))
    assert weigh_links(saved(align_documents(docs.limit(0)), "aligned")).count() == 0


def test_ranks_give_the_ids_of_the_file(models):
    fast = ByteTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(chr(k) for k in range(start, start + 4096) if not 0xD800 <= k < 0xE000) for start in range(1, 0x30000, 4096)]
    for text in [*texts, "<|endoftext|>", "\n" * 1_000_001 + "x"]:
        assert fast.encode(text).tolist() == models[0].encode(text, add_special_tokens=False).ids


def test_blocks_round_trip():
    columns = [np.array([0, 255]), np.array([], dtype=np.int64), np.array([1 << 40, 3, 4])]
    assert [column.tolist() for column in unpack(pack(*columns), 3)] == [column.tolist() for column in columns]
