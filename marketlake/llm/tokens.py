"""Encode texts with a word-based tokenizer file, several times faster than its library."""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

END_ID = 1  # closes every document
TOKENIZER_FILE = "word_bpe_49k.json"
#: Endings that stay in one piece with their apostrophe, by length, as numbers of their letters.
ENDINGS = {1: ["s", "t", "m", "d"], 2: ["re", "ve", "ll"]}
#: Bytes that vocabularies write as the character of the same number; the others follow from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_LETTER, _NUMBER, _MARK, _BLANK, _UNKNOWN = range(5)
#: How a suitable file says that texts are normalized and split.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_of_letter() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    others = [byte for byte in range(256) if byte not in PRINTED]
    return {chr(byte): byte for byte in PRINTED} | {chr(256 + k): byte for k, byte in enumerate(others)}


def merged_tokens(model: dict) -> list[str]:
    """The tokens that a model's merges make, in order; fails if their ids are not in the same order."""
    tokens = ["".join(pair if isinstance(pair, list) else pair.split(" ")) for pair in model["merges"]]
    ids = [model["vocab"][token] for token in tokens]
    if ids != sorted(ids):
        raise ValueError("the merges are not numbered in order")
    return tokens


def _kinds() -> np.ndarray:
    """Letter, number, other mark or blank, for every code point.

    Characters that this Python's Unicode tables do not know yet may be letters elsewhere.
    """
    kinds = np.full(sys.maxunicode + 1, _MARK, dtype=np.uint8)
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))
        if category[0] in "LN":
            kinds[code] = _LETTER if category[0] == "L" else _NUMBER
        elif category == "Cn":
            kinds[code] = _UNKNOWN
        elif chr(code).isspace() and not 0x1C <= code <= 0x1F:
            kinds[code] = _BLANK
    return kinds


class WordEncoder:
    """Encodes texts to packed little-endian 32-bit ids.

    The file has to describe a tokenizer that ignores case, splits texts into words,
    single digits and runs of marks, and closes every piece with an end-of-word suffix.
    Its merges then work like those of a rank-based encoder on pieces that end in a blank:
    the ranks of a last byte with its blank come first, so that they always merge first.
    Texts with special tokens or very new characters go through the file's own library,
    which is loaded only then.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken

        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, letters = stored["model"], byte_of_letter()
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        normalizers = [step["type"] for step in (stored["normalizer"] or {}).get("normalizers", [])]
        splitters = (stored["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = splitters[0].get("pattern", {}).get("Regex") if splitters else None
        if not suffix or normalizers != NORMALIZERS or split != SPLIT:
            raise ValueError(f"{path} is not a case-insensitive word tokenizer")
        self._special = re.compile("|".join(re.escape(token["content"]) for token in stored["added_tokens"]) or r"(?!)")
        ranked = [letter + suffix for letter in letters] + list(letters) + merged_tokens(model)
        spelled = [bytes(map(letters.__getitem__, t.removesuffix(suffix))) + b" " * t.endswith(suffix) for t in ranked]
        self._ids = np.array([vocabulary[token] for token in ranked], dtype="<u4")
        self._ranks = tiktoken.Encoding(
            path, pat_str="[^ ]+ ", mergeable_ranks={token: rank for rank, token in enumerate(spelled)}, special_tokens={}
        )
        self._kinds = _kinds()
        self._path, self._whole = path, None

    def _slowly(self, text: str) -> bytes:
        if self._whole is None:
            from tokenizers import Tokenizer

            self._whole = Tokenizer.from_file(self._path)
        return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _pieces(self, text: str) -> str | None:
        """The pieces of a text, each followed by a blank; None if a character is unknown."""
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        kinds = self._kinds[codes]
        if kinds.max() == _UNKNOWN:
            return None
        ends = np.append(kinds[1:] != kinds[:-1], True) | (kinds == _NUMBER)
        # An apostrophe that starts a piece takes its ending along, and whatever follows is a new piece.
        marks = np.flatnonzero(codes == ord("'"))
        marks = marks[(marks == 0) | (kinds[marks - 1] != _MARK)]
        for at in marks.tolist():
            for length, endings in ENDINGS.items():
                if text[at + 1 : at + 1 + length] in endings:
                    ends[at : at + length] = False
                    ends[at + length] = True
        shown = kinds != _BLANK
        ends &= shown
        place = np.cumsum(shown[:-1].astype(np.int64) + ends[:-1]) if len(codes) > 1 else np.zeros(0, dtype=np.int64)
        place = np.append(0, place)[shown]
        spaced = np.full(len(place) + int(ends.sum()), ord(" "), dtype="<u4")
        spaced[place] = codes[shown]
        return spaced.tobytes().decode("utf-32-le")

    def _encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self._special.search(text):
            return self._slowly(text)
        # Letters are lowered one by one: a sigma does not look at its place in the word.
        pieces = self._pieces(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        if pieces is None:
            return self._slowly(text)
        return self._ids[self._ranks.encode_to_numpy(pieces, disallowed_special=())].tobytes()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, closed by ``END_ID``; a null text is an empty one."""
        end = np.array([END_ID], dtype="<u4").tobytes()
        for text in texts:
            yield self._encode(text or "") + end


def shared_encoder(path: str) -> WordEncoder:
    """The worker process's encoder for this file, so that it is loaded once.

    Functions reach the workers by value and lose their own module's state after each
    task; the tokenizer library's module stays.
    """
    import tiktoken

    encoders = vars(tiktoken).setdefault("_shared_word_encoders", {})
    if path not in encoders:
        encoders[path] = WordEncoder(path)
    return encoders[path]
