"""Toxicity by multiple-instance learning: labels mark documents, scores find sentences.

Nobody labels sentences. A document is toxic when at least one of its sentences is, so
its score is the noisy-or of its sentence scores: one minus the chance that every one is
clean. Fitting that product to document labels teaches the sentence scorer which words
are to blame, and the same scorer then points at the offending sentences.

A sentence's log odds are a bias plus the weights of its words, and a word's weight is
the sum over the word itself and its beginnings, so that inflected forms of one stem are
recognised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n+")
WORDS = re.compile(r"\w+")
STEMS = (3, 4, 5, 6)
MIN_DOCUMENTS = 4  # a stem has to occur in so many training documents
_MOST_CACHED = 500_000


def _forms(word: str) -> list[str]:
    """The word, marked as complete, and its beginnings."""
    return [word[:128] + "<", *[word[:n] for n in STEMS if n <= len(word)]]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel(dict):
    """Weight of a word, summed from the weights of its forms when first seen."""

    def __init__(self, weights: dict[str, float], bias: float) -> None:
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) > _MOST_CACHED:
            self.clear()
        known = self.weights
        weight = self[word] = sum([known[form] for form in _forms(word) if form in known])
        return weight

    def sentences(self, text: str | None) -> tuple[list[str], np.ndarray]:
        """The sentences of a text and the probability that each is toxic."""
        sentences = [s for s in SENTENCE_END.split(text or "") if s and not s.isspace()]
        odds = [self.bias + sum(map(self.__getitem__, set(WORDS.findall(s.lower())))) for s in sentences]
        return sentences, _sigmoid(np.array(odds, dtype=np.float64))


def noisy_or(scores: np.ndarray) -> float:
    """The chance that at least one of independent events happens; 0 for none."""
    return float(-np.expm1(np.log1p(-np.minimum(scores, 1 - 1e-12)).sum()))


def fit_toxicity(texts: list[str | None], labels: np.ndarray, rounds: int = 150, decay: float = 1e-4) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient steps on the noisy-or likelihood."""
    vocabulary: dict[str, int] = {}
    words, sentence_of, document_of = [], [], []
    for number, text in enumerate(texts):
        for sentence in SENTENCE_END.split((text or "").lower()):
            found = {vocabulary.setdefault(word, len(vocabulary)) for word in WORDS.findall(sentence)}
            if found:
                words.extend(found)
                sentence_of.extend([len(document_of)] * len(found))
                document_of.append(number)
    if not document_of:
        return ToxicityModel({}, -6.0)
    word, sentence, document = (np.array(x, dtype=np.int64) for x in (words, sentence_of, document_of))
    # Forms of every word, without those that few documents have.
    forms: dict[str, int] = {}
    form = np.fromiter((forms.setdefault(f, len(forms)) for text in vocabulary for f in _forms(text)), dtype=np.int64)
    form_word = np.repeat(np.arange(len(vocabulary)), [len(_forms(text)) for text in vocabulary])
    in_document = np.unique(document[sentence] * len(vocabulary) + word)
    seen_in = np.bincount(in_document % len(vocabulary), minlength=len(vocabulary))
    common = np.bincount(form, seen_in[form_word], len(forms)) >= MIN_DOCUMENTS
    form_word, form = form_word[common[form]], form[common[form]]
    weights, bias = np.zeros(len(forms)), -6.0
    toxic = np.asarray(labels, dtype=np.float64)
    momentum, scale, bias_momentum, bias_scale = np.zeros(len(forms)), np.zeros(len(forms)), 0.0, 0.0
    for step in range(1, rounds + 1):
        word_weight = np.bincount(form_word, weights[form], len(vocabulary))
        odds = bias + np.bincount(sentence, word_weight[word], len(document))
        p = _sigmoid(odds)
        clean = np.exp(np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(toxic)))
        # d(log likelihood)/d(odds): a clean document blames every sentence, a toxic one its likeliest.
        pull = np.where(toxic > 0, clean / np.maximum(1 - clean, 1e-9), -1.0)[document] * p
        per_word = np.bincount(word, pull[sentence], len(vocabulary))
        slope = np.bincount(form, per_word[form_word], len(forms)) - decay * len(toxic) * weights
        # Adam steps.
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        bias_momentum = 0.9 * bias_momentum + 0.1 * pull.sum()
        bias_scale = 0.99 * bias_scale + 0.01 * pull.sum() ** 2
        fade, spread = 1 - 0.9**step, 1 - 0.99**step
        weights += 0.05 * (momentum / fade) / (np.sqrt(scale / spread) + 1e-6)
        bias += 0.05 * (bias_momentum / fade) / (np.sqrt(bias_scale / spread) + 1e-6)
    return ToxicityModel({text: float(weights[k]) for text, k in forms.items() if abs(weights[k]) > 1e-3}, float(bias))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_characters: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a bounded sample of labelled documents.

    ``labels`` has one row per document id. At most ``max_documents`` of them are drawn, by
    a hash of the id, and texts over ``max_characters`` are not trained on: together these
    bound what the driver receives. Labels that are null or without a document are ignored.
    """
    drawn = (
        labels.where(F.col(doc_id).isNotNull() & F.col(toxic).isNotNull())
        .select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("_toxic"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_documents)
    )
    sample = (
        docs.where(F.length(text) <= max_characters)
        .join(F.broadcast(drawn), F.col(doc_id) == F.col("_id"))
        .select(F.col("_id"), F.col(text).alias("_text"), "_toxic")
        .limit(2 * max_documents)
        .toPandas()
        .sort_values(["_id", "_text"])
    )
    return fit_toxicity(sample["_text"].tolist(), sample["_toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", offending_from: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``offending``, the sentences that score ``offending_from`` or more.

    Whole texts are scored, sentence by sentence. A null text, or one without a sentence,
    scores 0 and has none. Rows are scored one by one; all of them and all columns are kept,
    except that older columns with the new names are replaced.
    """
    docs = docs.drop("toxicity", "offending", "_scored")
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("toxicity double, offending array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityModel(*shared.value)
        for batch in batches:
            rows = []
            for value in batch:
                sentences, scores = scorer.sentences(value)
                rows.append((noisy_or(scores), [s for s, p in zip(sentences, scores) if p >= offending_from]))
            yield pd.DataFrame(rows, columns=["toxicity", "offending"])

    return docs.withColumn("_scored", score(F.col(text))).select(*docs.columns, "_scored.toxicity", "_scored.offending")
