"""Text quality by weak supervision: rules vote, and their reliability is estimated.

Simple rules look at symbols, repetition, case, word lengths and punctuation. Each
one votes for good text, votes against it, or abstains. How far a vote can be
trusted is not set by hand: expectation-maximisation estimates it from how the
rules agree over the whole corpus. A document is kept when its posterior
probability of being good text is high enough.

The estimation only needs to know how often each combination of votes occurs, at
most ``3 ** len(RULES)`` counts whatever the size of the corpus. Everything that
touches documents is built-in Spark expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8  # words in a repeated passage

#: What the rules look at: name, measured value, good up to, bad from.
RULES = [
    ("symbols", lambda: F.col("n_symbols") / F.col("n_words"), 0.05, 0.25),
    ("repetition", lambda: F.col("n_repeat_words") / F.col("n_words"), 0.02, 0.15),
    ("repeated_lines", lambda: F.col("n_dup_lines") / F.col("n_words"), 0.001, 0.02),
    ("capitals", lambda: F.col("n_capitals") / F.col("word_chars"), 0.15, 0.4),
    ("mark_runs", lambda: F.col("n_mark_runs") / F.col("n_words"), 0.05, 0.3),
    ("word_length", lambda: F.abs(F.col("word_chars") / F.col("n_words") - F.lit(6.0)), 3.0, 7.0),
    ("wordless", lambda: F.col("n_wordless") / F.col("n_words"), 0.05, 0.25),
]


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules read, over the whole of each text.

    ``n_words`` words (runs without white space), ``word_chars`` characters in them,
    ``n_symbols``, ``n_dup_lines`` lines with a word that equal an earlier line,
    ``n_repeat_words`` words inside eight-word passages that the text has twice or
    more, ``n_capitals``, ``n_mark_runs`` runs of two or more punctuation marks, and
    ``n_wordless`` words without a letter or digit. A null or blank text has no words and zero everywhere.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = docs.withColumn(
        "_words", F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK + "+", -1))
    ).withColumn("_lines", lines)
    counted = words.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.translate(whole, BLANKS, "")).cast("long"),
            "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
            "n_mark_runs": F.regexp_count(whole, F.lit(r"[^\p{L}\p{N}\x20\x09-\x0D]{2,}")).cast("long"),
            "n_wordless": F.regexp_count(
                whole, F.lit(rf"(?<![^\x20\x09-\x0D])[^\p{{L}}\p{{N}}\x20\x09-\x0D]+(?![^\x20\x09-\x0D])")
            ).cast("long"),
            "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
        }
    ).drop("_words", "_lines")
    return _repeated_words(counted).drop("_hashes", "_passages", "_repeats")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from the word hashes in ``_hashes``.

    Sorting the passages of a text puts equal ones side by side, so their start
    positions come out without comparing every pair.
    """
    passages = df.withColumn(
        "_passages",
        F.when(
            F.size("_hashes") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("_hashes") - F.lit(WINDOW)),
                lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + F.lit(k)) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    ordered = passages.withColumn(
        "_repeats",
        F.when(
            F.size(F.array_distinct("_passages")) < F.size("_passages"),
            F.sort_array(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    starts = ordered.withColumn(
        "_repeats",
        F.when(
            F.col("_repeats").isNotNull(),
            F.sort_array(
                F.transform(
                    F.filter(
                        "_repeats",
                        lambda x, k: x["h"].eqNullSafe(F.get(F.col("_repeats"), k - 1)["h"])
                        | x["h"].eqNullSafe(F.get(F.col("_repeats"), k + 1)["h"]),
                    ),
                    lambda x: x["i"],
                )
            ),
        ),
    )
    covered = F.aggregate(
        F.transform(
            "_repeats",
            lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_repeats"), k + 1) - i, F.lit(WINDOW))),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def base_failed() -> Column:
    """Too short to judge, or mostly repeating itself."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass
class Reliability:
    """Share of good text, and per rule how often good and bad text get a good vote."""

    good: float
    votes_good: list[float]
    votes_bad: list[float]

    def log_odds(self, votes: str) -> float:
        """Log odds that text with these votes is good (``+``, ``-`` or ``.`` per rule)."""
        total = math.log(self.good / (1 - self.good))
        for vote, when_good, when_bad in zip(votes, self.votes_good, self.votes_bad):
            if vote == "+":
                total += math.log(when_good / when_bad)
            elif vote == "-":
                total += math.log((1 - when_good) / (1 - when_bad))
        return total


def estimate_reliability(combinations: dict[str, int], rounds: int = 50) -> Reliability:
    """Expectation-maximisation over how often each combination of votes occurs.

    Starts from the belief that most text is good and that each rule is right more
    often than not, which also decides which of the two classes is the good one. A
    rule whose good votes turned out commoner on bad text is treated as uninformative.
    """
    n_rules = len(next(iter(combinations), "")) or len(RULES)
    state = Reliability(0.85, [0.95] * n_rules, [0.5] * n_rules)
    total = sum(combinations.values())
    if not total:
        return state
    for _ in range(rounds):
        good = 0.0
        # Two imagined documents of each kind per rule keep every estimate inside (0, 1).
        agree = [[1.9, 2.0, 1.0, 2.0] for _ in range(n_rules)]
        for votes, count in combinations.items():
            p = 1 / (1 + math.exp(-max(-50.0, min(50.0, state.log_odds(votes)))))
            good += p * count
            for rule, vote in zip(agree, votes):
                if vote != ".":
                    rule[1] += p * count
                    rule[3] += (1 - p) * count
                    if vote == "+":
                        rule[0] += p * count
                        rule[2] += (1 - p) * count
        share = min(0.98, max(0.5, (good + 1.7) / (total + 2)))
        when_good = [a / b for a, b, _, _ in agree]
        when_bad = [min(c / d, a / b) for a, b, c, d in agree]
        state = Reliability(share, when_good, when_bad)
    return state


def judge_quality(measured: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (posterior probability) and ``kept`` to measured texts.

    Takes the result of ``measure_text``, with or without the text itself, and writes
    it to the shared folder once, so that the texts are not measured again for the
    final verdict. Texts that fail the base rules are rejected and do not take part in
    the estimation. Ties at ``keep_from`` are kept; repeated rows each get the same
    verdict; an empty table gives an empty result.
    """
    ballot = []
    for _, value, good_to, bad_from in RULES:
        ballot.append(
            F.when(F.col("n_words") == 0, ".").when(value() <= good_to, "+").when(value() >= bad_from, "-").otherwise(".")
        )
    voted = saved(measured.withColumn("base_failed", base_failed()).withColumn("_votes", F.concat(*ballot)), "quality")
    combinations = {
        row["_votes"]: row["count"] for row in voted.where(~F.col("base_failed")).groupBy("_votes").count().collect()
    }
    state = estimate_reliability(combinations)
    log_odds = F.lit(math.log(state.good / (1 - state.good)))
    for k, (when_good, when_bad) in enumerate(zip(state.votes_good, state.votes_bad)):
        vote = F.substring("_votes", k + 1, 1)
        log_odds = log_odds + F.when(vote == "+", math.log(when_good / when_bad)).when(
            vote == "-", math.log((1 - when_good) / (1 - when_bad))
        ).otherwise(0.0)
    return (
        voted.withColumn("quality", 1 / (1 + F.exp(-log_odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
        .drop("_votes")
    )


def drop_poor_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the rows of ``docs`` whose text is judged good, with their columns unchanged."""
    whole = docs.select(F.struct("*").alias("_document"), F.col(text).alias("_text"))
    return judge_quality(measure_text(whole, "_text").drop("_text")).where("kept").select("_document.*")
