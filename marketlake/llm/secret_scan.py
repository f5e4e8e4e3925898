"""Find credentials in text: known shapes, and strings too random to be words.

Known shapes are assignments such as ``token = ...``, cloud access keys and long
lower-case hexadecimal runs. Everything else is found by Shannon entropy: a window
slides over each long unbroken string, the count of every character in the window is
kept up to date as one character enters and one leaves, and a window more varied than
its character class allows marks a secret. Each window has its own class, so that a
hexadecimal key is found behind a label too. An allow-list suppresses strings that only
look random. Identifiers in the standard UUID form, ordinary words and placeholders such
as ``example`` hide their own piece of a path or assignment, not the keys beside them.

All of it is built-in Spark expressions inside one projection: nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: A placeholder word with few characters around it, or any piece with an alphabet, between separators.
PLACEHOLDER = (
    r"(?:[A-Za-z0-9]{0,7}(?i:example|placeholder|changeme|dummy)[A-Za-z0-9]{0,7}(?![A-Za-z0-9])"
    r"|[A-Za-z0-9]*(?i:0123456789|abcdefghij))"
)
#: A piece that reads as a name: words in one case or in camel case, perhaps with a short number.
WORD = r"(?:(?=[A-Za-z]{3})(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++)[0-9]{0,4}+(?![A-Za-z0-9]))"
#: Unbroken strings, which words and placeholders end; those that turn out shorter than a window hold nothing.
CANDIDATE = rf"(?=[A-Za-z0-9+/_=-]{{20}})(?:[+/_=-]|(?<![A-Za-z0-9])(?!{PLACEHOLDER}|{WORD})[A-Za-z0-9]++)++"
#: Identifiers that are random but no secret, wherever they stand.
UUID = r"(?<![A-Za-z0-9])[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![A-Za-z0-9])"
UUID_LENGTH = 36
KINDS = ["assign", "access", "hex", "entropy"]
MIN_ASSIGNED = 6

WINDOW = 20
HEX_DIGITS = "0123456789abcdefABCDEF"
ALPHABET = HEX_DIGITS + "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"
#: The least entropy in bits that marks a secret, in windows of hexadecimal digits only and in others.
HEX_BITS, MIXED_BITS = 3.0, 3.8

#: Strings that are left alone: words in one case.
ALLOWED = (r"^(?!.*(?:[0-9]|[A-Za-z][A-Z]))", r"^[^a-z0-9]*$")
#: Inside a random part, these mark a specimen key, as manuals print them.
SPECIMEN = r"(?i)example|placeholder|changeme|dummy"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def _totals_before(numbers: Column, block: int = 64) -> Column:
    """For each number, the sum of those before it; sums of whole blocks keep long arrays cheap."""

    def with_blocks(blocks: Column) -> Column:
        return F.transform(
            numbers,
            lambda _, i: _total(F.slice(blocks, F.lit(1), F.floor(i / block).cast("int")))
            + _total(F.slice(numbers, (F.floor(i / block) * block + 1).cast("int"), i % block)),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / block).cast("int")),
        lambda b: _total(F.slice(numbers, b * block + 1, F.lit(block))),
    )
    return _let(blocks, with_blocks)


def _located(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` as (text, start, end), counted in characters.

    The text between matches gives their places, since Spark returns only what matched.
    """

    def place(found: Column) -> Column:
        def with_gaps(gaps: Column) -> Column:
            steps = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
            return _let(
                steps,
                lambda steps: _let(
                    _totals_before(steps),
                    lambda before: F.transform(
                        found,
                        lambda m, i: F.struct(
                            m.alias("text"),
                            (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
                            (F.get(before, i) + F.get(steps, i)).alias("end"),
                        ),
                    ),
                ),
            )

        return F.when(F.size(found) > 0, _let(F.split(text, pattern, -1), with_gaps))

    places = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
    return F.coalesce(places, F.array().cast("array<struct<text:string,start:int,end:int>>"))


def _spans(kind: str, matches: Column) -> Column:
    """Spans that sort by start, then by kind in the order of ``KINDS``."""
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            m["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _random_part(candidate: Column) -> Column:
    """From the first to the last window with enough entropy for its characters, or null.

    ``weight`` is the sum of n * log2(n) over the counts n of the window's characters,
    so the entropy is log2(WINDOW) - weight / WINDOW. Only the counts of the entering
    and the leaving character change from one window to the next. ``digits`` counts the
    hexadecimal digits since the last other character.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    most_hex, most_mixed = (F.lit((math.log2(WINDOW) - least) * WINDOW + 1e-9) for least in (HEX_BITS, MIXED_BITS))

    def slide(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
            F.lit(0.0).alias("weight"),
            F.lit(0).alias("digits"),
            F.lit(-1).alias("first"),
            F.lit(-1).alias("last"),
        )

        def step(state: Column, i: Column) -> Column:
            entering, leaving = F.get(codes, i), F.coalesce(F.get(codes, i - WINDOW), F.lit(-1))
            n_in, n_out = F.get(state["counts"], entering), F.coalesce(F.get(state["counts"], leaving), F.lit(0))
            moved = (
                F.when(entering == leaving, state["weight"])
                .when(
                    leaving < 0,
                    state["weight"] + F.get(weights, n_in + 1) - F.get(weights, n_in),
                )
                .otherwise(
                    state["weight"]
                    + F.get(weights, n_in + 1)
                    - F.get(weights, n_in)
                    + F.get(weights, n_out - 1)
                    - F.get(weights, n_out)
                )
            )
            counts = F.transform(
                state["counts"],
                lambda n, c: n + F.when(c == entering, 1).otherwise(0) - F.when(c == leaving, 1).otherwise(0),
            )
            digits = F.when(entering < len(HEX_DIGITS), state["digits"] + 1).otherwise(0)
            return _let(
                moved,
                lambda weight: _let(
                    (i >= WINDOW - 1) & (weight <= F.when(digits >= WINDOW, most_hex).otherwise(most_mixed)),
                    lambda random: F.struct(
                        counts.alias("counts"),
                        weight.alias("weight"),
                        digits.alias("digits"),
                        F.when(random & (state["first"] < 0), i - (WINDOW - 1)).otherwise(state["first"]).alias("first"),
                        F.when(random, i + 1).otherwise(state["last"]).alias("last"),
                    ),
                ),
            )

        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step)

    letters = F.filter(F.split(candidate["text"], ""), lambda c: c != "")
    codes = F.transform(letters, lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return _let(
        _let(codes, slide),
        lambda found: F.when(
            found["first"] >= 0,
            F.struct(
                F.substring(candidate["text"], found["first"] + 1, found["last"] - found["first"]).alias("text"),
                (candidate["start"] + found["first"]).alias("start"),
                (candidate["start"] + found["last"]).alias("end"),
            ),
        ),
    )


def _random_strings(text: Column, allowed: Sequence[str]) -> Column:
    without_ids = F.regexp_replace(text, UUID, " " * UUID_LENGTH)
    suspects = F.filter(
        _let(without_ids, lambda rest: _located(rest, CANDIDATE)),
        lambda m: (F.length(m["text"]) >= WINDOW)
        & ~F.greatest(F.lit(False), F.lit(False), *[m["text"].rlike(pattern) for pattern in allowed]),
    )
    return F.filter(F.transform(suspects, _random_part), lambda m: m.isNotNull() & ~m["text"].rlike(SPECIMEN))


def find_secrets(docs: DataFrame, text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """Add ``known_secrets`` and ``secrets``: arrays of (start, rank, end, kind), in order.

    ``known_secrets`` holds assignments, access keys and hexadecimal runs; ``secrets``
    adds the ``entropy`` spans. Starts and ends count characters, ends exclusive. A null
    or empty text has none. The allow-list and placeholders apply to entropy spans only; the
    same place may be reported under two kinds. Rows are judged one by one, so repeated rows and
    ties change nothing, and other columns pass through.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    values = F.regexp_extract_all(whole, F.lit(ASSIGN), F.lit(2))
    assigned = _let(
        _located(whole, ASSIGN),
        lambda found: F.when(
            F.size(found) > 0,
            _let(values, lambda values: F.filter(found, lambda m, i: F.length(F.get(values, i)) >= MIN_ASSIGNED)),
        ).otherwise(found),
    )
    known = F.concat(
        _spans("assign", assigned), _spans("access", _located(whole, ACCESS)), _spans("hex", _located(whole, HEX))
    )
    return docs.withColumn("known_secrets", F.sort_array(known)).withColumn(
        "secrets", F.sort_array(F.concat("known_secrets", _spans("entropy", _random_strings(whole, allowed))))
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
