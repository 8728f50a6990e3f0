"""Quality rules over documents, kept as a ledger of failure bits.

Every rule is evaluated once for every document.  The ledger stores what was
measured and one bit for each rule that fails.  Which rules count is a later
question: a policy is a set of rules, and applying another one, or asking what
a rule costs, reads the ledger and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefit.llm.common import WORD

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Each rule's failure, as a condition on the measurements.  A rule's place is
#: its bit in stored ledgers: add rules at the end, and never move or reuse one.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines AND n_dup_lines > 2",  # one refrain in a short text is fine
    "few_letters": "10 * n_letters < 6 * word_chars",
    "mostly_capitals": "2 * n_capitals > n_letters",
}

#: Published policies.  A version never changes; a new set of rules is a new version.
POLICIES = {
    1: ("too_few_words", "repeated_windows"),
    2: tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a window of three words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted.
        def repeated(window: Column, i: Column) -> Column:
            same = [F.coalesce(F.get(windows, i + step)["words"] == window["words"], F.lit(False)) for step in (-1, 1)]
            return same[0] | same[1]

        places = F.transform(F.filter(windows, repeated), lambda w: F.sequence(w["at"], w["at"] + 2))
        return F.size(F.array_distinct(F.flatten(places)))

    def windows(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        three = lambda first, i: F.struct(F.concat_ws(" ", first, F.get(w, i + 1), F.get(w, i + 2)).alias("words"), i.alias("at"))
        return F.sort_array(F.transform(starts, three))

    return _with(words, lambda w: _with(windows(w), covered))


def measure(text: Column) -> dict[str, Column]:
    """What the rules look at, counted over the whole text; all 0 for a null text."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    found = {
        "n_words": F.regexp_count(text, F.lit(WORD)),
        "word_chars": F.length(_without(text, SPACES)),
        "n_symbols": F.length(text) - F.length(_without(text, SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": _words_in_repeated_windows(words),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
    }
    return {name: c.cast("long") for name, c in found.items()}


def rule_ledger(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, the measurements and ``failed``, the bits of the failed rules.

    A null text counts as an empty one, which fails ``too_few_words``.  Repeated
    rows stay as they are, other columns are ignored, and an empty table
    gives an empty ledger.
    """
    measured = docs.select(F.col("doc_id").alias("doc_id"), *[c.alias(name) for name, c in measure(F.col("text")).items()])
    bits = " + ".join(f"IF({fails}, {1 << bit}L, 0L)" for bit, fails in enumerate(RULES.values()))
    return measured.withColumn("failed", F.expr(bits))


def keeps(policy: int) -> Column:
    """Whether a document in a ledger passes all rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policy: int) -> DataFrame:
    """What each rule of a policy costs: rule, failed (documents that fail it),
    failed_alone (that fail no other rule of the policy, so would be kept without it).

    Documents are first counted by their bits, of which there are few kinds.
    """
    bits = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    kinds = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    alone = F.col("bits") == F.col("bit")
    counted = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    return kinds.select("bits", "n", F.inline(rules)).groupBy("rule").agg(counted(hit).alias("failed"), counted(alone).alias("failed_alone"))
