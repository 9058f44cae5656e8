"""Text quality by weak supervision: rules vote, and their accuracies are estimated from how they agree.

Each rule calls a document good or bad, or abstains. No rule decides alone.
Expectation-maximisation finds the accuracy of every rule under which the votes
of the whole table are likeliest, and with them the probability that a document
is good; without any vote it is one half. Everything runs as DataFrame expressions; the estimation needs only
how often each combination of votes occurs, at most three to the power of the
number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import run_dir

WINDOW = 5
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_plain"]

# A word as prose has it: a letter of either case, then no capitals, and little punctuation.
PLAIN_WORD = r"""^["'(]?[\p{L}\p{N}]?[\p{Ll}\p{Lo}\p{M}\p{N}'-]*[,.;:!?)"']{0,2}$"""

# For each rule a measure, from which value it votes bad, and up to which value it votes good.
# A rule that looks for one fault says nothing of texts without it, so it has no vote for good.
RULES: dict[str, tuple[str, float, float | None]] = {
    "plain_words": ("1 - n_plain / n_words", 0.5, 0.2),
    "symbols": ("n_symbols / n_words", 0.2, None),
    "capitals": ("n_upper / word_chars", 0.3, None),
    "repeated_lines": ("n_dup_lines / n_lines", 0.5, None),
    "repeated_words": ("n_repeat_words / n_words", 0.2, None),
    "word_length": ("abs(word_chars / n_words - 6)", 8, None),
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def text_counts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, COUNTS as long) of every whole text; a null text counts as empty.

    n_repeat_words counts the words inside 5-word windows that occur at least
    twice in the text. The hashes of all windows are compared first; only texts
    with a repeat sort theirs to find the places.
    """
    body = F.coalesce(df[text], F.lit(""))
    split = df.select(
        df[key].alias("key"), body.alias("body"),
        F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0).alias("lines"),
    )
    word = [lambda i, k=k: F.col("words")[i + k] for k in range(WINDOW)]
    hashed = split.select(
        "key", F.size("words").alias("n_words"), F.length(_without(F.col("body"), SPACES)).alias("word_chars"),
        (F.length("body") - F.length(_without(F.col("body"), SYMBOLS))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"), F.size("lines").alias("n_lines"),
        F.length(F.regexp_replace("body", r"[^\p{Lu}]+", "")).alias("n_upper"),
        F.size(F.filter("words", lambda w: w.rlike(PLAIN_WORD))).alias("n_plain"),
        F.when(F.size("words") >= WINDOW, F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*(w(i) for w in word))
        )).otherwise(F.array().cast("array<bigint>")).alias("windows"),
    )
    placed = hashed.withColumn("windows", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    hash_at = lambda i: F.get("windows", i)["hash"]
    repeated = placed.withColumn("starts", F.sort_array(F.transform(
        F.filter("windows", lambda w, i: F.coalesce(hash_at(i - 1) == w["hash"], F.lit(False))
                 | F.coalesce(hash_at(i + 1) == w["hash"], F.lit(False))),
        lambda w: w["at"])))
    # A window covers the words up to the next repeated one, its own length at most.
    covered = F.aggregate(
        F.transform("starts", lambda at, i: F.least(F.get("starts", i + 1) - at, F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n)
    return repeated.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).select(
        F.col("key").alias(key), *[F.col(c).cast("long").alias(c) for c in COUNTS])


def _votes(counts: DataFrame) -> DataFrame:
    """Add a column for each rule: -1 bad, 1 good, 0 none. A text without words gets no vote."""
    def vote(measure: str, bad: float, good: float | None) -> Column:
        value = F.when(F.col("n_words") > 0, F.expr(measure))
        found = F.when(value >= bad, -1)
        return (found if good is None else found.when(value <= good, 1)).otherwise(0)

    return counts.withColumns({f"vote_{name}": vote(*rule) for name, rule in RULES.items()})


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> list[float]:
    """How often each rule's votes are right, by expectation-maximisation.

    patterns: combinations of votes and how often they occur. Votes are taken
    as independent given the truth, and no rule as worse than chance.
    """
    accuracy = [0.8] * (len(patterns[0][0]) if patterns else 0)
    for _ in range(rounds):
        right, cast = [8.0] * len(accuracy), [10.0] * len(accuracy)  # the first guess weighs as ten votes
        for votes, n in patterns:
            good = 1 / (1 + math.exp(-sum(v * _log_odds(a) for v, a in zip(votes, accuracy))))
            for j, v in enumerate(votes):
                if v:
                    right[j] += n * (good if v > 0 else 1 - good)
                    cast[j] += n
        new = [min(max(r / c, 0.5), 0.999) for r, c in zip(right, cast)]
        moved, accuracy = max((abs(a - b) for a, b in zip(new, accuracy)), default=0), new
        if moved < 1e-9:
            break
    return accuracy


def judge_quality(df: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Every document with its counts, the probability p_good that it is good, and `good` (p_good >= least).

    A null or empty text has counts of 0. Repeated rows and null keys are kept
    as they are; an empty table gives an empty result.
    """
    path = f"{run_dir(df.sparkSession, 'quality')}/counts"
    text_counts(df, key, text).write.parquet(path)
    voted = _votes(df.sparkSession.read.parquet(path))
    names = [f"vote_{name}" for name in RULES]
    patterns = [(tuple(r[:-1]), r[-1]) for r in voted.groupBy(*names).count().collect()]
    accuracy = estimate_accuracies(patterns) or [0.5] * len(names)
    chance = 1 / (1 + F.exp(-sum((F.col(n) * _log_odds(a) for n, a in zip(names, accuracy)), F.lit(0.0))))
    return voted.withColumn("p_good", chance).withColumn("good", F.col("p_good") >= least).drop(*names)
