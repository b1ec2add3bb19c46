"""Document quality from rules that vote, weighed by how reliable each proves to be.

Each rule calls a document good or bad, or abstains where its measure says little. No rule
is trusted in itself: expectation-maximisation estimates, without any label, how often each
calls good documents and the several kinds of bad ones bad. A document's probability of
being good follows from its votes and those rates.

Only the counts of vote patterns enter the estimation, at most 4 ** rules of them, so it
costs the same for any number of documents. Documents are measured and judged by column
functions alone.
"""

from __future__ import annotations

import functools
import math
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.columns import let
from sluice.llm.tables import Workspace

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

#: (measure, good up to, bad from, clearly bad from): between the first two, a rule abstains.
RULES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", 0.03, 0.10, 0.30),
    "repeated words": ("n_repeat_words / greatest(n_words, 1)", 0.15, 0.50, 0.90),
    "repeated lines": ("n_dup_lines / greatest(n_lines, 1)", 0.10, 0.50, 0.90),
    "capitals": ("n_capitals / greatest(word_chars, 1)", 0.20, 0.40, 0.60),
    "exclamations": ("n_exclamations / greatest(n_words, 1)", 0.20, 0.60, 2.00),
    "digits": ("n_digits / greatest(word_chars, 1)", 0.15, 0.40, 0.80),
    "long words": ("word_chars / greatest(n_words, 1)", 12.0, 25.0, 500.0),
}
ROUNDS = 50
#: Smallest and largest share of good documents that a rule may call bad.
MISTAKEN = (0.002, 0.01)
#: Share of those mistakes that are votes for clearly bad.
CLEAR = 1e-6


def _of(text: Column, signs: str) -> Column:
    """How many characters of ``text`` are one of ``signs``."""
    return (F.length(text) - F.length(F.translate(text, signs, ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that occurs at least twice among ``words``.

    Runs are sorted by their hash, so that equal ones are neighbours.
    """
    def runs(words: Column) -> Column:
        return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def repeats(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        same = let(placed, lambda p: F.filter(p, lambda x, i: (x["run"] == F.get(p, i - 1)["run"]) | (x["run"] == F.get(p, i + 1)["run"])))
        return let(F.array_sort(F.transform(same, lambda x: x["at"])), covered)

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(runs(words), lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), repeats(r)).otherwise(F.lit(0).cast("long")))


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and what the rules look at, counted over the whole text of each document."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def measures(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).alias("n_repeat_words"))

    def lines(found: Column) -> Column:
        return F.struct(F.size(found).cast("long").alias("n_lines"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"))

    worded = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), let(F.array_remove(F.split(text, SPACES), ""), measures).alias("of_words"),
        let(worded, lines).alias("of_lines"), _of(text, SYMBOLS).alias("n_symbols"), _of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"),
        _of(text, "!").alias("n_exclamations"), _of(text, "0123456789").alias("n_digits"),
    ).select("doc_id", "of_words.*", "of_lines.*", "n_symbols", "n_capitals", "n_exclamations", "n_digits")


def votes(rules: dict = RULES) -> Column:
    """One vote for each rule: 2 for clearly bad, 1 for bad, 0 for good, null where it abstains."""
    return F.array(*(F.when(F.expr(value) <= good, 0).when(F.expr(value) >= clear, 2).when(F.expr(value) >= bad, 1) for value, good, bad, clear in rules.values()))


@dataclass
class Reliability:
    """How documents of each kind are voted on; kind 0 is good, kind i is bad in the way that rule i - 1 looks for."""

    shares: list[float]
    #: For each kind, how often each rule calls such a document bad.
    rates: list[list[float]]

    def good(self) -> Column:
        """Probability that a document with ``votes`` is good."""
        def weight(share: float, rates: list[float], clear: float) -> Column:
            factors = (F.when(F.col("votes")[i] == 2, F.lit(rate * clear)).when(F.col("votes")[i] == 1, F.lit(rate)).when(F.col("votes")[i] == 0, F.lit(1 - rate)).otherwise(F.lit(1.0))
                       for i, rate in enumerate(rates))
            return functools.reduce(operator.mul, factors, F.lit(share))

        weights = [weight(*kind) for kind in zip(self.shares, self.rates, [CLEAR] + [1.0] * len(self.shares))]
        return weights[0] / functools.reduce(operator.add, weights)


def estimate(patterns: list[tuple[list, int]], rules: int, rounds: int = ROUNDS) -> Reliability:
    """Reliability of the rules from each distinct list of votes and how many documents cast it.

    Documents are taken to be good, or bad in one of as many ways as there are rules.
    Three things are given: at least half of the documents are good; a rule calls a share
    of the good ones bad that lies within ``MISTAKEN``; and it finds at least half of the
    bad ones that it looks for. So a document without a bad vote is always held to be
    good, and a single bad vote of a rule that rarely casts one is held to be a mistake. A
    vote for clearly bad is next to never one, so junk of a rare kind is found by it.

    The rates come out right when several rules find each kind. With a few rules, or with
    kinds that only one rule finds, documents that it misses look like good ones and its rate comes out too high.
    """
    shares = [0.85] + [0.15 / rules] * rules
    rates = [[MISTAKEN[1]] * rules] + [[0.9 if i == kind else 0.1 for i in range(rules)] for kind in range(rules)]
    for _ in range(rounds):
        # A document's worth of the starting values keeps kinds that nothing supports defined.
        size = list(shares)
        bad = [[rate * share for rate in own] for share, own in zip(shares, rates)]
        cast = [[share] * rules for share in shares]
        for votes, n in patterns:
            weights = [share * math.prod(rate if vote else 1 - rate for vote, rate in zip(votes, own) if vote is not None) for share, own in zip(shares, rates)]
            weights[0] *= CLEAR ** votes.count(2)
            for kind, weight in enumerate(weights):
                part = n * weight / sum(weights)
                size[kind] += part
                for i, vote in enumerate(votes):
                    if vote is not None:
                        bad[kind][i] += min(vote, 1) * part
                        cast[kind][i] += part
        good = max(0.5, size[0] / sum(size))
        shares = [good] + [(1 - good) * s / sum(size[1:]) for s in size[1:]]
        rates = [[b / c for b, c in zip(*own)] for own in zip(bad, cast)]
        rates[0] = [min(MISTAKEN[1], max(MISTAKEN[0], rate)) for rate in rates[0]]
        rates[1:] = [[min(0.99, max(0.5 if i == kind else 0.001, rate)) for i, rate in enumerate(own)] for kind, own in enumerate(rates[1:])]
    return Reliability(shares, rates)


def judge_quality(documents: DataFrame, rules: dict = RULES, least_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks documents with fewer than ``least_words`` words, or with more
    than the share ``most_repeated`` of their words in runs of three that occur twice.
    ``score`` is the probability of being good by the rules' votes. A document is kept if
    it has not failed and its score is one half or more.

    A null or empty text has no words, so it fails. Repeated rows are each judged, and
    other columns are ignored.
    """
    work = Workspace(documents.sparkSession, "rules")
    found = work.store(measured(documents).withColumn("votes", votes(rules)), "measures")
    judged = found.where(F.col("n_words") >= least_words)
    patterns = judged.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()
    reliability = estimate([(r["votes"], r["n"]) for r in patterns], len(rules))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (found.withColumn("base_failed", failed).withColumn("score", reliability.good())
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= 0.5)).drop("votes"))
