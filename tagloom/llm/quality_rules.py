"""Quality filtering by weak supervision.

Several simple rules look at each document and vote for it, against it, or abstain.  No rule
decides alone: expectation-maximisation estimates how often each rule votes either way on good
and on bad documents, from the agreement of the rules over the whole collection, and every
document gets the posterior probability of being good.

Votes are counted per pattern before the estimation (three values per rule, so at most
``3 ** rules`` patterns whatever the number of documents), and each round of the estimation is
one aggregate over those patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.text import SPACES, count_of, saved, words

SYMBOLS = "#*$%&|<>"


def _window_keys(tokens: Column, window: int) -> Column:
    """Hash and place of every window of words; sorting makes equal windows neighbours."""
    last = F.size(tokens) - window
    key = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
        F.xxhash64(*[F.get(tokens, i + k) for k in range(window)]).alias("hash"), i.alias("place")))
    return F.when(last >= 1, F.sort_array(key)).otherwise(F.array().cast("array<struct<hash: bigint, place: int>>"))


def _repeated_words(keys: Column, window: int) -> Column:
    """Words inside windows that occur at least twice, from the sorted window keys."""
    neighbours = F.zip_with(keys, F.slice(keys, F.lit(2), F.greatest(F.size(keys), F.lit(1))), lambda a, b: F.when(
        a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    repeated = F.array_distinct(F.flatten(F.filter(neighbours, lambda pair: pair.isNotNull())))
    return F.size(F.array_distinct(F.flatten(F.transform(
        repeated, lambda place: F.array(*[place + k for k in range(window)]))))).cast("long")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts the rules look at, one row per document; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in three-word windows
    found more than once), ``n_lines`` with a word, ``n_capitals`` and ``n_exclamations``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    split = docs.select(
        F.col(id_col).alias("doc_id"), words(text).alias("words"), lines.alias("lines"),
        count_of(text, SYMBOLS).alias("n_symbols"), count_of(text, "!").alias("n_exclamations"),
        count_of(text, "A-Z").alias("n_capitals"))
    keyed = split.select("*", _window_keys(F.col("words"), 3).alias("keys"))
    return keyed.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("keys"), 3).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_capitals", "n_exclamations")


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of ``text_statistics``: 1 good, -1 bad, 0 abstains."""
    def judged(value: str, total: str, good_below: float, bad_above: float) -> Column:
        share = F.expr(value) / F.greatest(F.col(total), F.lit(1))
        return (F.when(F.col(total) == 0, 0).when(share > bad_above, -1).when(share < good_below, 1).otherwise(0))

    mean_length = F.col("word_chars") / F.greatest("n_words", F.lit(1))
    return {
        "symbols": judged("n_symbols", "n_words", 0.05, 0.2),
        "marks": judged("n_symbols + n_exclamations", "word_chars", 0.03, 0.08),
        "capitals": judged("n_capitals", "word_chars", 0.15, 0.4),
        "exclamations": judged("n_exclamations", "n_words", 0.05, 0.3),
        "repeated_words": judged("n_repeat_words", "n_words", 0.2, 0.4),
        "repeated_lines": judged("n_dup_lines", "n_lines", 0.1, 0.4),
        "word_length": F.when(F.col("n_words") == 0, 0).when(mean_length.between(3, 10), 1)
                        .when((mean_length < 2) | (mean_length > 15), -1).otherwise(0),
    }


def _posterior(rules: list[str], good_share: float, rates: dict) -> Column:
    """Probability of a good document given its votes; ``rates[rule][good][vote]``."""
    def likelihood(good: bool) -> Column:
        terms = [reduce(lambda out, vote: out.when(F.col(rule) == vote, rates[rule][good][vote]),
                        (-1, 1), F.when(F.col(rule) == 0, rates[rule][good][0])) for rule in rules]
        return reduce(lambda a, b: a * b, terms, F.lit(good_share if good else 1 - good_share))
    return likelihood(True) / (likelihood(True) + likelihood(False))


def estimate_rules(votes: DataFrame, rules: list[str], tolerance: float = 1e-3,
                   max_rounds: int = 100) -> tuple[float, dict]:
    """Share of good documents, and each rule's vote rates on good and bad ones.

    Starts from the belief that rules seldom vote against a good document and often enough
    against a bad one, then alternates posteriors and rates until no rate moves by more than
    ``tolerance``; a ``RuntimeError`` says if that takes more than ``max_rounds``.  Every rate keeps a pseudo-count of one vote, so a table
    without rows gives rates of a third.
    """
    patterns = saved(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    share = 0.8
    rates = {r: {True: {-1: 0.02, 0: 0.08, 1: 0.9}, False: {-1: 0.4, 0: 0.2, 1: 0.4}} for r in rules}
    for _ in range(max_rounds):
        good = F.col("n") * F.col("good")
        weight = {True: good, False: F.col("n") - good}
        sums = patterns.withColumn("good", _posterior(rules, share, rates)).agg(
            *[F.sum(w).alias(f"all_{int(g)}") for g, w in weight.items()],
            *[F.sum(F.when(F.col(r) == v, w).otherwise(0.0)).alias(f"{r}_{int(g)}_{v}")
              for r in rules for g, w in weight.items() for v in (-1, 0, 1)]).first().asDict()
        sums = {k: v or 0.0 for k, v in sums.items()}
        new = {r: {g: {v: (sums[f"{r}_{int(g)}_{v}"] + 1) / (sums[f"all_{int(g)}"] + 3) for v in (-1, 0, 1)}
                   for g in (True, False)} for r in rules}
        moved = max(abs(new[r][g][v] - rates[r][g][v]) for r in rules for g in (True, False) for v in (-1, 0, 1))
        share, rates = (sums["all_1"] + 1) / (sums["all_1"] + sums["all_0"] + 2), new
        if moved < tolerance:
            return share, rates
    raise RuntimeError(f"vote rates still moved by {moved:.2g} after {max_rounds} rounds")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_words: int = 50, max_repeat_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """Statistics, votes, ``quality`` (posterior probability) and ``kept`` of every document.

    ``base_failed`` marks documents under ``min_words`` words, or with more than
    ``max_repeat_percent`` of their words in repeated three-word windows; they are never kept.
    Null and empty texts fail it.  Repeated rows each get a row; an empty table gives none.
    """
    votes = rule_votes()
    judged = saved(text_statistics(docs, id_col, text_col).withColumns(votes), "rule-votes")
    share, rates = estimate_rules(judged, list(votes))
    return (judged
            .withColumn("quality", _posterior(list(votes), share, rates))
            .withColumn("base_failed", (F.col("n_words") < min_words)
                        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))
