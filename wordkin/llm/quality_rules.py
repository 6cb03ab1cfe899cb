"""Quality filtering by weak supervision: rules vote or abstain, and their votes are weighted rather than ANDed.

Each rule's accuracy on good and bad documents is estimated without labels by expectation-maximisation
(Dawid and Skene, 1979) over all documents, so a single unreliable rule does not reject a good document.
No Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit, try_divide, when

from wordkin.llm.quality_signals import compute_text_signals
from wordkin.plans.workspace import materialize

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Fitting only needs a count per vote pattern, and there are at most 3 ** MAX_RULES patterns.
MAX_RULES = 12

# Prior pseudo-counts that keep each rule's estimated accuracy above chance when there is little data.
_PRIOR_RIGHT, _PRIOR_WRONG = 2.0, 0.25
_MAX_STEPS = 500
_TOLERANCE = 1e-9

Rule = Callable[[Column], Column]
Pattern = tuple[int, ...]


def make_ratio_rule(
    count: str,
    denominator: str,
    good: tuple[float, float],
    tolerable: tuple[float, float],
) -> Rule:
    """Build a rule on the ratio of two signals: `GOOD` within `good`, `BAD` outside `tolerable`, else `ABSTAIN`."""

    def vote(signals: Column) -> Column:
        ratio = try_divide(signals[count], signals[denominator])
        return (
            when(ratio.between(*good), GOOD)
            .when(~ratio.between(*tolerable), BAD)
            .otherwise(ABSTAIN)
        )

    return vote


RULES: Mapping[str, Rule] = {
    "word_length": make_ratio_rule(
        "word_chars", "n_words", good=(3, 10), tolerable=(2, 15)
    ),
    "symbols": make_ratio_rule(
        "n_symbols", "n_words", good=(0, 0.02), tolerable=(0, 0.1)
    ),
    "punctuation": make_ratio_rule(
        "n_marks", "word_chars", good=(0.005, 0.08), tolerable=(0.001, 0.12)
    ),
    "capitals": make_ratio_rule(
        "n_capitals", "word_chars", good=(0.002, 0.1), tolerable=(0, 0.3)
    ),
    "exclamations": make_ratio_rule(
        "n_exclamations", "n_words", good=(0, 0.02), tolerable=(0, 0.2)
    ),
    "repeated_lines": make_ratio_rule(
        "n_dup_lines", "n_lines", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    "repeated_phrases": make_ratio_rule(
        "n_repeat_words", "n_words", good=(0, 0.15), tolerable=(0, 0.35)
    ),
    "variety": make_ratio_rule(
        "n_distinct_words", "n_words", good=(0.3, 1), tolerable=(0.15, 1)
    ),
}


class RuleAccuracy(NamedTuple):
    """A rule's accuracy on good and on bad documents, excluding abstentions."""

    on_good: float
    on_bad: float

    def evidence(self) -> list[float]:
        """Return the log-likelihood ratio (good vs. bad) for each of `VOTES`. Abstentions contribute zero."""
        return [
            math.log((1 - self.on_good) / self.on_bad),
            0.0,
            math.log(self.on_good / (1 - self.on_bad)),
        ]


class LabelModel(NamedTuple):
    """The prior log odds that a document is good, and the accuracy of each rule."""

    prior: float
    accuracies: list[RuleAccuracy]

    def posteriors(self, patterns: Sequence[Pattern]) -> list[float]:
        evidence = [accuracy.evidence() for accuracy in self.accuracies]
        logits = (
            self.prior + sum(rule[vote - BAD] for rule, vote in zip(evidence, pattern))
            for pattern in patterns
        )
        return [1 / (1 + math.exp(-logit)) for logit in logits]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        evidence = (
            lit(accuracy.evidence())[votes[i] - BAD]
            for i, accuracy in enumerate(self.accuracies)
        )
        return 1 / (1 + exp(-sum(evidence, lit(self.prior))))


def _m_step(
    patterns: Sequence[Pattern],
    counts: Sequence[int],
    posteriors: Sequence[float],
    n_rules: int,
) -> LabelModel:
    n_good = [count * posterior for count, posterior in zip(counts, posteriors)]
    n_bad = [count * (1 - posterior) for count, posterior in zip(counts, posteriors)]

    def estimate_accuracy(
        rule_idx: int, true_label: int, weights: Sequence[float]
    ) -> float:
        correct = _PRIOR_RIGHT + sum(
            n
            for pattern, n in zip(patterns, weights)
            if pattern[rule_idx] == true_label
        )
        incorrect = _PRIOR_WRONG + sum(
            n
            for pattern, n in zip(patterns, weights)
            if pattern[rule_idx] == -true_label
        )
        return correct / (correct + incorrect)

    accuracies = [
        RuleAccuracy(
            estimate_accuracy(i, GOOD, n_good), estimate_accuracy(i, BAD, n_bad)
        )
        for i in range(n_rules)
    ]
    return LabelModel(math.log((sum(n_good) + 1) / (sum(n_bad) + 1)), accuracies)


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Estimate rule accuracies from the `votes` array column by expectation-maximisation.

    Documents with no `BAD` vote are initialised as good, which determines which latent class represents good documents.
    """
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    pattern_counts = sorted(
        (tuple(votes), count)
        for votes, count in votes_df.groupBy("votes").count().collect()
    )
    patterns = [pattern for pattern, _ in pattern_counts]
    counts = [count for _, count in pattern_counts]
    posteriors = [float(BAD not in pattern) for pattern in patterns]
    for _ in range(_MAX_STEPS):
        model = _m_step(patterns, counts, posteriors, n_rules)
        posteriors, prev_posteriors = model.posteriors(patterns), posteriors
        if all(
            abs(new - old) < _TOLERANCE for new, old in zip(posteriors, prev_posteriors)
        ):
            break
    return model


def score_quality(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = 0.5,
) -> tuple[DataFrame, LabelModel]:
    """Fit a label model and score each document, returning the scored DataFrame and the model.

    The output has `doc_id`, the signals, `votes`, `base_failed`, `quality_probability` and `kept`.
    Regardless of votes, a text fails the base filter if it is null or empty, has fewer than `MIN_WORDS` words, or has
    more than `MAX_REPEAT_PERCENT` of its words in repeated phrases. Other texts are kept if their probability is at
    least `min_probability`. Texts are read once and never truncated. Null votes count as abstentions. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    signals = col("signals")
    votes = array(*(coalesce(rule(signals), lit(ABSTAIN)) for rule in rules.values()))
    signals_df = materialize(
        documents.select("doc_id", compute_text_signals(col("text")).alias("signals")),
        "signals",
    )
    votes_df = signals_df.select("doc_id", "signals.*", votes.alias("votes"))
    model = fit_label_model(votes_df, len(rules))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    scored = (
        votes_df.withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("quality_probability", model.posterior(col("votes")))
        .withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        )
    )
    return scored, model
