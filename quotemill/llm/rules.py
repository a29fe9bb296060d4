"""Weak supervision with quality rules, weighting each rule's votes by its estimated reliability.

The Dawid and Skene (1979) label model is fitted by expectation-maximisation without labelled data.
Text metrics, votes and scores are computed using only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, exp, expr, inline, lit, when

from quotemill.llm.corpus import text_or_empty
from quotemill.llm.text_measures import compute_text_metrics
from quotemill.workspace import materialize

BAD, ABSTAIN, GOOD = -1, 0, 1
# Fitting collects one count per vote pattern: at most 3**MAX_RULES, regardless of corpus size.
MAX_RULES = 11

# Prior vote probabilities (bad, abstain, good) given a bad and a good document. The prior is
# weighted as a fraction of the corpus, which prevents label switching and keeps a corpus with no
# bad documents from being split into two classes.
_PRIOR_VOTE_PROBABILITIES = np.array([[0.3, 0.3, 0.4], [0.01, 0.29, 0.7]])
_PRIOR_WEIGHT = 0.01


@dataclass(frozen=True)
class QualityRule:
    """Labelling function that votes bad if `bad` holds, else good if `good` holds, else abstains.

    Both are SQL predicates over the fields returned by `compute_text_metrics`.
    """

    name: str
    bad: str
    good: str = "false"

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    QualityRule("length", "n_words < 10", "n_words >= 25"),
    QualityRule(
        "word_length",
        "word_chars < 2.5 * n_words OR word_chars > 12 * n_words",
        "word_chars BETWEEN 3 * n_words AND 10 * n_words AND n_words > 0",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "letters", "n_nonletters > 0.25 * word_chars", "n_nonletters < 0.1 * word_chars"
    ),
    QualityRule(
        "real_words", "n_letterless > 0.2 * n_words", "n_letterless < 0.1 * n_words"
    ),
    QualityRule("shouting", "n_shouted > 0.3 * n_words", "n_shouted < 0.1 * n_words"),
    QualityRule("sentences", "n_words >= 60 * (n_stops + 1)", "n_words < 30 * n_stops"),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
    QualityRule("repeated_words", "n_repeat_words > 0.2 * n_words"),
    QualityRule(
        "vocabulary",
        "n_distinct_words < 0.5 * pow(n_words, 0.8)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Fitted Dawid-Skene parameters.

    `vote_chances[rule, class, vote + 1]` is P(vote | class), where class 1 is good. `good_share` is
    the prior probability of that class.
    """

    vote_chances: np.ndarray
    good_share: float

    def accuracies(self) -> np.ndarray:
        """Return each rule's estimated accuracy, excluding abstentions."""
        joint = self.vote_chances * np.array([[1 - self.good_share], [self.good_share]])
        prob_correct = joint[:, 0, BAD + 1] + joint[:, 1, GOOD + 1]
        return prob_correct / (
            prob_correct + joint[:, 0, GOOD + 1] + joint[:, 1, BAD + 1]
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the good class's prior log-odds and the log-likelihood ratio per rule and vote."""
        prior = np.log(self.good_share / (1 - self.good_share))
        return float(prior), np.log(self.vote_chances[:, 1] / self.vote_chances[:, 0])

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good given its array of votes."""
        prior, log_ratios = self.log_odds()
        terms = (
            lit(row)[votes[rule_idx] + 1]
            for rule_idx, row in enumerate(log_ratios.tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(prior))))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, the text metrics, `votes`, `quality_probability` and `kept` for every row.

    No single rule rejects a document outright. It is kept if its probability of being good given
    all its votes is at least `min_probability`, under a label model fitted to the whole corpus.

    Null text is treated as empty and voted on normally. Rows with null or duplicate ids are each
    counted and scored. Extra columns are ignored. Empty input returns no rows.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Between 1 and {MAX_RULES} rules are needed")
    metrics = inline(array(compute_text_metrics(text_or_empty())))
    votes = array(*(rule.vote() for rule in rules))
    doc_votes = materialize(
        docs.select("doc_id", metrics).withColumn("votes", votes), "votes"
    )
    probability = fit_label_model(doc_votes, len(rules)).probability(col("votes"))
    scored = doc_votes.withColumn("quality_probability", probability)
    return scored.withColumn("kept", col("quality_probability") >= min_probability)


def fit_label_model(
    doc_votes: DataFrame, n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Estimate the rules' reliability from how often each pattern of `votes` occurs."""
    pattern_code = aggregate("votes", lit(0), lambda acc, vote: acc * 3 + vote + 1)
    histogram = sorted(doc_votes.groupBy(pattern_code.alias("code")).count().collect())
    codes, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    patterns = codes[:, None] // 3 ** np.arange(n_rules)[::-1] % 3

    prob_good = (patterns != BAD + 1).all(axis=1).astype(float)
    for _ in range(max_steps):
        model = _maximization_step(
            patterns, counts * np.stack([1 - prob_good, prob_good])
        )
        prior, log_ratios = model.log_odds()
        log_odds = prior + log_ratios[np.arange(n_rules), patterns].sum(axis=1)
        prev_prob_good = prob_good
        prob_good = 1 / (1 + np.exp(-log_odds))
        if np.allclose(prob_good, prev_prob_good, rtol=0, atol=1e-7):
            break
    return model


def _maximization_step(patterns: np.ndarray, expected_counts: np.ndarray) -> LabelModel:
    """Re-estimate the model from the document counts in `expected_counts[class, pattern]`."""
    prior_weight = 1 + _PRIOR_WEIGHT * expected_counts.sum()
    vote_counts = [
        [np.bincount(votes, n_docs, 3) for n_docs in expected_counts]
        for votes in patterns.T
    ]
    vote_counts = np.array(vote_counts) + prior_weight * _PRIOR_VOTE_PROBABILITIES
    class_counts = expected_counts.sum(axis=1) + prior_weight
    return LabelModel(
        vote_counts / vote_counts.sum(axis=2, keepdims=True),
        class_counts[1] / class_counts.sum(),
    )
