"""Heuristic quality rules as a short-circuit cascade, using only DataFrame operations.

A document is rejected by the first rule that it fails, and later rules are not evaluated for it. Rule order affects
the cost but not which documents are kept, so each rule is profiled on a sample and those with the most rejections per
nanosecond run first. The default rules follow Rae et al. 2021, excluding the English-specific ones.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    java_method,
    lit,
    struct,
    try_divide,
    when,
)

from callworthy.llm.corpus import text_or_empty
from callworthy.llm.text_measures import MEASURES, let


class Rule(NamedTuple):
    """A named predicate. ``rejects`` receives ``text`` and all ``MEASURES`` by name; a null result counts as a pass."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_WORDS = Rule(
    "repeated_words", lambda m: 2 * m["n_repeat_words"] > m["n_words"]
)
RULES = (
    TOO_SHORT,
    REPEATED_WORDS,
    Rule(
        "odd_word_length",
        lambda m: let(
            try_divide(m["word_chars"], m["n_words"]), lambda n: ~n.between(2, 12)
        ),
    ),
    Rule("symbols", lambda m: m["n_symbols"] > 0.1 * m["n_words"]),
    Rule("shouting", lambda m: m["n_capitals"] > 0.4 * m["word_chars"]),
    Rule("letterless_words", lambda m: m["n_letterless_words"] > 0.2 * m["n_words"]),
    Rule(
        "duplicate_lines",
        lambda m: m["n_dup_lines"] > greatest(lit(2), 0.3 * m["n_lines"]),
    ),
    Rule("bullet_lines", lambda m: m["n_bullet_lines"] > 0.9 * m["n_lines"]),
    Rule("ellipsis_lines", lambda m: m["n_ellipsis_lines"] > 0.3 * m["n_lines"]),
)


class CascadeStep(NamedTuple):
    """A rule with its cost per document and its rejection rate among the sampled documents that reach it."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, and the measures that are ``reported`` for every document."""

    steps: tuple[CascadeStep, ...]
    reported: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        reported: Sequence[str] = (),
        sample_rows: int = 1_000,
    ) -> Self:
        """Profile and order the rules on about ``sample_rows`` documents. Rule costs exclude reported measures."""
        sample = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
        measured, measures = _add_measures(sample, reported)
        trials = measured.select(
            array(*(_timed_verdict(rule.rejects(measures)) for rule in rules)).alias(
                "trials"
            )
        )
        time_aggs = (F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules)))
        outcomes = (
            trials.groupBy("trials.rejects")
            .agg(count("*"), array(*time_aggs))
            .collect()
            if rules
            else []
        )
        outcome_counts = Counter({tuple(rejects): n for rejects, n, _ in outcomes})
        costs = [
            sum(elapsed[i] for _, _, elapsed in outcomes)
            / max(outcome_counts.total(), 1)
            for i in range(len(rules))
        ]
        return cls(order_rules(rules, costs, outcome_counts), tuple(reported))

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the reported measures, the first ``failed_rule`` (or null) and ``kept`` per input row.

        Requires no shuffle. A null text is treated as empty, so its measures are 0 and it is too short. Ids pass
        through unchanged, and duplicate rows are preserved. Empty input returns an empty result.
        """
        measured, measures = _add_measures(docs, self.reported)
        failures = (
            when(step.rule.rejects(measures), step.rule.name) for step in self.steps
        )
        failed_rule = coalesce(*failures, lit(None).cast("string")).alias("failed_rule")
        return measured.select("doc_id", *self.reported, failed_rule).withColumn(
            "kept", isnull("failed_rule")
        )


def order_rules(
    rules: Sequence[Rule], costs: Sequence[float], outcome_counts: Counter
) -> tuple[CascadeStep, ...]:
    """Order rules greedily by rejections per unit cost, breaking ties by lower cost and then by input order.

    ``outcome_counts`` maps each tuple of per-rule rejection flags to its number of sampled documents. Each step counts
    only the documents that passed the previous rules, so a rule gets no credit for documents already rejected.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        n_rejected = {
            i: sum(n for rejects, n in outcome_counts.items() if rejects[i])
            for i in remaining
        }
        best = max(
            remaining, key=lambda i: (n_rejected[i] / max(costs[i], 1), -costs[i])
        )
        steps.append(
            CascadeStep(
                rules[best],
                costs[best],
                n_rejected[best] / max(outcome_counts.total(), 1),
            )
        )
        remaining.remove(best)
        outcome_counts = Counter(
            {rejects: n for rejects, n in outcome_counts.items() if not rejects[best]}
        )
    return tuple(steps)


def _add_measures(
    docs: DataFrame, reported: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with the reported measures added, and a map of every measure to its column or expression."""
    exprs = {
        name: measure(col("text")).cast("long") for name, measure in MEASURES.items()
    }
    measured = docs.select("doc_id", text_or_empty()).select(
        "*", *(exprs[name].alias(name) for name in reported)
    )
    return measured, exprs | {name: col(name) for name in ("text", *reported)}


def _timed_verdict(rejects: Column) -> Column:
    """Return a struct of the rule's result and its evaluation time on the executor."""

    def now() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    is_rejected = coalesce(rejects, lit(False)).alias("rejects")
    return let(
        now(),
        lambda start_time: struct(
            is_rejected, (now() - start_time).alias("nanoseconds")
        ),
    )
