"""Document quality rules, written as Spark SQL expressions and applied as a short-circuit cascade.

A document is rejected by the first rule it fails, and later rules are not evaluated for it.
``plan_cascade`` profiles every rule on a sample and orders the rules by rejections per unit of
time. The order affects only the cost, not which documents pass.

Words are delimited by ASCII whitespace. Rows are evaluated independently, regardless of id; a null
text has no words and is rejected as too short.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.corpus import covered_length, bind_once, text_or_empty
from veleta.session import cached

SAMPLE_ROWS = 2_000
REPEAT_WINDOW = 5
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = r"[#*$%&|<>]"
_SPACE = r"[\x20\x09-\x0D]"
_NON_SPACE = r"[^\x20\x09-\x0D]"
# Timing differences below this are scheduling noise.
_MIN_COST_SECONDS = 0.005
_SAMPLE_TASKS = 6

Measures = Mapping[str, Column]


class Rule(NamedTuple):
    """A quality rule. ``fails`` builds its rejection condition from the ``text_measures`` columns."""

    name: str
    fails: Callable[[Measures], Column]


class CascadeStep(NamedTuple):
    """A rule in a cascade, with its runtime on the sample and its rejection rate among the
    sampled documents that reach it."""

    rule: Rule
    seconds: float
    rejected_share: float


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "symbols", lambda m: m["n_symbols"] > F.greatest(0.1 * m["n_words"], F.lit(3))
    ),
    Rule(
        "repeated_lines",
        lambda m: m["n_dup_lines"] > F.greatest(0.3 * m["n_lines"], F.lit(2)),
    ),
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
    ),
    Rule("few_letters", lambda m: m["n_letterless_words"] > 0.6 * m["n_words"]),
    Rule("shouting", lambda m: m["n_upper_case_words"] > 0.6 * m["n_words"]),
    Rule("placeholder", lambda m: F.lower(m["text"]).contains("lorem ipsum")),
)


def text_measures(text: Column, words: Column) -> dict[str, Column]:
    """Return the text measures available to rules. Each is computed only when a rule using it runs.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by 5-grams that occur more than once in the text.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NON_SPACE))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": bind_once(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
        "n_letterless_words": F.size(
            F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
        ),
        "n_upper_case_words": F.size(
            F.filter(words, lambda word: word.rlike(r"^\p{Lu}{2}"))
        ),
    }
    return {"text": text} | {name: count.cast("long") for name, count in counts.items()}


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACE), "")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A cheap hash check rules out most texts; only the rest have their n-grams sorted and compared.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def ngram_with_span(start: Column) -> Column:
        span = F.struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))
        return F.struct(
            F.concat_ws(" ", ngram_at(start)).alias("phrase"), span.alias("span")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                F.get(sorted_ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        return covered_length(F.filter(sorted_ngrams, is_duplicate)["span"])

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            bind_once(
                F.transform(starts, lambda start: F.xxhash64(ngram_at(start))),
                _count_duplicates,
            )
            == 0,
            0,
        )
        .otherwise(
            bind_once(
                F.sort_array(F.transform(starts, ngram_with_span)), count_covered_words
            )
        )
    )


def _build_text_expression(build: Callable[[Measures], Column]) -> Column:
    """Build an expression over the measures of ``text``, splitting it into words only once."""
    return bind_once(
        _split_words(text_or_empty()),
        lambda words: build(text_measures(text_or_empty(), words)),
    )


def _first_failed_rule(rules: Sequence[Rule], measures: Measures) -> Column:
    reasons = [F.when(rule.fails(measures), rule.name) for rule in rules]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order ``rules`` by rejections per second on about ``sample_rows`` random documents."""
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    # Use only a few partitions so the timings reflect rule cost rather than task scheduling.
    with cached(
        docs.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    ) as sample_df:
        failure_flags = _build_text_expression(
            lambda m: F.array(*[rule.fails(m) for rule in rules])
        )
        failure_counts = (
            sample_df.groupBy(failure_flags.alias("failed")).count().collect()
        )
        baseline_cost = min(
            _time_condition(sample_df, lambda m: m["n_words"] < 0) for _ in range(2)
        )
        costs = [
            max(
                _time_condition(sample_df, rule.fails) - baseline_cost,
                _MIN_COST_SECONDS,
            )
            for rule in rules
        ]
    return order_rules(rules, costs, failure_counts)


def _time_condition(
    sample_df: DataFrame, condition: Callable[[Measures], Column]
) -> float:
    writer = (
        sample_df.select(_build_text_expression(condition))
        .write.format("noop")
        .mode("overwrite")
    )
    start_time = time.perf_counter()
    writer.save()
    return time.perf_counter() - start_time


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    failure_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Greedily order rules by the number of remaining documents they reject per unit of cost.

    ``failure_counts`` counts the sampled documents by the combination of rules they fail, so a rule
    gets no credit for documents an earlier one already rejected. Ties go to the cheaper rule, then
    to the one listed first.
    """
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        rejected = {
            i: sum(n for failed, n in failure_counts if failed[i]) for i in remaining
        }
        best = min(remaining, key=lambda i: (-rejected[i] / costs[i], costs[i]))
        n_input_docs = sum(n for _, n in failure_counts)
        steps.append(
            CascadeStep(rules[best], costs[best], rejected[best] / max(n_input_docs, 1))
        )
        failure_counts = [
            (failed, n) for failed, n in failure_counts if not failed[best]
        ]
        remaining.remove(best)
    return steps


def rejection_reason(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that the ``text`` column fails, or null if it passes all."""
    return _build_text_expression(
        lambda measures: _first_failed_rule([step.rule for step in cascade], measures)
    )


def filter_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, keeping all columns. The filter requires no shuffle."""
    return docs.filter(
        rejection_reason(plan_cascade(docs, rules, sample_rows)).isNull()
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, the ``REPORTED_MEASURES``, ``base_failed`` and ``kept`` for each row.

    ``base_failed`` is true if any of ``BASE_RULES`` fails. The reported measures are computed for
    every text, the others only when the cascade reaches a rule that uses them.
    """
    ordered_rules = [step.rule for step in plan_cascade(docs, rules, sample_rows)]
    measures = text_measures(F.col("text"), F.col("words"))
    measures_df = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        _split_words(text_or_empty()).alias("words"),
    ).withColumns({name: measures[name] for name in REPORTED_MEASURES})
    measures |= {name: F.col(name) for name in REPORTED_MEASURES}
    base_failed = _first_failed_rule(BASE_RULES, measures).isNotNull()
    passes_all_rules = (
        ~base_failed & _first_failed_rule(ordered_rules, measures).isNull()
    )
    return measures_df.select(
        "doc_id",
        *REPORTED_MEASURES,
        base_failed.alias("base_failed"),
        passes_all_rules.alias("kept"),
    )
