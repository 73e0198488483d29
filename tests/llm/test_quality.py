"""Tests for document quality metrics and rule ordering in the filter cascade."""

from pyspark.sql import functions as F

from tests.comparing import assert_same_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
)
from veleta.llm import queries, sql
from veleta.llm.quality import (
    DEFAULT_RULES,
    Rule,
    CascadeStep,
    assess_quality,
    filter_quality,
    order_rules,
    plan_cascade,
    rejection_reason,
)

DEFAULT_ORDER_STEPS = [CascadeStep(rule, 0, 0) for rule in DEFAULT_RULES]


def test_metrics_match_hand_computed_values(spark):
    one_fifth_repeated = (
        f"a b c d e {' '.join(f'w{i:02}' for i in range(40))} a b c d e"
    )
    cases = {
        None: (0, 0, 0, 0, 0, True),
        "é🙂 <b>\ta b": (3, 8, 2, 0, 0, True),
        "x\n\nx\n \n \nx \nx": (4, 4, 0, 2, 0, True),
        "a a a a a": (5, 5, 0, 0, 0, True),
        "a a a a a a b": (7, 7, 0, 0, 6, True),
        "a b c d e A b c d e": (10, 10, 0, 0, 0, False),
        one_fifth_repeated: (50, 130, 0, 0, 10, False),
        one_fifth_repeated.replace(" w00", ""): (49, 127, 0, 0, 10, True),
    }
    actual = assess_quality(documents(spark, list(enumerate(cases)))).collect()
    assert [row[1:7] for row in sorted(actual)] == list(cases.values())


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic text, deliberately degraded to trigger each rule.
    clean_text = generate_text(1, 60)
    text_by_reason = {
        None: clean_text,
        "too_short": generate_text(1, 9),
        "repeated_phrases": f"{clean_text} {clean_text}",
        "symbols": clean_text.replace(" ", " | ", 10),
        "repeated_lines": clean_text + "\nclick here" * 2 + "\nhome\nmenu\nmenu\nhome",
        "word_length": " ".join(word * 9 for word in clean_text.split()),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": clean_text.upper(),
        "placeholder": f"Lorem Ipsum {clean_text}",
    }
    docs = documents(spark, list(enumerate(text_by_reason.values())))
    reasons = sorted(
        docs.select("doc_id", rejection_reason(DEFAULT_ORDER_STEPS)).collect()
    )
    assert [reason for _, reason in reasons] == list(text_by_reason)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "cheap", "redundant", "idle")]
    pattern_counts = [([1, 1, 1, 0], 30), ([1, 0, 0, 0], 35), ([0, 0, 0, 0], 35)]
    steps = order_rules(rules, [10, 1, 2, 1], pattern_counts)
    assert [(step.rule.name, step.rejected_share) for step in steps] == [
        ("cheap", 0.3),
        ("dear", 0.5),
        ("idle", 0),
        ("redundant", 0),
    ]


def test_plan_cascade_puts_only_rejecting_rule_first(spark):
    rows = [
        (i, generate_text(i, 30).upper() if i % 2 else generate_text(i, 30))
        for i in range(200)
    ]
    first_step, *other_steps = plan_cascade(documents(spark, rows), sample_rows=100)
    assert first_step.rule.name == "shouting" and 0.3 < first_step.rejected_share < 0.7
    assert len(other_steps) == len(DEFAULT_RULES) - 1 and all(
        step.seconds > 0 for step in other_steps
    )


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule(
        "trap",
        lambda m: F.when(m["n_words"] < 10, F.raise_error("reached")).isNotNull(),
    )
    docs = documents(spark, [(1, "short"), (2, generate_text(2, 20))])
    reasons_df = docs.select(
        "doc_id",
        rejection_reason([DEFAULT_ORDER_STEPS[0], CascadeStep(raising_rule, 0, 0)]),
    )
    assert sort_rows(reasons_df.collect()) == [(1, "too_short"), (2, None)]


def test_filter_and_report_handle_edge_cases_and_empty_input(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered_df = filter_quality(docs)
    assessed_rows = assess_quality(docs).collect()
    assert filtered_df.columns == docs.columns and len(assessed_rows) == len(
        make_edge_case_rows()
    )
    expected = sort_rows([i] for i in (-5, 1008, 1012, 1012, 1013, 1013, 1014, None))
    assert sort_rows(filtered_df.select("doc_id").collect()) == expected
    assert sort_rows([row.doc_id] for row in assessed_rows if row.kept) == expected
    assert assess_quality(documents(spark, [])).count() == 0


def test_report_matches_sql_without_python_udfs_or_shuffle(spark, sample_dir, plan_of):
    report_df = queries.quality_verdicts(spark, sample_dir)
    plan = plan_of(report_df)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert_same_table(report_df, run_corpus_sql(sql.QUALITY_VERDICTS, sample_dir))
