import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, md5, sequence, size

from tests.llm.samples import make_documents_df, generate_text, sort_rows
from wattloom.llm.quality import (
    DEFAULT_RULES,
    Rule,
    evaluate_documents,
    filter_documents,
    profile_rules,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_text(1, 120)

# Synthetic low-quality texts, each designed to violate one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(2, 19),
    "repeated_passages": " ".join(CLEAN_TEXT.split()[:30] * 3),
    "odd_word_length": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(
        f"{word} {1000 + n}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "repeated_lines": "".join(
        f"{line}\nread more\nsign in\n" for line in CLEAN_TEXT.split("\n")
    ),
    "cut_off_lines": CLEAN_TEXT.replace("\n", "...\n"),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "shouting": CLEAN_TEXT.upper(),
}


def compute_expected_metrics(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(text.count(symbol) for symbol in "#*$%&|<>")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "😀\t", "\x0b", "\u00a0", "#\r\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        generate_text(3, 60_000) + "\n" + generate_text(3, 500),
    ]
    rows = [*enumerate(texts), (None, CLEAN_TEXT), (7, CLEAN_TEXT), (7, CLEAN_TEXT)]
    metrics_df = evaluate_documents(
        make_documents_df(spark, rows), report=METRIC_COLUMNS
    ).select("doc_id", *METRIC_COLUMNS)
    assert sort_rows(metrics_df.collect()) == sort_rows(
        (i, *compute_expected_metrics(text)) for i, text in rows
    )


@pytest.mark.parametrize("rule", DEFAULT_RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_violation_and_keeps_clean_text(spark, rule):
    result_df = evaluate_documents(
        make_documents_df(spark, [(1, CLEAN_TEXT), (2, LOW_QUALITY_TEXTS[rule.name])]),
        [rule],
    )
    assert sort_rows(result_df.collect()) == [(1, None, True), (2, rule.name, False)]


def test_keeps_short_text_with_one_duplicate_line(spark):
    text = "\n".join(["ka lu mi", CLEAN_TEXT.replace("\n", " "), "ka lu mi"])
    assert evaluate_documents(make_documents_df(spark, [(1, text)])).first().kept


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def expensive_predicate(metrics):
        steps = sequence(lit(0), metrics["n_words"] * 1_000)
        return size(F.filter(steps, lambda step: md5(step.cast("string")) < "8")) > 0

    rules = [
        Rule("never", lambda metrics: metrics["n_words"] < 0),
        Rule("dear", expensive_predicate),
        Rule("cheap", lambda metrics: metrics["n_words"] > 0),
    ]
    profiles = profile_rules(
        make_documents_df(spark, [(n, generate_text(n, 30)) for n in range(40)]), rules
    )
    assert [(p.rule.name, p.selectivity) for p in profiles] == [
        ("cheap", 1.0),
        ("dear", 1.0),
        ("never", 0.0),
    ]


def test_evaluation_short_circuits_after_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: metrics["n_words"] == 0),
        Rule("fails_on_empty", lambda metrics: 10 / metrics["n_words"] > 1),
    ]
    result_df = evaluate_documents(
        make_documents_df(spark, [(1, ""), (2, CLEAN_TEXT)]), rules, sample_rows=0
    )
    assert sort_rows(result_df.collect()) == [(1, "empty", False), (2, None, True)]


def test_filter_preserves_valid_rows_without_python_udf_or_shuffle(spark):
    docs_df = make_documents_df(
        spark,
        [
            (0, CLEAN_TEXT),
            (0, CLEAN_TEXT),
            (1, None),
            *enumerate(LOW_QUALITY_TEXTS.values(), 2),
        ],
    )
    filtered_df = filter_documents(docs_df)
    assert filtered_df.collect() == docs_df.filter("doc_id = 0").collect()
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|Exchange", plan)


def test_empty_input_returns_no_rows(spark):
    assert (
        evaluate_documents(
            make_documents_df(spark, []), report=METRIC_COLUMNS
        ).collect()
        == []
    )
