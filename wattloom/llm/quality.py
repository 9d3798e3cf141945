"""Quality rules, run as a short-circuit cascade of built-in expressions.

Every rule is first timed on a sample. The rules are then chained in one ``CASE``, those that reject
most per unit of cost first, so that a document pays only for the rules up to its first failure.
The order changes the cost and which rule gets the credit, never whether a document is kept.
There is no shuffle of documents and no Python on the executors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    get,
    inline,
    isnull,
    java_method,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wattloom.llm.expressions import WORD_PATTERN, bind, null_to_empty, words

REPEAT_WINDOW = 8


@dataclass(frozen=True)
class TextMetrics:
    """What a rule sees of a document. ``text[name]`` is one of the ``MEASURES``."""

    content: Column
    words: Column
    known: Mapping[str, Column] = field(default_factory=dict)

    def __getitem__(self, measure: str) -> Column:
        if measure in self.known:
            return self.known[measure]
        return MEASURES[measure](self).cast("long")

    def count(self, pattern: str) -> Column:
        return regexp_count(self.content, lit(pattern)).cast("long")

    @property
    def lines(self) -> Column:
        """The lines that hold a word."""
        return F.filter(
            F.split(self.content, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return bind(values, lambda bound: size(bound) - size(array_distinct(bound)))


def _count_repeated_ngram_words(text: TextMetrics) -> Column:
    """How many words lie in a window that occurs more than once.

    Most texts have none, which distinct hashes prove in linear time. In the others, sorting the
    windows brings equal ones together, and they are compared by their wording.
    """
    starts = sequence(lit(0), size(text.words) - REPEAT_WINDOW)

    def window(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` copies the whole array each time.
        return [get(text.words, start + offset) for offset in range(REPEAT_WINDOW)]

    def placed(start: Column) -> Column:
        return struct(
            concat_ws(" ", *window(start)).alias("wording"), start.alias("start")
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(entry: Column, index: Column) -> Column:
            before = get(ordered, index - 1)
            after = get(ordered, index + 1)
            return (entry.wording == before.wording) | (entry.wording == after.wording)

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(repeated: Column) -> Column:
        def fresh(start: Column, index: Column) -> Column:
            return least(start - get(repeated, index - 1), lit(REPEAT_WINDOW))

        return aggregate(transform(repeated, fresh), lit(0), lambda total, n: total + n)

    ordered_windows = sort_array(transform(starts, placed))
    return (
        when(size(text.words) <= REPEAT_WINDOW, 0)
        .when(
            _count_duplicates(transform(starts, lambda start: xxhash64(*window(start))))
            == 0,
            0,
        )
        .otherwise(bind(bind(ordered_windows, repeated_starts), covered))
    )


def _count_consecutive_repeats(text: TextMetrics) -> Column:
    """How many words equal the one before."""
    return size(
        F.filter(text.words, lambda word, index: word == get(text.words, index - 1))
    )


MEASURES: dict[str, Callable[[TextMetrics], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_symbols": lambda text: text.count(r"[#*$%&|<>]"),
    "n_lines": lambda text: size(text.lines),
    "n_dup_lines": lambda text: _count_duplicates(text.lines),
    "n_repeat_words": _count_repeated_ngram_words,
    "n_echo_words": _count_consecutive_repeats,
    "n_capitals": lambda text: text.count(r"\p{Lu}"),
    "n_letter_words": lambda text: text.count(r"\p{L}[^\x20\x09-\x0D]*"),
    "n_cut_lines": lambda text: size(
        F.filter(text.lines, lambda line: line.endswith("...") | line.endswith("…"))
    ),
}


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document. A condition that is null does not reject."""

    name: str
    rejects: Callable[[TextMetrics], Column]


def max_ratio_rule(name: str, part: str, whole: str, most_percent: int) -> Rule:
    """Reject documents in which one measure is more than a share of another."""
    return Rule(name, lambda text: 100 * text[part] > most_percent * text[whole])


def _has_abnormal_word_length(text: TextMetrics) -> Column:
    mean_length = try_divide(text["word_chars"], text["n_words"])
    return bind(mean_length, lambda mean: ~mean.between(3, 10))


def _has_duplicate_lines(text: TextMetrics) -> Column:
    """One repeat is let off, so that a short text may open and close with the same line."""
    return 100 * (text["n_dup_lines"] - 1) > 30 * text["n_lines"]


BASE_RULES = (
    Rule("too_few_words", lambda text: text["n_words"] < 20),
    max_ratio_rule("repeated_passages", "n_repeat_words", "n_words", 30),
)

# The limits on word length, symbols, letters and lines follow Rae et al. (2021), appendix A.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", _has_abnormal_word_length),
    max_ratio_rule("many_symbols", "n_symbols", "n_words", 10),
    Rule(
        "few_letters", lambda text: 100 * text["n_letter_words"] < 80 * text["n_words"]
    ),
    Rule("repeated_lines", _has_duplicate_lines),
    max_ratio_rule("cut_off_lines", "n_cut_lines", "n_lines", 30),
    max_ratio_rule("stuttering", "n_echo_words", "n_words", 30),
    max_ratio_rule("shouting", "n_capitals", "word_chars", 50),
)


@dataclass(frozen=True)
class RuleProfile:
    """A rule's share of rejections and mean time per document, on a sample."""

    rule: Rule
    selectivity: float
    nanoseconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1.0)


def _bind_text_metrics(
    report: Sequence[str], body: Callable[[TextMetrics], Column]
) -> Column:
    """Evaluate ``body`` with the words and the reported measures computed once."""
    content = null_to_empty("text")

    def with_words(split: Column) -> Column:
        text = TextMetrics(content, split)
        if not report:
            return body(text)
        measured = struct(*[text[name].alias(name) for name in report])
        return bind(
            measured,
            lambda row: body(TextMetrics(content, split, {n: row[n] for n in report})),
        )

    return bind(words(content), with_words)


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> list[RuleProfile]:
    """Time every rule on about ``sample_rows`` documents, and order them for the cascade.

    The executor's clock is read around each rule, so scheduling and scanning do not count. Nor do
    the measures in ``report``, which are computed anyway. Tied rules keep their given order, as
    all do on an empty table.
    """

    def clock() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def trial(rule: Rule, text: TextMetrics) -> Column:
        rejects = when(rule.rejects(text), 1).otherwise(0)
        return struct(
            clock().alias("began"), rejects.alias("rejects"), clock().alias("ended")
        )

    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = _bind_text_metrics(
        report, lambda text: array(*[trial(rule, text) for rule in rules])
    )
    figures = (
        sample.select(posexplode(trials).alias("rule", "trial"))
        .groupBy("rule")
        .agg(avg("trial.rejects"), avg(col("trial.ended") - col("trial.began")))
    )
    measured = {index: (share, cost) for index, share, cost in figures.collect()}
    profiles = [
        RuleProfile(rule, *measured.get(i, (0.0, 0.0))) for i, rule in enumerate(rules)
    ]
    return sorted(profiles, key=lambda profile: -profile.rejection_per_cost)


def _first_failed_rule(cascade: Sequence[RuleProfile], text: TextMetrics) -> Column:
    """The name of the first rule that rejects. Later rules are not evaluated."""
    verdict = lit(None).cast("string")
    for step in reversed(cascade):
        verdict = when(step.rule.rejects(text), step.rule.name).otherwise(verdict)
    return verdict


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """One row per input row: ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept``.

    A null text is an empty one: its measures are 0, and the default rules reject it. Texts are
    judged whole, in O(n log n). Null and repeated ids are passed on, other columns are ignored,
    and an empty table gives an empty result.
    """
    cascade = profile_rules(docs, rules, report, sample_rows)

    def verdict(text: TextMetrics) -> Column:
        measures = [text[name].alias(name) for name in report]
        return struct(*measures, _first_failed_rule(cascade, text).alias("rejected_by"))

    judged = docs.select("doc_id", inline(array(_bind_text_metrics(report, verdict))))
    return judged.withColumn("kept", isnull("rejected_by"))


def filter_documents(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, sample_rows: int = 2_000
) -> DataFrame:
    """The rows that ``judge_documents`` keeps, with all their columns unchanged."""
    cascade = profile_rules(docs, rules, sample_rows=sample_rows)
    return docs.filter(
        _bind_text_metrics((), lambda text: _first_failed_rule(cascade, text)).isNull()
    )
