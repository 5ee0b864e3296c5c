"""Heuristic quality rules, run as a filter cascade that short-circuits at the first rule to reject a document.

The cheapest order for independent filters is by rejections per unit of cost (Hellerstein and Stonebraker,
"Predicate migration", SIGMOD 1993). Both are measured on a sample. The order never changes which documents are kept.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm import text_measures
from orderloom.llm.columns import let, null_to_empty, with_struct_fields, split_words
from orderloom.llm.tables import take_sample

MIN_WORDS = 50
MAX_REPEATED_WORD_SHARE = 0.5
MAX_SYMBOL_SHARE = 0.04
MAX_CAPITAL_SHARE = 0.4
MIN_LETTER_SHARE = 0.4
MAX_REPEATED_LINE_SHARE = 0.7
MEAN_WORD_LENGTHS = (2, 20)


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate on non-null text. A null result does not reject the document."""

    name: str
    rejects: Callable[[Column], Column]


@dataclass(frozen=True)
class Estimate:
    """A rule's rejection rate and mean evaluation time per document, measured on a sample."""

    rule: Rule
    rejection_rate: float
    nanoseconds: float


def too_few_words(n_words: Column) -> Column:
    """Return whether a document is too short to use for training."""
    return n_words < MIN_WORDS


def too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    """Return whether most of a document consists of repeated phrases."""
    return n_repeat_words > MAX_REPEATED_WORD_SHARE * n_words


def _has_repeated_phrases(text: Column) -> Column:
    return let(
        split_words(text),
        lambda words: too_repetitive(
            text_measures.repeated_word_count(words), F.size(words)
        ),
    )


def _has_repeated_lines(text: Column) -> Column:
    return let(
        text_measures.lines_with_words(text),
        lambda lines: text_measures.repeat_count(lines)
        > MAX_REPEATED_LINE_SHARE * F.size(lines),
    )


def _has_abnormal_word_length(text: Column) -> Column:
    mean_length = let(
        split_words(text),
        lambda words: F.try_divide(text_measures.word_chars(words), F.size(words)),
    )
    return let(mean_length, lambda length: ~length.between(*MEAN_WORD_LENGTHS))


def _has_too_few_letters(text: Column) -> Column:
    return F.length(
        F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")
    ) < MIN_LETTER_SHARE * F.length(text)


BASE_RULES = (
    Rule("few_words", lambda text: too_few_words(F.size(split_words(text)))),
    Rule("repeated_phrases", _has_repeated_phrases),
)
STYLE_RULES = (
    Rule(
        "symbols",
        lambda text: text_measures.symbol_count(text)
        > MAX_SYMBOL_SHARE * F.length(text),
    ),
    Rule(
        "capitals",
        lambda text: F.regexp_count(text, F.lit(r"\p{Lu}"))
        > MAX_CAPITAL_SHARE * F.length(text),
    ),
    Rule("few_letters", _has_too_few_letters),
    Rule("repeated_lines", _has_repeated_lines),
    Rule("odd_word_length", _has_abnormal_word_length),
)
ALL_RULES = BASE_RULES + STYLE_RULES


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[Estimate]:
    """Profile every rule on about ``sample_rows`` documents and order the rules by rejections per nanosecond.

    Ties, such as between rules that reject nothing, go to the cheaper rule.
    """
    sample_df = take_sample(
        documents.select(null_to_empty("text").alias("text")), sample_rows, seed
    )
    trials_df = sample_df.select(
        F.array(*[_time_rule(rule, F.col("text")) for rule in rules]).alias("trials")
    )
    means = [
        F.struct(
            *[
                F.coalesce(F.avg(F.col("trials")[i][field]), F.lit(0.0))
                for field in ("rejected", "nanoseconds")
            ]
        )
        for i in range(len(rules))
    ]
    estimates = [
        Estimate(rule, *mean)
        for rule, mean in zip(rules, trials_df.select(*means).first() or ())
    ]
    return sorted(
        estimates,
        key=lambda est: (
            -est.rejection_rate / max(est.nanoseconds, 1.0),
            est.nanoseconds,
        ),
    )


def apply_cascade(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the name of the first rule to reject the row. Later rules are skipped."""

    def first_rejecting_rule(text: Column) -> Column:
        return F.coalesce(
            *[F.when(rule.rejects(text), rule.name) for rule in rules],
            F.lit(None).cast("string")
        )

    rejected_by = let(null_to_empty("text"), first_rejecting_rule)
    result = let(
        rejected_by,
        lambda name: F.struct(name.isNull().alias("kept"), name.alias("rejected_by")),
    )
    return with_struct_fields(documents, result)


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = ALL_RULES,
    sample_rows: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Plan a cascade and run it on every row, adding ``kept`` and ``rejected_by``.

    Each row is evaluated only on its full text, so duplicate rows get the same result and nulls in other columns
    have no effect. Null text is treated as empty and so has too few words. If several rules would reject a row,
    ``rejected_by`` depends on the profiled order. Empty input produces empty output. Existing columns with the
    output names are overwritten.
    """
    return apply_cascade(
        documents,
        [
            estimate.rule
            for estimate in plan_cascade(documents, rules, sample_rows, seed)
        ],
    )


def _time_rule(rule: Rule, text: Column) -> Column:
    """Time a rule with the executor's clock. Relies on struct fields within a lambda being evaluated in order."""

    def nano_time() -> Column:
        return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")

    def to_metrics(trial: Column) -> Column:
        rejected = F.when(trial["rejects"], 1).otherwise(0)
        return F.struct(
            rejected.alias("rejected"),
            (trial["end"] - trial["start"]).alias("nanoseconds"),
        )

    def run_trial(bound_text: Column) -> Column:
        return F.struct(
            nano_time().alias("start"),
            rule.rejects(bound_text).alias("rejects"),
            nano_time().alias("end"),
        )

    return let(let(text, run_trial), to_metrics)
