"""Detect credentials in text using known patterns and a randomness score.

Two first-order character Markov models, one of random strings and one of ordinary identifiers, are trained from
labelled samples. A long token is reported if it is much more likely under the first model than the second.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import let, null_to_empty, prefix_sums
from orderloom.llm.tables import take_sample

# Span kinds, in tie-break order for equal start offsets. The last is detected by the Markov models.
ASSIGN, ACCESS, HEX, RANDOM = KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX_KEY = "[0-9a-f]{24,}"
_LONG_TOKEN = "[A-Za-z0-9+/_-]{16,}"

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
# Interpolation weight of character-class transitions, the backoff for character pairs unseen in training.
_CLASS_WEIGHT = 0.3
_WORDS_PER_IDENTIFIER = 3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition, for random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio, in nats, that a token of letters, digits and ``+/_-`` is random."""
        lookup = F.split(
            F.lit(",".join(f"{ratio:.4f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        return let(
            lookup,
            lambda ratios: F.aggregate(
                _transition_indices(token), F.lit(0.0), lambda acc, i: acc + ratios[i]
            ),
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train both Markov models from the string ``value`` and the boolean ``is_random`` of each sample.

    Nulls and characters outside the alphabet are ignored. If either label is missing, the model detects nothing.
    Only the bigram counts, fewer than 9,000 rows, are collected to the driver.
    """
    bigrams_df = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", F.explode(_transition_indices(F.col("value")))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram_index, count in (
        bigrams_df.groupBy(bigrams_df.columns).count().collect()
    ):
        first, second = divmod(bigram_index, len(_ALPHABET))
        counts[is_random][_ALPHABET[first], _ALPHABET[second]] = count
    if not all(counts.values()):
        return RandomnessModel((0.0,) * len(_ALPHABET) ** 2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            math.log(p_random / p_identifier)
            for p_random, p_identifier in probabilities
        )
    )


def generate_training_samples(
    documents: DataFrame, sample_rows: int = 500, seed: int = 0
) -> DataFrame:
    """Generate synthetic training samples from about ``sample_rows`` documents of an unlabelled corpus.

    Negative samples are phrases from the corpus, formatted in common identifier styles. Positive (random) samples
    are the hashes of those phrases, in encodings commonly used for keys.
    """

    def build_phrases(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words), F.lit(_WORDS_PER_IDENTIFIER))
        offsets = range(_WORDS_PER_IDENTIFIER)
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *[F.get(words, start + offset) for offset in offsets]
            ),
        )

    plain_words = F.regexp_extract_all(
        F.lower(null_to_empty("text")), F.lit(r"\b[a-z]{2,}\b"), 0
    )
    phrases_df = take_sample(documents, sample_rows, seed).select(
        F.explode(let(plain_words, build_phrases)).alias("phrase")
    )
    phrase = F.col("phrase")
    digest = F.sha2("phrase", 256)
    base64 = F.base64(F.unhex(digest))
    camel_case = F.replace(F.initcap(phrase), F.lit(" "))
    identifier_styles = [
        *[
            F.replace(phrase, F.lit(" "), F.lit(separator))
            for separator in ("", "_", "-", "/")
        ],
        F.upper(F.replace(phrase, F.lit(" "), F.lit("_"))),
        camel_case,
        F.concat(camel_case, F.pmod(F.hash(phrase), F.lit(100))),
        F.concat_ws(
            "-",
            F.split(phrase, " "),
            F.pmod(F.hash(phrase), F.lit(10_000)).cast("string"),
        ),
    ]
    random_styles = [
        digest,
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(F.translate(base64, "+/", "")),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        value = F.array(*styles)[F.pmod(F.xxhash64(phrase), F.lit(len(styles)))]
        return F.struct(value.alias("value"), F.lit(is_random).alias("is_random"))

    return phrases_df.filter(phrase != "").select(
        F.inline(
            F.array(
                build_sample(identifier_styles, False),
                build_sample(random_styles, True),
            )
        )
    )


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 10.0,
    min_log_ratio_per_char: float = 0.5,
) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` spans ordered by start.

    - ``assign``: a password, secret, token or API key, from its name to the end of a value of 6 characters or more.
    - ``access``: a cloud access key id. ``hex``: 24 or more lower-case hexadecimal digits.
    - ``random``: any other token of 16 characters or more whose log-likelihood ratio reaches both thresholds.

    Offsets are zero-based, measured in code points and end-exclusive. Spans of the same kind never overlap; spans
    of different kinds may. Each text is scanned independently and in full, so duplicate rows get the same result
    and nulls in other columns have no effect. Null or empty text has no spans, and empty input produces empty
    output. An existing ``secrets`` column is overwritten.
    """

    def has_long_value(match: Column) -> Column:
        return F.length(F.regexp_extract(match, _ASSIGNMENT, 2)) >= _MIN_ASSIGNED_LENGTH

    def is_random_token(token: Column) -> Column:
        threshold = F.greatest(
            F.lit(min_log_ratio), min_log_ratio_per_char * F.length(token)
        )
        return ~token.rlike(f"^(?:{_ACCESS_KEY}|{_HEX_KEY})$") & (
            model.log_likelihood_ratio(token) >= threshold
        )

    def find_all_spans(text: Column) -> Column:
        return F.concat(
            _find_match_spans(text, ASSIGN, _ASSIGNMENT, has_long_value),
            _find_match_spans(text, ACCESS, _ACCESS_KEY, lambda _: F.lit(True)),
            _find_match_spans(text, HEX, _HEX_KEY, lambda _: F.lit(True)),
            _find_match_spans(text, RANDOM, _LONG_TOKEN, is_random_token),
        )

    def with_kind_name(span: Column) -> Column:
        kind = F.lit(list(KINDS))[span["kind"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return documents.withColumn(
        "secrets",
        F.transform(
            F.sort_array(let(null_to_empty("text"), find_all_spans)), with_kind_name
        ),
    )


def _find_match_spans(
    text: Column, kind: str, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of matches that satisfy ``predicate``, computing offsets from the match and gap lengths."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )

        def build_span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            fields = F.struct(
                start.alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
            )
            return F.when(predicate(match), fields)

        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.exists(matches, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _transition_indices(token: Column) -> Column:
    """Return the transition table index of each bigram whose characters are both in the alphabet."""

    def to_bigram_indices(codes: Column) -> Column:
        indices = F.transform(
            codes, lambda code, i: F.get(codes, i - 1) * len(_ALPHABET) + code
        )
        return F.filter(indices, lambda index: index.isNotNull())

    positions = F.transform(
        F.split(token, ""), lambda character: F.position(character, F.lit(_ALPHABET))
    )
    return let(
        F.transform(positions, lambda position: F.when(position > 0, position - 1)),
        to_bigram_indices,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed probability of each character given the previous one, in transition table order."""
    probabilities = []
    for first_class in _CHARACTER_CLASSES:
        class_counts = {
            group: 1 + sum(counts[a, b] for a in first_class for b in group)
            for group in _CHARACTER_CLASSES
        }
        backoff_probs = {
            b: class_counts[group] / sum(class_counts.values()) / len(group)
            for group in _CHARACTER_CLASSES
            for b in group
        }
        for first in first_class:
            total_count = sum(counts[first, second] for second in _ALPHABET)
            for second in _ALPHABET:
                bigram_prob = (counts[first, second] + backoff_probs[second]) / (
                    total_count + 1
                )
                probabilities.append(
                    (1 - _CLASS_WEIGHT) * bigram_prob
                    + _CLASS_WEIGHT * backoff_probs[second]
                )
    return probabilities
