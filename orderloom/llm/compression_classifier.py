"""Score text quality by comparing compression under two Zstandard dictionaries, trained on good and on bad text.

The margin of a text is the difference of its two compressed sizes divided by their sum. A logistic model, fitted on
labelled texts held out from dictionary training (Platt scaling), converts it to the probability that the text is
good. A text that repeats a few good words compresses to almost nothing under either dictionary, so the model also
uses the space saving (the fraction of bytes removed by compression) as a feature.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import null_to_empty

_COMPRESSION_LEVEL = 3
_FOLDS = 4
# Texts are compressed in passages; otherwise a long text's own history would outweigh the dictionary.
_PASSAGE_BYTES = 2048
_MIN_PASSAGES = 16
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries, and the logistic model's weights for the margin, space saving and intercept."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return _logistic(_compute_features(self.good, self.bad, texts) @ self.weights)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 1500,
    bytes_per_label: int = 4 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
) -> CompressionModel:
    """Fit the classifier from ``labels``, which has columns ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Training uses a deterministic sample of at most ``rows_per_label`` whole texts and ``bytes_per_label`` bytes per
    class, reweighted to match the overall class distribution. Labels that are null or have no document are ignored,
    and duplicates count once. If either class has no text, every score is the smoothed fraction of good labels.
    """
    labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    counts = dict(labels.distinct().groupBy("quality").count().collect())
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    sample = _sample_training_texts(
        documents, labels.distinct(), rows_per_label, bytes_per_label
    ).collect()
    good_texts, bad_texts = (
        [row.text.encode() for row in sorted(sample) if row.quality == label]
        for label in (1, 0)
    )
    if not (any(good_texts) and any(bad_texts)):
        return CompressionModel(
            b"", b"", (0.0, 0.0, float(np.log(prior / (1 - prior))))
        )

    good_features, bad_features = [], []
    for fold in range(_FOLDS):
        train_sets = [
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in (good_texts, bad_texts)
        ]
        dictionaries = [
            _train_dictionary(texts, dictionary_bytes) for texts in train_sets
        ]
        good_features.extend(_compute_features(*dictionaries, good_texts[fold::_FOLDS]))
        bad_features.extend(_compute_features(*dictionaries, bad_texts[fold::_FOLDS]))
    weights = _fit_platt_scaling(good_features, bad_features, prior)
    return CompressionModel(
        _train_dictionary(good_texts, dictionary_bytes),
        _train_dictionary(bad_texts, dictionary_bytes),
        weights,
    )


def score_documents(documents: DataFrame, model: CompressionModel) -> DataFrame:
    """Add a ``score`` column with the probability, from 0 to 1, that the text is good.

    The score depends only on the full text, so duplicate rows score the same and nulls in other columns have no
    effect. A null or empty text has a margin of 0 and a space saving of 1. Empty input produces empty output. An
    existing ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(text.as_py() for text in texts))

    return documents.withColumn("score", score(null_to_empty("text").cast("binary")))


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    sample_key = F.xxhash64("doc_id")
    good, bad = (
        labels.filter(F.col("quality") == label)
        .orderBy(sample_key)
        .limit(rows_per_label)
        for label in (1, 0)
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(good.union(bad)), "doc_id"
    )
    window = (
        Window.partitionBy("quality")
        .orderBy(sample_key, "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.filter(F.octet_length("text") <= bytes_per_label)
        .withColumn("bytes_so_far", F.sum(F.octet_length("text")).over(window))
        .filter(F.col("bytes_so_far") <= bytes_per_label)
        .select("quality", "bytes_so_far", "text")
    )


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw content if there is too little to train on."""
    content = b"\n".join(texts)
    if len(content) <= max(size, _MIN_PASSAGES * _PASSAGE_BYTES):
        return content
    return zstandard.train_dictionary(
        size, _split_passages(content), k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _split_passages(text: bytes) -> list[bytes]:
    return [
        text[start : start + _PASSAGE_BYTES]
        for start in range(0, len(text), _PASSAGE_BYTES)
    ]


def _compute_features(
    good_dictionary: bytes, bad_dictionary: bytes, texts: Iterable[bytes]
) -> np.ndarray:
    """Return one feature row per text: its margin, its space saving and a constant 1 for the intercept."""
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (good_dictionary, bad_dictionary)
    ]
    rows = []
    for text in texts:
        good_size, bad_size = (
            sum(len(compressor.compress(passage)) for passage in _split_passages(text))
            for compressor in compressors
        )
        margin = (bad_size - good_size) / (bad_size + good_size) if text else 0.0
        space_saving = (
            max(0.0, 1 - min(good_size, bad_size) / len(text)) if text else 1.0
        )
        rows.append((margin, space_saving, 1.0))
    return np.array(rows).reshape(-1, 3)


def _fit_platt_scaling(
    positives: Sequence[np.ndarray], negatives: Sequence[np.ndarray], prior: float
) -> tuple[float, ...]:
    """Fit logistic weights by damped Newton steps. Label smoothing keeps them finite when the classes are separable."""
    class_sizes = [len(positives), len(negatives)]
    features = np.array([*positives, *negatives])
    targets = np.repeat(
        [(len(positives) + 1) / (len(positives) + 2), 1 / (len(negatives) + 2)],
        class_sizes,
    )
    sample_weights = np.repeat(
        [prior / len(positives), (1 - prior) / len(negatives)], class_sizes
    )
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(features @ weights)
        hessian = (
            features.T * (sample_weights * probs * (1 - probs))
        ) @ features + 1e-9 * np.eye(len(weights))
        weights += (
            np.linalg.solve(hessian, features.T @ (sample_weights * (targets - probs)))
            / 2
        )
    return tuple(weights.tolist())


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
