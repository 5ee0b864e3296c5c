"""Corpus sampling that matches target token shares for source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), adjusts one weight per cell (a combination of
levels) until every marginal matches its target. Each weight then becomes the sampling probability for the cell's
documents. Token counts are pre-aggregated per cell before any shuffle, so a dominant source does not cause skew.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import unique_column_name
from orderloom.session import materialize

_CELLS_PER_TASK = 500_000
_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_CELL = 64
_SALTS = 64
_TOPIC_WORD_BYTES = 7


@dataclass(frozen=True)
class FixedShares:
    """Fixed relative shares by level. Unlisted levels get a share of zero; use the empty string for null."""

    by_level: Mapping[str, float]

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the level's unnormalized share."""
        shares = F.create_map(
            *[
                F.lit(item)
                for name, share in self.by_level.items()
                for item in (name, float(share))
            ]
        )
        return F.coalesce(F.try_element_at(shares, level), F.lit(0.0))


@dataclass(frozen=True)
class TemperatureShares:
    """Shares proportional to a power of each level's token count: 1 keeps the corpus distribution and 0 is uniform."""

    exponent: float

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the level's unnormalized share."""
        return F.pow(tokens, self.exponent)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities: ``cells`` has a ``cell`` array (one level per dimension) and its ``probability``.

    ``error`` is the maximum absolute difference between an expected share and its target. It stays above the
    tolerance if the targets conflict or the token budget is infeasible.
    """

    dimensions: tuple[str, ...]
    cells: DataFrame
    cell_bytes: int
    error: float


def vocabulary_topic(text_words: Column, n_topics: int = 8) -> Column:
    """Derive a proxy topic label from a MinHash of the long words, which texts with similar vocabulary tend to share."""
    long_words = F.filter(
        text_words, lambda word: F.octet_length(word) >= _TOPIC_WORD_BYTES
    )
    min_hash = F.array_min(F.transform(long_words, lambda word: F.xxhash64(word)))
    return F.concat(
        F.lit("topic"), F.pmod(F.coalesce(min_hash, F.lit(0)), F.lit(n_topics))
    )


def fit_mixture(
    documents: DataFrame,
    targets: Mapping[str, FixedShares | TemperatureShares],
    token_budget: float | None = None,
    tolerance: float = 1e-4,
    max_iterations: int = 30,
) -> Mixture:
    """Fit sampling probabilities by raking ``n_tokens`` to the ``targets``, which are keyed by column name.

    Without a ``token_budget``, the sample is the largest that meets the targets without repeating a document. With
    one, exhausted cells are sampled in full and the other cells make up the shortfall. The share of a level with no
    tokens is redistributed to the other levels.
    """
    dimensions = tuple(targets)
    tokens = F.greatest(F.col("n_tokens"), F.lit(0))
    cells = materialize(
        documents.groupBy(_cell(dimensions).alias("cell")).agg(
            F.sum(tokens).alias("tokens")
        )
    )
    row_bytes = F.octet_length(F.array_join("cell", "")) + _BYTES_PER_CELL
    n_cells, cell_bytes, total_tokens = cells.agg(
        F.count("*"), F.sum(row_bytes), F.sum("tokens")
    ).first()
    if not total_tokens:
        return Mixture(
            dimensions,
            cells.select("cell", F.lit(0.0).alias("probability")),
            cell_bytes or 0,
            0.0,
        )

    cells = cells.filter(F.col("tokens") > 0).coalesce(
        math.ceil(n_cells / _CELLS_PER_TASK)
    )
    target_tokens = total_tokens if token_budget is None else token_budget
    probability = (
        F.col("weight") if token_budget is None else F.least("weight", F.lit(1.0))
    )
    share = F.coalesce(
        F.try_divide(F.col("tokens") * probability, F.lit(target_tokens)), F.lit(0.0)
    )
    cells = materialize(
        _with_targets(cells, targets).withColumn(
            "weight", F.lit(target_tokens / total_tokens)
        )
    )
    error = math.inf
    for _ in range(max_iterations):
        for axis in range(len(dimensions)):
            cells = _rake_dimension(cells, axis, share)
        cells = materialize(cells)
        previous_error = error
        error = _max_marginal_error(cells, share)
        if error <= tolerance or abs(previous_error - error) <= tolerance / 100:
            break
    if token_budget is None:
        probability = probability / (cells.agg(F.max("weight")).first()[0] or 1.0)
    # Round to mask floating-point differences caused by nondeterministic summation order across tasks.
    return Mixture(
        dimensions,
        cells.select("cell", F.round(probability, 10).alias("probability")),
        cell_bytes,
        error,
    )


def sample_documents(
    documents: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    Sampling hashes the seed and ``doc_id``, or the text when the id is null, so it is deterministic across task
    retries and duplicate rows. A null level is treated as the empty string, and null or negative ``n_tokens`` as
    zero; documents in a cell with no tokens are never selected. Empty input returns an empty DataFrame. Existing
    columns with the same name as an added column are overwritten.
    """
    cell_col, salt_col, probability_col = (
        unique_column_name(documents, name) for name in ("cell", "salt", "chance")
    )
    doc_hash = F.xxhash64(
        F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )
    keyed_documents = documents.withColumn(cell_col, _cell(mixture.dimensions))
    cells = mixture.cells.toDF(cell_col, probability_col)
    if mixture.cell_bytes <= _BROADCAST_BYTES:
        joined = keyed_documents.join(F.broadcast(cells), cell_col, "left")
    else:
        salted_cells = cells.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
        )
        joined = keyed_documents.withColumn(
            salt_col, F.pmod(doc_hash, F.lit(_SALTS))
        ).join(salted_cells, [cell_col, salt_col], "left")
    probability = F.coalesce(probability_col, F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(doc_hash, 11) / 2**53
    return joined.withColumns(
        {"probability": probability, "selected": uniform_draw < probability}
    ).drop(cell_col, salt_col, probability_col)


def mix_documents(
    documents: DataFrame,
    targets: Mapping[str, FixedShares | TemperatureShares],
    token_budget: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``probability`` and ``selected`` to every row by running :func:`fit_mixture`, then :func:`sample_documents`."""
    return sample_documents(
        documents, fit_mixture(documents, targets, token_budget), seed
    )


def _cell(dimensions: tuple[str, ...]) -> Column:
    return F.array(
        *[F.coalesce(F.col(name).cast("string"), F.lit("")) for name in dimensions]
    )


def _with_targets(
    cells: DataFrame, targets: Mapping[str, FixedShares | TemperatureShares]
) -> DataFrame:
    """Add a ``targets`` array with the normalized target share of each of the cell's levels."""
    result = cells.withColumn("targets", F.array().cast("array<double>"))
    for axis, target in enumerate(targets.values()):
        levels = cells.groupBy(F.col("cell")[axis].alias("level")).agg(
            F.sum("tokens").alias("tokens")
        )
        levels = levels.select(
            "level", target.weight(F.col("level"), F.col("tokens")).alias("due")
        )
        total_weight = levels.agg(F.sum("due")).first()[0] or 1.0
        result = (
            result.join(levels, F.col("cell")[axis] == F.col("level"), "left")
            .withColumn(
                "targets", F.array_append("targets", F.col("due") / total_weight)
            )
            .drop("level", "due")
        )
    return result


def _rake_dimension(cells: DataFrame, axis: int, share: Column) -> DataFrame:
    """Scale the weights so that one dimension meets its targets."""
    factor = F.try_divide(F.max(F.col("targets")[axis]), F.sum(share))
    factors = cells.groupBy(F.col("cell")[axis].alias("level")).agg(
        F.coalesce(factor, F.lit(0.0)).alias("factor")
    )
    joined = cells.join(factors, F.col("cell")[axis] == F.col("level"), "left")
    return joined.withColumn("weight", F.col("weight") * F.col("factor")).drop(
        "level", "factor"
    )


def _max_marginal_error(cells: DataFrame, share: Column) -> float:
    level_shares = cells.select(
        F.posexplode("cell").alias("axis", "level"), "targets", share.alias("share")
    )
    abs_error = F.abs(F.sum("share") - F.max(F.col("targets")[F.col("axis")]))
    return (
        level_shares.groupBy("axis", "level")
        .agg(abs_error.alias("gap"))
        .agg(F.max("gap"))
        .first()[0]
    )
