"""Sample a corpus to match target proportions of sources, languages and topics jointly.

Tokens are summed per *cell*, a combination of one value from each target column. Iterative
proportional fitting (IPF, or raking; Deming and Stephan, 1940) rescales the cells until each
column's marginal totals match its targets. The ratio of a cell's fitted to available tokens is the
sampling probability of its documents.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_SHARE = 0.5
MAX_CELLS = 500_000
MAX_PASSES = 2_000
TOLERANCE = 1e-6

# Either a weight per value, or a smoothing exponent applied to the observed proportions: 1
# preserves the distribution, and 0 makes it uniform.
Target = Mapping[object, float] | float

_MAX_SCALE_FACTOR = 1e12


class UnreachableMixWarning(UserWarning):
    """The targets of different columns conflict and can only be partially met."""


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`fit_mixture`: a sampling ``probability`` per cell of ``columns``.

    The cell table is broadcast, so documents are never shuffled. The random draw depends only on
    ``doc_id`` and ``seed``, so it is deterministic across duplicate rows and task retries. Rows in
    cells not seen during fitting have probability 0.
    """

    columns: list[str]
    cells: pa.Table

    def draw(self, df: DataFrame, seed: int = 0) -> DataFrame:
        """Add ``probability`` and ``sampled`` columns to ``df``, overwriting any existing ones."""
        join_key = F.struct(*self.columns)
        cells_df = df.sparkSession.createDataFrame(self.cells)
        lookup = cells_df.select(
            join_key.alias("_cell"), F.col("probability").alias("_probability")
        )
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64("doc_id", F.lit(seed)), 11
        ) / float(2**53)
        return (
            df.join(F.broadcast(lookup), join_key == lookup["_cell"], "left")
            .withColumn("probability", F.zeroifnull(lookup["_probability"]))
            .withColumn("sampled", uniform_draw < F.col("probability"))
            .drop(lookup["_cell"], lookup["_probability"])
        )

    def sample(self, docs: DataFrame, seed: int = 0, **derived: Column) -> DataFrame:
        """Return the sampled rows unchanged. ``derived`` supplies columns missing from ``docs``."""
        target_cols = (
            derived.get(name, F.col(name)).alias(name) for name in self.columns
        )
        packed_df = docs.select("doc_id", *target_cols, F.struct("*").alias("_row"))
        return self.draw(packed_df, seed).filter("sampled").select("_row.*")


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TOKEN_SHARE,
    max_cells: int = MAX_CELLS,
) -> Mixture:
    """Fit sampling probabilities so that ``n_tokens`` totals match the per-column ``targets``.

    In expectation, a sample contains ``token_share`` of all tokens, distributed according to
    ``targets``. Documents are never upsampled: a value with too few tokens is included in full, and
    the shortfall is redistributed proportionally. Values missing from a mapping have weight 0.
    Conflicting targets emit an :class:`UnreachableMixWarning`, and the first column takes
    precedence.

    Null is treated as a regular value, and null or negative ``n_tokens`` count as 0; cells with no
    tokens are still fitted. Other columns are ignored. Only the cell table is collected to the
    driver, and ``ValueError`` is raised if it has more than ``max_cells`` rows.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "give at least one target, and a token_share above 0 and up to 1"
        )
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).cast("double").alias("n_tokens")
    cells = (
        docs.groupBy(*targets)
        .agg(token_sum)
        .orderBy(*targets)
        .limit(max_cells + 1)
        .toArrow()
    )
    if len(cells) > max_cells:
        raise ValueError(f"{', '.join(targets)} combine in more than {max_cells} ways")
    probabilities = calibrate(cells, targets, token_share)
    return Mixture(list(targets), cells.append_column("probability", [probabilities]))


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = TOKEN_SHARE,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return ``doc_id``, the target columns, ``n_tokens``, ``probability`` and ``sampled``.

    Calls :func:`fit_mixture` on all rows and then applies the result, so ``docs`` is scanned twice.
    """
    df = docs.select("doc_id", *targets, "n_tokens")
    return fit_mixture(df, targets, token_share, max_cells).draw(df, seed)


def calibrate(
    cells: pa.Table, targets: Mapping[str, Target], token_share: float
) -> np.ndarray:
    """Compute each cell's sampling probability from its ``n_tokens`` and target columns."""
    tokens = cells["n_tokens"].to_numpy()
    budget = token_share * tokens.sum()
    encoded_targets = [
        _resolve_target_weights(cells[column], tokens, target)
        for column, target in targets.items()
    ]
    is_eligible = np.all(
        [weights[codes] > 0 for codes, weights in encoded_targets], axis=0
    )
    marginals = [
        (
            codes,
            _allocate_budget(weights, np.bincount(codes, tokens * is_eligible), budget),
        )
        for codes, weights in reversed(encoded_targets)
    ]
    scale_factors = token_share * is_eligible
    for _ in range(MAX_PASSES):
        max_error = 0.0
        for codes, target_totals in marginals:
            totals = np.bincount(codes, tokens * np.minimum(scale_factors, 1))
            max_error = max(max_error, np.abs(totals - target_totals).max(initial=0))
            ratio = np.divide(
                target_totals, totals, out=np.ones_like(target_totals), where=totals > 0
            )
            scale_factors = np.minimum(scale_factors * ratio[codes], _MAX_SCALE_FACTOR)
        if max_error <= TOLERANCE * budget:
            break
    else:
        warnings.warn(
            f"a target is missed by {max_error:.0f} tokens", UnreachableMixWarning, 2
        )
    return np.minimum(scale_factors, 1)


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], other: str
) -> Column:
    """Return the first topic with a keyword in the text, or ``other``. For unlabelled corpora."""
    topic_matches = (
        F.when(reduce(or_, (F.contains(text, F.lit(word)) for word in words)), topic)
        for topic, words in keywords.items()
    )
    return F.coalesce(*topic_matches, F.lit(other))


def _resolve_target_weights(
    column: pa.ChunkedArray, tokens: np.ndarray, target: Target
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``column`` and return each cell's code and each code's weight."""
    encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
    codes = encoded.indices.to_numpy()
    if isinstance(target, Mapping):
        categories = encoded.dictionary.to_pylist()
        return codes, np.array(
            [target.get(category, 0) for category in categories], float
        )
    return codes, np.maximum(np.bincount(codes, tokens), 1.0) ** target


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` in proportion to ``weights``, capping each share at ``available``."""
    allocation = available.astype(float)
    is_active = weights > 0
    while is_active.any():
        shares = (
            weights * (budget - allocation[~is_active].sum()) / weights[is_active].sum()
        )
        exceeds_available = is_active & (shares > available)
        if not exceeds_available.any():
            return np.where(is_active, shares, allocation)
        is_active &= ~exceeds_available
    return allocation
