"""Resample a corpus to target token shares by iterative proportional fitting, or raking (Deming and Stephan 1940).

Spark sums tokens per cell, where a cell is one combination of the target columns' levels. Raking finds per-cell
sampling rates that satisfy all marginal targets at once, and each document is sampled at its cell's rate.
If the cell table's measured size is small enough to broadcast, raking runs in NumPy; otherwise it runs on DataFrames.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.functions.names import named
from gristwork.llm.frames import settled, uniform_draw
from gristwork.operators.batches import to_numpy
from gristwork.operators.lookup import Lookup
from gristwork.sources.tables import create_small_df

log = logging.getLogger(__name__)

# Relative token share for each value of a column. In a mapping, the None key covers null and all unlisted values.
# A ``(level, share)`` DataFrame has one row per value, including null, and may be of any size.
Shares = Mapping[str | None, float] | DataFrame

# Raking has converged when no marginal error exceeds this fraction of the budget.
_TOLERANCE = 1e-9
_MOST_SWEEPS = 2000
_CONFLICT = "the target shares conflict; a margin is off by %.3g of the budget"

# Cell weights carry their excess over max_rate between iterations, capped at this factor to prevent overflow.
_MOST_EXCESS = 1e9


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str = "general"
) -> Column:
    """Return the first topic with a keyword in the text (case-sensitive), or ``default`` for no match or null text."""
    topics = (
        F.when(
            reduce(
                or_, (F.contains(text, F.lit(word)) for word in words), F.lit(False)
            ),
            topic,
        )
        for topic, words in keywords.items()
    )
    return F.coalesce(*topics, F.lit(default))


def _token_count() -> Column:
    return F.greatest(F.col("n_tokens").cast("long"), F.lit(0))


def tempered_shares(docs: DataFrame, column: str, exponent: float) -> DataFrame:
    """Compute shares as each value's total ``n_tokens`` raised to ``exponent``: 1 keeps the mix, 0 makes it uniform.

    Returns one ``(level, share)`` row per value that has tokens, including null.
    """
    totals = docs.groupBy(named(column).cast("string").alias("level")).agg(
        F.sum(_token_count()).alias("tokens")
    )
    return totals.filter("tokens > 0").select(
        "level", F.pow("tokens", F.lit(exponent)).alias("share")
    )


def _allocate_budget(
    shares: np.ndarray, supply: np.ndarray, budget: float
) -> np.ndarray:
    """Split the budget in proportion to ``shares``, capping each level at its supply and redistributing the excess."""
    is_capped = supply == 0
    while (uncapped_share := shares[~is_capped].sum()) > 0:
        targets = np.where(
            is_capped,
            supply,
            shares * (budget - supply[is_capped].sum()) / uncapped_share,
        )
        if np.all(targets <= supply):
            return targets
        is_capped |= targets > supply
    return np.where(is_capped, supply, 0)


def rake(
    tokens: np.ndarray,
    margins: Sequence[tuple[np.ndarray, np.ndarray]],
    budget: float,
    max_rate: float,
) -> np.ndarray:
    """Compute each cell's sampling rate. Each margin is a pair of (level index per cell, share per level).

    If the margins cannot all be satisfied, a warning is logged and earlier margins are matched more closely.
    """
    tokens = tokens * np.all([shares[levels] > 0 for levels, shares in margins], axis=0)
    targets = [
        (
            levels,
            _allocate_budget(
                shares, max_rate * np.bincount(levels, tokens, len(shares)), budget
            ),
        )
        for levels, shares in reversed(margins)
    ]
    weights = (tokens > 0).astype(np.float64)
    for _ in range(_MOST_SWEEPS):
        max_error = 0.0
        for levels, target in targets:
            sampled = np.bincount(
                levels, tokens * np.minimum(weights, max_rate), len(target)
            )
            max_error = max(max_error, np.abs(sampled - target).max())
            factors = np.divide(
                target, sampled, out=np.ones(len(target)), where=sampled > 0
            )
            weights = np.minimum(weights * factors[levels], max_rate * _MOST_EXCESS)
        if max_error <= _TOLERANCE * budget:
            break
    else:
        log.warning(_CONFLICT, max_error / budget)
    return np.minimum(weights, max_rate)


def _rake_on_driver(
    cells: DataFrame, keys: Sequence[str], budget: float, max_rate: float
) -> DataFrame:
    """Collect and rake ``cells``, returning ``keys`` and ``rate``. Requires ``tokens`` and a ``<key>_share`` per key."""
    table = cells.toArrow().sort_by([(key, "ascending") for key in keys])
    margins = []
    for key in keys:
        levels = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        _, first_indices = np.unique(levels, return_index=True)
        margins.append((levels, to_numpy(table[f"{key}_share"])[first_indices]))
    rates = rake(
        to_numpy(table["tokens"]).astype(np.float64), margins, budget, max_rate
    )
    records = zip(*(table[key].to_pylist() for key in keys), rates.tolist())
    return create_small_df(
        cells.sparkSession,
        records,
        "".join(f"{key} string, " for key in keys) + "rate double",
    )


def _allocate_budget_distributed(
    cells: DataFrame, key: str, budget: float, max_rate: float
) -> Lookup:
    """Distributed ``_allocate_budget``, returning a ``<key>_goal`` lookup. Only scalar aggregates are collected."""
    totals = F.max(f"{key}_share").alias("share"), (F.sum("tokens") * max_rate).alias(
        "supply"
    )
    levels = settled(cells.groupBy(key).agg(*totals))
    share, supply = F.col("share"), F.col("supply")
    tokens_per_share = 0.0
    while True:
        is_capped = share * tokens_per_share >= supply
        allocated, uncapped_share = levels.agg(
            F.sum(F.when(is_capped, supply)), F.sum(F.when(~is_capped, share))
        ).first()
        required_per_share = (
            (budget - (allocated or 0)) / uncapped_share if uncapped_share else 0.0
        )
        if required_per_share <= tokens_per_share:
            return Lookup(
                levels.select(
                    key, F.least(share * tokens_per_share, supply).alias(f"{key}_goal")
                ),
                key,
            )
        tokens_per_share = required_per_share


def _rake_distributed(
    cells: DataFrame, keys: Sequence[str], budget: float, max_rate: float
) -> DataFrame:
    """Distributed ``_rake_on_driver``, using aggregations and joins to scale to any number of cells."""
    has_shares = reduce(and_, (F.col(f"{key}_share") > 0 for key in keys))
    cells = cells.withColumn("tokens", F.when(has_shares, F.col("tokens")).otherwise(0))
    for targets in [
        _allocate_budget_distributed(cells, key, budget, max_rate) for key in keys
    ]:
        cells = targets.join(cells, keys)
    tokens, weight, target, sampled = map(F.col, ("tokens", "weight", "goal", "drawn"))
    fixed_cols = [*keys, *(f"{key}_goal" for key in keys), "tokens"]
    cells = settled(
        cells.select(*fixed_cols, (tokens > 0).cast("double").alias("weight"))
    )
    rate = F.least(weight, F.lit(max_rate))
    new_weight = F.least(
        weight * F.when(sampled > 0, target / sampled).otherwise(1),
        F.lit(max_rate * _MOST_EXCESS),
    )
    for _ in range(_MOST_SWEEPS):
        max_error = 0.0
        for key in reversed(keys):
            sums = cells.groupBy(key).agg(
                F.max(f"{key}_goal").alias("goal"), F.sum(tokens * rate).alias("drawn")
            )
            margin = Lookup(sums, key, miss=F.max(F.abs(sampled - target)))
            max_error = max(max_error, margin.measures["miss"])
            cells = settled(
                margin.join(cells, keys).select(*fixed_cols, new_weight.alias("weight"))
            )
        if max_error <= _TOLERANCE * budget:
            break
    else:
        log.warning(_CONFLICT, max_error / budget)
    return cells.select(*keys, rate.alias("rate"))


def _level_key(value: Column, shares: Shares) -> Column:
    """Encode a value's level as a non-null string join key, so that null joins like any other level."""
    value = value.cast("string")
    if isinstance(shares, Mapping):
        value = F.when(
            value.isin([level for level in shares if level is not None]), value
        )
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def _with_shares(
    cells: DataFrame, key: str, keys: Sequence[str], shares: Shares
) -> DataFrame:
    """Add a ``<key>_share`` column, defaulting to 0 for levels without a share."""
    if isinstance(shares, Mapping):
        shares = create_small_df(
            cells.sparkSession,
            zip(shares, map(float, shares.values())),
            "level string, share double",
        )
    share_col = f"{key}_share"
    table = shares.select(
        _level_key(F.col("level"), shares).alias(key),
        F.col("share").cast("double").alias(share_col),
    )
    return Lookup(table, key).join(cells, keys).fillna({share_col: 0.0})


def mix_documents(
    docs: DataFrame,
    targets: Mapping[str, Shares],
    budget_share: float,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, the target columns, ``n_tokens``, ``rate`` and ``copies`` for every row of ``docs``.

    In expectation, the sampled ``copies`` contain ``budget_share`` of the total ``n_tokens``, distributed over each
    column according to ``targets``. ``rate`` is a document's expected number of copies, capped at ``max_epochs``; any
    resulting shortfall is redistributed to other levels. Values with no share and cells with no tokens are never sampled.

    Null or negative ``n_tokens`` count as 0. The random draw depends only on ``doc_id`` and ``seed``, so rows with the
    same id (including null) get the same draw. Other columns are ignored. ``docs`` is scanned twice.
    """
    if not targets:
        raise ValueError("the targets must name a column")
    keys = [f"level_{i}" for i in range(len(targets))]
    levels = [
        _level_key(named(column), targets[column]).alias(key)
        for key, column in zip(keys, targets)
    ]

    totals = (
        docs.select(*levels, _token_count().alias("tokens"))
        .groupBy(keys)
        .agg(F.sum("tokens").alias("tokens"))
    )
    for key, shares in zip(keys, targets.values()):
        totals = _with_shares(totals, key, keys, shares)
    cells = Lookup(totals, *keys, tokens=F.sum("tokens"))
    if budget := budget_share * (cells.measures["tokens"] or 0):
        rates = (_rake_on_driver if cells.is_small else _rake_distributed)(
            cells.table, keys, budget, float(max_epochs)
        )
    else:
        rates = cells.table.select(*keys, F.lit(0.0).alias("rate"))

    keyed_docs = docs.select(
        F.struct("doc_id", *map(named, targets), "n_tokens").alias("row"), *levels
    )
    copies = F.ceil(F.col("rate") - uniform_draw("row.doc_id", F.lit(seed)))
    return (
        Lookup(rates, *keys)
        .join(keyed_docs, ["row"], "inner")
        .select("row.*", "rate", copies.alias("copies"))
    )
