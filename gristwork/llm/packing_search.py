"""A grouping genetic algorithm for bin packing (Falkenauer 1996), using an island model with ring migration of elites.

Pieces of equal length are interchangeable, so a gene is a bin pattern plus the number of bins that use it. A plan of a
few thousand genes therefore covers a corpus of any size. Every island solves the whole problem, so partition
boundaries do not restrict which pieces can share a bin.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gristwork.workspace import repartition_by_keys

# A Bin is a pattern of piece lengths in descending order. A Plan maps each pattern to its number of bins.
Bin = tuple[int, ...]
Plan = Counter[Bin]

_POPULATION_SCHEMA = "island long, rank long, n_bins long, looseness double, bins array<array<long>>, counts array<long>"


def _add_to_bin(pattern: Bin, *lengths: int) -> Bin:
    return tuple(sorted(pattern + lengths, reverse=True))


@dataclass(frozen=True)
class Demand:
    """A bin packing instance: ``counts[length]`` is the number of pieces of each length, up to the bin capacity."""

    counts: tuple[int, ...]

    @property
    def capacity(self) -> int:
        return len(self.counts) - 1

    def fewest_bins(self) -> int:
        """Return a lower bound on the bin count, from total tokens and the number of pieces over half the capacity."""
        tokens = sum(length * count for length, count in enumerate(self.counts))
        return max(
            -(-tokens // self.capacity), sum(self.counts[self.capacity // 2 + 1 :])
        )

    def cost(self, plan: Plan) -> tuple[int, float]:
        """Score a plan by bin count. Ties favor uneven fill, which makes the emptiest bin easier to eliminate."""
        return plan.total(), -sum(
            count * (sum(pattern) / self.capacity) ** 2
            for pattern, count in plan.items()
        )

    def best_fit(self, plan: Plan, unassigned: Iterable[int]) -> Plan:
        """Add the unassigned pieces to ``plan`` by best-fit decreasing, updating identical bins in bulk."""
        open_bins = sorted(
            (self.capacity - sum(pattern), pattern)
            for pattern in plan
            if sum(pattern) < self.capacity
        )
        for length, remaining in reversed(list(enumerate(unassigned))):
            while remaining:
                index = bisect_left(open_bins, (length,))
                free_space, pattern = (
                    open_bins[index] if index < len(open_bins) else (self.capacity, ())
                )
                per_bin = min(free_space // length, remaining)
                count = (
                    min(remaining // per_bin, plan[pattern])
                    if pattern
                    else remaining // per_bin
                )
                if pattern:
                    plan[pattern] -= count
                    if not plan[pattern]:
                        del plan[pattern], open_bins[index]
                new_pattern = _add_to_bin(pattern, *[length] * per_bin)
                if new_pattern not in plan:
                    insort(open_bins, (free_space - per_bin * length, new_pattern))
                plan[new_pattern] += count
                remaining -= count * per_bin
        return plan

    def _full_bin(
        self, longest: int, unassigned: np.ndarray, rng: np.random.Generator
    ) -> Bin | None:
        """Try to exactly fill a bin containing ``longest``, sampling unassigned lengths weighted by their counts."""
        pattern = (longest,)
        free_space = self.capacity - longest
        unassigned = unassigned.astype(np.float64)
        unassigned[longest] -= 1
        while free_space and not unassigned[free_space]:
            pair_weights = unassigned[: free_space + 1] * unassigned[free_space::-1]
            cum_weights = np.cumsum(
                pair_weights
                if pair_weights.any()
                else unassigned[: free_space // 2 + 1]
            )
            if not cum_weights[-1]:
                return None
            length = int(
                cum_weights.searchsorted(rng.random() * cum_weights[-1], "right")
            )
            pattern = _add_to_bin(pattern, length)
            free_space = free_space - length
            unassigned[length] -= 1
        return _add_to_bin(pattern, free_space) if free_space else pattern

    def refill(
        self, plan: Plan, unassigned: Iterable[int], rng: np.random.Generator
    ) -> Plan:
        """Pack unassigned pieces into full bins by randomized search, then place the rest by best fit."""
        unassigned = np.array(unassigned, np.int64)
        for longest in np.flatnonzero(unassigned)[::-1].tolist():
            while unassigned[longest] and (
                pattern := self._full_bin(longest, unassigned, rng)
            ):
                count = int(
                    min(
                        unassigned[length] // pattern.count(length)
                        for length in set(pattern)
                    )
                )
                plan[pattern] += count
                np.subtract.at(unassigned, list(pattern), count)
        return self.best_fit(plan, unassigned.tolist())

    def adopt(self, genes: Iterable[tuple[Bin, int]]) -> tuple[Plan, list[int]]:
        """Apply ``genes`` in order, skipping bins that would reuse a piece. Return the plan and unassigned counts."""
        plan, unassigned = Counter(), list(self.counts)
        for pattern, count in genes:
            count = min(
                count,
                *(
                    unassigned[length] // pattern.count(length)
                    for length in set(pattern)
                ),
            )
            if count:
                plan[pattern] += count
                for length in pattern:
                    unassigned[length] -= count
        return plan, unassigned

    def crossover(self, receiver: Plan, donor: Plan, rng: np.random.Generator) -> Plan:
        """Inject a slice of the donor's well-filled bins, drop conflicting bins, and best-fit the displaced pieces."""
        mean_fill = (
            sum(sum(pattern) * count for pattern, count in donor.items())
            // donor.total()
        )
        candidates = sorted(gene for gene in donor.items() if sum(gene[0]) >= mean_fill)
        start = rng.integers(len(candidates))
        injected = candidates[start : start + int(len(candidates) ** rng.random())]
        return self.best_fit(*self.adopt(injected + _sort_bins_by_fill(receiver)))

    def mutate(self, plan: Plan, rng: np.random.Generator) -> Plan:
        """Remove the emptiest bins and a few random others, then repack their pieces."""
        genes = _sort_bins_by_fill(plan)
        fullest_genes = genes[: -int(len(genes) ** rng.uniform(0, 0.8))]
        keep_mask = rng.random(len(fullest_genes)) > rng.uniform(0, 0.1) + 1 / len(
            genes
        )
        return self.refill(
            *self.adopt(gene for gene, keep in zip(fullest_genes, keep_mask) if keep),
            rng,
        )


def _sort_bins_by_fill(plan: Plan) -> list[tuple[Bin, int]]:
    return sorted(plan.items(), key=lambda gene: -sum(gene[0]))


def _build_plan(bins: Iterable[Iterable[int]], counts: Iterable[int]) -> Plan:
    return Counter(dict(zip(map(tuple, bins), counts)))


@dataclass(frozen=True)
class IslandSearch:
    """Island-model search: per epoch, each island breeds ``children`` and migrates its best plan to the next island."""

    islands: int = 6
    population: int = 6
    epochs: int = 3
    children: int = 12
    seed: int = 0

    def evolve(
        self, demand: Demand, plans: list[Plan], rng: np.random.Generator
    ) -> list[Plan]:
        """Fill one island's population and evolve it for an epoch. The best plan always survives and is returned first."""
        plans = plans + [
            demand.refill(Counter(), demand.counts, rng)
            for _ in range(self.population - len(plans))
        ]
        by_cost = {demand.cost(plan): plan for plan in plans}
        for _ in range(self.children):
            ranked = sorted(by_cost)[: self.population]
            if ranked[0][0] == demand.fewest_bins():
                break
            receiver, donor = (
                by_cost[ranked[rank]]
                for rank in rng.integers(len(ranked), size=(2, 2)).min(axis=1)
            )
            child = demand.crossover(receiver, donor, rng)
            by_cost |= {
                demand.cost(plan): plan for plan in (child, demand.mutate(child, rng))
            }
        return [by_cost[cost] for cost in sorted(by_cost)[: self.population]]

    def _epoch(self, demand: Demand, epoch: int):
        def evolve_island(table: pa.Table) -> pa.Table:
            island = table["island"][0].as_py()
            genomes = sorted(
                zip(table["bins"].to_pylist(), table["counts"].to_pylist())
            )
            plans = [
                demand.best_fit(*demand.adopt(_build_plan(*genome).items()))
                for genome in genomes
            ]
            plans = self.evolve(
                demand, plans, np.random.default_rng([self.seed, epoch, island])
            )
            n_bins, fill_costs = zip(*map(demand.cost, plans))
            ranking_cols = {
                "island": [island] * len(plans),
                "rank": range(len(plans)),
                "n_bins": n_bins,
            }
            gene_cols = {
                "bins": [list(plan) for plan in plans],
                "counts": [list(plan.values()) for plan in plans],
            }
            return pa.table({**ranking_cols, "looseness": fill_costs, **gene_cols})

        return evolve_island

    def best_plan(self, spark: SparkSession, demand: Demand) -> Plan:
        """Return the best plan found. It is never worse than best-fit decreasing and is deterministic across clusters."""
        if not any(demand.counts):
            return Counter()
        # Islands complete each plan by best fit, so an empty plan seeds them with the best-fit decreasing solution.
        empty_plan = {
            "bins": F.array().cast("array<array<long>>"),
            "counts": F.array().cast("array<long>"),
        }
        plans = (
            spark.range(0, self.islands, numPartitions=1)
            .toDF("island")
            .withColumns(empty_plan)
        )
        island = F.col("island")
        destinations = F.when(
            F.col("rank") == 0, F.array(island, (island + 1) % self.islands)
        ).otherwise(F.array(island))
        for epoch in range(self.epochs):
            plans = (
                repartition_by_keys(plans, "island")
                .groupBy("island")
                .applyInArrow(self._epoch(demand, epoch), _POPULATION_SCHEMA)
            )
            plans = plans.withColumn("island", F.explode(destinations))
        return _build_plan(
            *plans.orderBy("n_bins", "looseness", "bins", "counts")
            .select("bins", "counts")
            .first()
        )
