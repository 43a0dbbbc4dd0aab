"""Task-local part of the metric-space join: pivot selection, Voronoi partitioning and windows.

Jaccard distance is a metric. If x and y are within `radius` of each other and y's nearest pivot is
p, the triangle inequality gives d(x, p) <= d(x, nearest pivot of x) + 2 * radius. So x is replicated
to p's region only within that window (Jacox and Samet, 2008; Das Sarma, He and Chaudhuri, 2014).

Members are replicated only to earlier regions, and the replicas are tagged. Two members that share
a tag are compared in another region, so each link is found exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tickloom.llm.duplicates import build_link_report
from tickloom.llm.jaccard.shingles import mark_run_starts
from tickloom.operators.components import merge_labels

PIVOT_SAMPLE_SIZE = 32
LEAF_MEMBERS = 8
# A split is worthwhile only if its subregions contain at most this fraction of the parent's pairs.
MAX_PAIR_SHARE = 0.75
_MATRIX_COLUMNS = 4096
_ROUNDING_TOLERANCE = 1e-9


class RegionMember(NamedTuple):
    """A shingle set assigned to a region, representing `copies` documents."""

    id: int
    copies: int
    shingles: np.ndarray
    tags: list[int]

    def tagged(self, tag: int) -> RegionMember:
        return self._replace(tags=[*self.tags, tag])


def to_region_members(rows: pa.RecordBatch | pa.Table) -> list[RegionMember]:
    ids, copies, tags = (rows[name].to_pylist() for name in ("id", "copies", "tags"))
    return list(
        map(
            RegionMember,
            ids,
            copies,
            [row.values.to_numpy() for row in rows["shingles"]],
            tags,
        )
    )


def make_subregion_id(region: int, key: int | str) -> int:
    return xxh3_64_intdigest(f"{region}/{key}".encode()) - (1 << 63)


@dataclass(frozen=True)
class JaccardSpace:
    """Metric space of sets under Jaccard distance, linking pairs with similarity >= `threshold`."""

    threshold: Fraction

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)

    @property
    def reach(self) -> float:
        """Radius of a pivot's region. Members farther from every pivot form the outer region."""
        return float(self.threshold / 2)

    def are_linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def choose_pivots(self, sample: Sequence[RegionMember]) -> list[RegionMember]:
        """Greedily select the most central sample members that are more than `reach` apart."""
        intersection, union = _compute_pairwise_overlaps(
            [member.shingles for member in sample]
        )
        distances = 1 - intersection / union
        pivot_indices = []
        for idx in np.argsort(distances.sum(axis=1).round(6), kind="stable"):
            if (distances[idx, pivot_indices] > self.reach).all():
                pivot_indices.append(idx)
        return [sample[idx] for idx in pivot_indices]

    def divide(
        self,
        region: int,
        members: Sequence[RegionMember],
        pivots: Sequence[RegionMember],
    ) -> dict[int, list[RegionMember]]:
        """Split members into one subregion per pivot plus an outer one, keyed by subregion id."""
        intersection, union = _compute_pivot_overlaps(members, pivots)
        distances = 1 - intersection / union
        region_distances = np.column_stack(
            [distances, np.full(len(members), self.reach)]
        )
        assignments = region_distances.argmin(axis=1)
        window = (
            np.minimum(region_distances.min(axis=1) + self.radius, self.reach)
            + self.radius
            + _ROUNDING_TOLERANCE
        )
        subregions = {}
        for idx in range(len(pivots) + 1):
            subregion_id = make_subregion_id(region, idx)
            replica_rows = np.flatnonzero(
                (assignments > idx) & (region_distances[:, idx] <= window)
            )
            subregions[subregion_id] = [
                members[row] for row in np.flatnonzero(assignments == idx)
            ]
            subregions[subregion_id] += [
                members[row].tagged(subregion_id) for row in replica_rows
            ]
        return subregions

    def cliques(
        self, members: Sequence[RegionMember], sample: Sequence[RegionMember]
    ) -> dict[int, int]:
        """Map the id of each member linked to the sample to the first sampled id in its component."""
        adjacency = self.are_linked(
            *_compute_pairwise_overlaps([member.shingles for member in sample])
        )
        labels = merge_labels(np.arange(len(sample)), *np.nonzero(adjacency))
        links = np.argwhere(self.are_linked(*_compute_pivot_overlaps(members, sample)))
        # If a member links to several components, the largest in the sample sorts last and is kept.
        links = links[
            np.argsort(np.bincount(labels)[labels[links[:, 1]]], kind="stable")
        ]
        return {
            members[row].id: sample[labels[sample_idx]].id for row, sample_idx in links
        }

    def join(
        self, region: int, members: Sequence[RegionMember]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a region's link reports, splitting recursively while that prunes enough pairs."""
        if len(members) > LEAF_MEMBERS:
            sample = sorted(
                members, key=lambda member: make_subregion_id(region, member.id)
            )[:PIVOT_SAMPLE_SIZE]
            subregions = self.divide(region, members, self.choose_pivots(sample))
            if (
                sum(len(subregion) ** 2 for subregion in subregions.values())
                <= MAX_PAIR_SHARE * len(members) ** 2
            ):
                for subregion_id, subregion_members in subregions.items():
                    yield from self.join(subregion_id, subregion_members)
                return
        if len(members) > 1:
            yield self._join_leaf(members)

    def _join_leaf(self, members: Sequence[RegionMember]) -> pa.RecordBatch:
        ids, copies, shingle_sets, tags = zip(*members)
        is_linked = self.are_linked(*_compute_pairwise_overlaps(shingle_sets))
        if any(tags):
            is_linked &= (
                _compute_pairwise_overlaps(
                    [np.array(member_tags, np.int64) for member_tags in tags]
                )[0]
                == 0
            )
        return build_link_report(
            np.array(ids), np.array(copies), *np.nonzero(np.triu(is_linked, 1))
        )


def _compute_pairwise_overlaps(
    sets: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise intersection and union sizes, computed from incidence matrix products."""
    sizes = np.fromiter(map(len, sets), np.int64)
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_run_start = mark_run_starts(values[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_run_start[is_shared].sum(), _MATRIX_COLUMNS):
        low, high = np.searchsorted(columns, [start, start + _MATRIX_COLUMNS])
        incidence = np.zeros((len(sets), columns[high - 1] - start + 1), np.float32)
        incidence[rows[low:high], columns[low:high] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    return intersection, sizes[:, None] + sizes - intersection


def _compute_pivot_overlaps(
    members: Sequence[RegionMember], pivots: Sequence[RegionMember]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of each member with each pivot."""
    sizes = np.array([len(member.shingles) for member in members])
    values = np.concatenate([member.shingles for member in members])
    intersection = np.zeros((len(members), len(pivots)), np.int64)
    for idx, pivot in enumerate(pivots):
        nearest = pivot.shingles.take(
            np.searchsorted(pivot.shingles, values), mode="clip"
        )
        intersection[:, idx] = np.add.reduceat(
            nearest == values, np.cumsum(sizes) - sizes
        )
    return (
        intersection,
        sizes[:, None] + [len(pivot.shingles) for pivot in pivots] - intersection,
    )
