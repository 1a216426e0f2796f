"""An exact Hamming self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

The bits form a ring of m segments. If two fingerprints differ in at most d bits, there is a start position from
which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1 the first segment of
that chain matches exactly, which puts both in the same bucket; the longer chains then prune the bucket's candidates
before the full Hamming check.

Oversized buckets are split without losing matches: if a chain differs in at most b bits, at least one of any b + 1
parts of its unfixed bits matches exactly. Splitting does little for dense clusters of near-duplicates, so buckets that
remain oversized are divided into tiles and compared tile pair by tile pair. No task holds more than about twice
`bucket_limit` members of one bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
)

from rosterflow.llm.tasks import map_batches, slices_by_size
from rosterflow.operators.joins import SideTable, lookup_join
from rosterflow.operators.partitioning import spread
from rosterflow.storage.scratch import materialize

BITS = 64
BUCKET_LIMIT = 1024
_CHUNK_FINGERPRINTS = 1 << 16

# A bucket is keyed by its chains' start segment, a mask of its fixed bits (`settled`), and the values of those bits.
_BUCKET_KEYS = ["start", "settled", "value"]


@dataclass(frozen=True)
class Ring:
    max_distance: int

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def chain_bits(self, start: int, length: int) -> np.ndarray:
        bits = np.arange(BITS)
        return bits[(bits * self.segments // BITS - start) % self.segments < length]

    def split(self, start: int, fixed_mask: int, length: int) -> list[int]:
        """Return wider masks. Two fingerprints match under at least one if their chain of `length` is within budget."""
        unfixed_bits = [
            bit
            for bit in self.chain_bits(start, length).tolist()
            if not fixed_mask >> bit & 1
        ]
        return [
            fixed_mask | _bitmask(part)
            for part in np.array_split(unfixed_bits, self.budget(length) + 1)
        ]

    def chain_checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start, distance budget) for increasing chain lengths. The last is the full Hamming check."""
        starts = range(self.segments)
        return [
            (
                np.array(
                    [_bitmask(self.chain_bits(start, length)) for start in starts]
                ),
                self.budget(length),
            )
            for length in range(2, self.segments + 1)
        ]


def _bitmask(bits: np.ndarray) -> int:
    """Return a signed 64-bit integer with the given bit positions set."""
    return int(np.bitwise_or.reduce(np.int64(1) << bits.astype(np.int64)))


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance` bits.

    The `fingerprint` column must be distinct and cheap to read twice. Each task emits fewer edges than it has members.
    """
    if not 0 <= max_distance < BITS or bucket_limit < 1:
        raise ValueError(
            f"max_distance must be from 0 to {BITS - 1}, and bucket_limit positive"
        )
    ring = Ring(max_distance)
    keys = [*_BUCKET_KEYS, "tile_pair"]
    members = spread(
        reduce(
            DataFrame.unionByName, _bounded_buckets(fingerprints, ring, bucket_limit)
        ),
        *keys,
    )
    buckets = (
        members.groupBy(*keys)
        .agg(collect_list("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slices_by_size(
                batch["members"].value_lengths().to_numpy(), _CHUNK_FINGERPRINTS
            ):
                yield _spanning_forest(batch[chunk], ring)

    return map_batches(
        buckets.select("start", "members"), find_edges, "a bigint, b bigint"
    )


def _bounded_buckets(
    fingerprints: DataFrame, ring: Ring, limit: int
) -> Iterator[DataFrame]:
    """For each successive chain length, yield the members of the buckets that are not worth splitting further."""
    segment_masks = array(
        *(
            lit(ring.split(start, 0, 1)[0]).cast("long")
            for start in range(ring.segments)
        )
    )
    members = fingerprints.select(
        "fingerprint", posexplode(segment_masks).alias("start", "settled")
    )
    for length in count(2):
        members = members.withColumn("value", expr("fingerprint & settled"))
        tile_counts = members.groupBy(*_BUCKET_KEYS).agg(
            ceil(F.count("*") / limit).alias("tiles")
        )
        oversized = SideTable.of(tile_counts.filter("tiles > 1"))
        # Tiling replicates a member once per tile, whereas splitting replicates it once per part.
        should_split = (col("tiles") > 2 * (ring.budget(length) + 1)) & lit(
            length <= ring.segments
        )
        yield _replicate_for_tile_pairs(
            lookup_join(members, oversized.for_join, _BUCKET_KEYS, "left")
            .fillna(1, ["tiles"])
            .filter(~should_split)
        )
        if oversized.rows.filter(should_split).isEmpty():
            return
        splits = SideTable.of(
            _with_splits(
                oversized.rows.filter(should_split).drop("tiles"), ring, length
            )
        )
        members_to_split = lookup_join(members, splits.for_join, _BUCKET_KEYS)
        members = materialize(
            members_to_split.select(
                "fingerprint", "start", explode("splits").alias("settled")
            )
        )


def _replicate_for_tile_pairs(members: DataFrame) -> DataFrame:
    """Emit each member once for every other tile in its bucket, or just once if the bucket has a single tile."""
    return (
        members.withColumn("tile", expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("other", expr("explode(sequence(0, tiles - 1))"))
        .filter("other != tile OR tiles = 1")
        .selectExpr(
            *_BUCKET_KEYS,
            "least(tile, other) * tiles + greatest(tile, other) AS tile_pair",
            "fingerprint",
        )
    )


def _with_splits(buckets: DataFrame, ring: Ring, length: int) -> DataFrame:
    def add_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            splits = [
                ring.split(bucket["start"], bucket["settled"], length)
                for bucket in batch.to_pylist()
            ]
            yield batch.append_column("splits", pa.array(splits, pa.list_(pa.int64())))

    return map_batches(
        buckets,
        add_splits,
        "start int, settled bigint, value bigint, splits array<bigint>",
    )


def _spanning_forest(buckets: pa.RecordBatch, ring: Ring) -> pa.RecordBatch:
    """Link fingerprints to their component's root, comparing members at offsets 1, 2, 3... in all buckets at once."""
    sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy()
    starts = np.repeat(buckets["start"].to_numpy(), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    checks = ring.chain_checks()
    active = np.arange(len(members))
    for offset in range(1, sizes.max()):
        candidates = active = active[active + offset < bucket_ends[active]]
        for masks, budget in checks:
            diff_bits = (members[candidates] ^ members[candidates + offset]) & masks[
                starts[candidates]
            ]
            candidates = candidates[
                np.bitwise_count(diff_bits.view(np.uint64)) <= budget
            ]
        _union_sets(roots, nodes[candidates], nodes[candidates + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so that every node points to the lowest node in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
