"""Exact weighted Jaccard similarity of shingle vectors, and candidate generation within clusters.

Two texts are similar if their *overlap*, the sum of their element-wise minimum weights, is at least
``threshold / (1 + threshold)`` of their combined total weight. For any third text as a centre,

    overlap(x, y) = overlap(x, centre) + overlap(y, centre) - centre's weight + agreement(x, y),

where the agreement is the weight that both add or both lack relative to the centre. Each text thus
has a required agreement (``need``), and two are similar if and only if their agreement is at least
the sum of their requirements. Texts in a cluster share nearly all shingles but few differences, so
a prefix filter on the differences (Chaudhuri, Ganti and Kaushik, 2006) finds the candidate pairs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyhouse.llm.arrays import splitmix64
from tallyhouse.llm.tasks import Batches


class _ShingleVector(NamedTuple):
    """A text's shared shingles in ascending order; ``total`` weight includes those unique to it."""

    shingles: np.ndarray
    weights: np.ndarray
    total: int

    @classmethod
    def of(cls, struct: pa.StructScalar) -> _ShingleVector:
        shingles = np.frombuffer(struct["shingles"].as_buffer(), np.uint64)
        weights = np.frombuffer(struct["weights"].as_buffer(), np.int64)
        return cls(shingles, weights, struct["total"].as_py())

    def surplus(self, other: _ShingleVector) -> np.ndarray:
        """Return each shingle's weight in excess of its weight in ``other``, floored at zero."""
        indices = np.searchsorted(other.shingles, self.shingles).clip(
            max=len(other.shingles) - 1
        )
        other_weights = other.weights[indices] * (
            other.shingles[indices] == self.shingles
        )
        return (self.weights - other_weights).clip(min=0)

    def overlap(self, other: _ShingleVector) -> int:
        return int((self.weights - self.surplus(other)).sum())

    def similarity(self, other: _ShingleVector) -> float:
        """Return the weighted Jaccard similarity: sum of minimum over sum of maximum weights."""
        overlap = self.overlap(other)
        return overlap / (self.total + other.total - overlap)


def similar_pairs(batches: Batches, threshold: float) -> Batches:
    """Yield the ``(node, root)`` pairs whose similarity is at least ``threshold``."""
    for batch in batches:
        pairs = zip(
            map(_ShingleVector.of, batch["node_vector"]),
            map(_ShingleVector.of, batch["root_vector"]),
        )
        is_similar = [node.similarity(root) >= threshold for node, root in pairs]
        yield batch.select(["node", "root"]).filter(pa.array(is_similar, pa.bool_()))


def differences_from_centres(batches: Batches, threshold: float) -> Batches:
    """Emit a ``bucket`` per prefix-filtered difference between a ``node`` and its centre ``root``.

    Differences are ordered consistently per centre, rarest first, and ``reach`` is the suffix sum
    of their weights. Two similar texts, one of which is outside the centre's cluster
    (``is_outsider``), thus share a bucket where each one's ``reach`` is at least their combined
    ``need``. An outsider that is similar to the centre itself also gets a row with a null bucket.
    """
    ratio = threshold / (1 + threshold)
    for batch in batches:
        rows, requirements, buckets, suffix_weights, matched_rows = [], [], [], [], []
        for row, structs in enumerate(zip(batch["node_vector"], batch["root_vector"])):
            node, centre = map(_ShingleVector.of, structs)
            is_outsider = batch["is_outsider"][row].as_py()
            if is_outsider and node.similarity(centre) >= threshold:
                is_outsider = False
                matched_rows.append(row)
            # Subtract one unit of weight to allow for rounding error.
            half_weight = centre.weights.sum() / 2 - 1
            required = ratio * node.total - node.overlap(centre) + half_weight
            # Plus ``half_weight``, the minimum ``need`` of a partner: any text, or else an outsider.
            lower_bound = (
                (ratio - 1) * centre.weights.sum()
                if is_outsider
                else -ratio * centre.total
            )
            differences, suffix_sums = _diff_from_centre(*structs)
            prefix_length = np.count_nonzero(
                suffix_sums >= required + lower_bound + half_weight
            )
            salt = np.uint64(xxhash.xxh3_64_intdigest(batch["root"][row].as_py()))
            rows.append(np.full(prefix_length, row))
            requirements.append(np.full(prefix_length, required))
            buckets.append((differences[:prefix_length] ^ salt).view(np.int64))
            suffix_weights.append(suffix_sums[:prefix_length])
        if rows:
            arrays = [
                pa.array(np.concatenate(col))
                for col in (buckets, requirements, suffix_weights)
            ]
            padded = [
                pa.concat_arrays([arr, pa.nulls(len(matched_rows), arr.type)])
                for arr in arrays
            ]
            pairs = batch.select(["node", "root"]).take(
                np.concatenate([*rows, np.array(matched_rows, int)])
            )
            yield pa.record_batch(
                [*pairs.columns, *padded], ["node", "root", "bucket", "need", "reach"]
            )


def _diff_from_centre(
    node: pa.StructScalar, centre: pa.StructScalar
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's differences from a centre, rarest first, and their weights' suffix sums.

    The last difference is a sentinel with key and weight 0, shared by texts requiring no agreement.
    """
    node_vector = _ShingleVector.of(node)
    centre_vector = _ShingleVector.of(centre)
    added_freqs, centre_freqs = (
        np.frombuffer(struct["holders"].as_buffer(), np.float32)
        for struct in (node, centre)
    )
    # The lower a centre shingle's document frequency, the more texts in the cluster lack it.
    missing_freqs = (
        np.median(centre_freqs) - centre_freqs.clip(max=np.median(centre_freqs)) / 2
    )
    weights = np.concatenate(
        [node_vector.surplus(centre_vector), centre_vector.surplus(node_vector)]
    )
    differs = weights > 0
    keys = np.concatenate([node_vector.shingles, splitmix64(centre_vector.shingles)])[
        differs
    ]
    order = np.lexsort((keys, np.concatenate([added_freqs, missing_freqs])[differs]))
    sorted_weights = np.append(weights[differs][order], 0)
    return np.append(keys[order], np.uint64(0)), np.cumsum(sorted_weights[::-1])[::-1]
