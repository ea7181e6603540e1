"""Allocate a total across sources, as capped fractional shares or by integer apportionment."""

from collections.abc import Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush


def allocate_capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[int]
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over a cap proportionally to the other sources."""
    weights = [Fraction(weight) for weight in weights]
    shares = [0.0] * len(weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        share = min(caps[source], remaining_total * weights[source] / remaining_weight)
        shares[source] = float(share)
        remaining_total -= share
        remaining_weight -= weights[source]
    return shares


def apportion_sainte_lague(
    weights: Sequence[float], total: int, caps: Sequence[int]
) -> list[int]:
    """Allocate each of `total` units to the source with the highest quotient `weight / (2 * allocated + 1)`.

    Ties go to the lowest index, and no source exceeds its cap. Increasing `total` never reduces an
    allocation. Allocations start from a guaranteed lower bound, so runtime does not depend on `total`.
    """
    units_per_weight = max(total - len(weights), 0) / (sum(weights) or 1)
    allocations = [
        min(int(weight * units_per_weight), cap) for weight, cap in zip(weights, caps)
    ]

    def make_heap_entry(source: int) -> tuple[float, int]:
        return -weights[source] / (2 * allocations[source] + 1), source

    heap = [
        make_heap_entry(source)
        for source, weight in enumerate(weights)
        if weight and allocations[source] < caps[source]
    ]
    heapify(heap)
    remaining_units = total - sum(allocations)
    while heap and remaining_units:
        _, source = heappop(heap)
        allocations[source] += 1
        remaining_units -= 1
        if allocations[source] < caps[source]:
            heappush(heap, make_heap_entry(source))
    return allocations
