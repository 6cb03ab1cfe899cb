"""Proportionate-fair (Pfair) scheduling (Baruah et al., 1996), where any slot range can be computed independently.

Block `i` of a source with share `w` is released at slot `floor(i / w)` and due before slot `ceil((i + 1) / w)`, and
each slot goes to the released block with the earliest deadline. After any number of slots, every source deviates from
its share by less than one block. Integer arithmetic keeps this guarantee exact for schedules of any length.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

from wordkin.plans.tasks import pickle_module_by_value

pickle_module_by_value(__name__)


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers with the same ratios, based on their decimal string representation."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    shares = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def pfair_slots(
    shares: Sequence[int], start: int, stop: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(slot, source, block)` for each slot in `[start, stop)`, breaking deadline ties by source order.

    The schedule is replayed from the earliest release of a block that is not yet due at `start`. Blocks released before
    that all take priority over those not yet due, so only their count matters, not the order they were scheduled in.
    The cost is therefore the length of the range, plus at most the interval between two blocks of the rarest source.
    """
    total = sum(shares)
    active_shares = {source: share for source, share in enumerate(shares) if share}

    def make_release_entry(source: int, block: int) -> tuple[int, int, int]:
        return block * total // active_shares[source], source, block

    min_release, _, _ = min(
        make_release_entry(source, start * share // total)
        for source, share in active_shares.items()
    )
    pending = sorted(
        make_release_entry(source, -(-min_release * share // total))
        for source, share in active_shares.items()
    )
    ready: list[tuple[int, int, int]] = []
    for slot in range(sum(block for _, _, block in pending), stop):
        while pending and pending[0][0] <= slot:
            _, source, block = heapq.heappop(pending)
            deadline = -(-(block + 1) * total // active_shares[source])
            heapq.heappush(ready, (deadline, source, block))
        _, source, block = heapq.heappop(ready)
        heapq.heappush(pending, make_release_entry(source, block + 1))
        if slot >= start:
            yield slot, source, block
