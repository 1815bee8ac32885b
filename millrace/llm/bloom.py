"""A bounded-size Bloom filter for dropping most non-matching keys before a join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from millrace.llm.arrays import mix64
from millrace.llm.runtime import Batches, Columns, map_batches

_KEYS_PER_SLOT = 4
_MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each key sets four bits of one 64-bit slot.

    The false positive rate rises as the filter fills, but there are no false negatives.
    """

    slots: np.ndarray
    n_keys: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from a DataFrame whose columns, all of type long, form a composite key."""
        n_keys = keys_df.count()
        slots = np.zeros(min(n_keys // _KEYS_PER_SLOT + 1, _MAX_SLOTS), np.int64)
        if n_keys:
            masks_df = map_batches(
                keys_df,
                partial(_compute_slot_masks, len(slots)),
                "slot long, bits long",
            )
            slot_masks = (
                masks_df.groupBy("slot").agg(bit_or("bits").alias("bits")).toArrow()
            )
            slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots, n_keys)

    def may_have(self, *columns: np.ndarray) -> np.ndarray:
        slot, bits = _hash_to_slots(columns, len(self.slots))
        return self.slots[slot] & bits == bits


def _hash_to_slots(
    columns: Sequence[np.ndarray], n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = reduce(lambda acc, column: mix64(acc + column).view(np.int64), columns, 1)
    return (hashes >> 24) % n_slots, reduce(
        np.bitwise_or, (1 << (hashes >> shift & 63) for shift in (0, 6, 12, 18))
    )


def _compute_slot_masks(n_slots: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        slot, bits = _hash_to_slots(
            [column.to_numpy() for column in batch.columns], n_slots
        )
        yield {"slot": slot, "bits": bits}
