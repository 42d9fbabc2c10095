"""Shuffle integer key-value pairs in compressed blocks, at a few bytes each instead of a Spark row.

Each task sorts its pairs by key and partitions them into one block per target. With very many
targets, blocks would hold only a pair or two. A task therefore writes to at most `FAN_OUT` target
groups, and each subsequent shuffle merges a group's blocks and repartitions them more finely.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tillworks.llm.arrays import (
    iter_bounded_slices,
    lengths_to_offsets,
    find_run_offsets,
)
from tillworks.llm.workers import Batches, map_batches

BLOCK_SCHEMA = "target long, size long, keys binary, values binary"
FAN_OUT = 512
# Keys are delta-encoded as three bit fields of this width.
FIELD_BITS = 21

_FIELD_MASK = 2**FIELD_BITS - 1
_PAIRS_PER_BATCH = 2**20
_COMPRESSION_LEVEL = 1


@dataclass(frozen=True)
class Route:
    """Routes keys to ``targets`` partitions, numbered from 0.

    ``target_of`` must be non-decreasing in the key.
    """

    target_of: Callable[[np.ndarray], np.ndarray]
    targets: int
    fan_out: int = FAN_OUT
    value_type: np.dtype | type = np.int64

    @property
    def group_sizes(self) -> list[int]:
        """The number of targets that share a block at each shuffle stage."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.targets:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    def send(
        self, keys: np.ndarray, values: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Pack pairs into `BLOCK_SCHEMA` blocks. ``keys`` must be non-empty and non-negative."""
        order = np.argsort(keys, kind="stable")
        keys, values = keys[order], values.take(order).astype(
            self.value_type, copy=False
        )
        groups = self.target_of(keys) // self.group_sizes[hop]
        offsets = find_run_offsets(groups)
        blocks = {
            "target": groups[offsets[:-1]],
            "size": np.diff(offsets),
            "keys": [pack_keys(chunk) for chunk in np.split(keys, offsets[1:-1])],
            "values": [pack(chunk) for chunk in np.split(values, offsets[1:-1])],
        }
        return pa.record_batch(blocks)

    def relay(self, blocks: DataFrame) -> DataFrame:
        """Run all shuffle stages except the last, leaving the final destination in ``target``."""
        for hop in range(1, len(self.group_sizes)):
            blocks = map_batches(
                shuffle_by_target(blocks), partial(self._resend, hop=hop), BLOCK_SCHEMA
            )
        return blocks

    def _resend(self, batches: Batches, hop: int) -> Batches:
        for _, keys, values in iter_unpacked_blocks(batches, self.value_type):
            yield self.send(keys, values, hop)


def shuffle_by_target(blocks: DataFrame) -> DataFrame:
    """Repartition and locally sort blocks by target, allowing Spark to split skewed partitions."""
    return blocks.hint("rebalance", "target").sortWithinPartitions("target")


def iter_unpacked_blocks(
    batches: Batches, value_type: np.dtype | type = np.int64
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (target, keys, values) from adjacent blocks with the same target, in bounded chunks."""
    for batch in batches:
        offsets = find_run_offsets(batch["target"].to_numpy())
        for blocks in (batch[start:stop] for start, stop in zip(offsets, offsets[1:])):
            for chunk in iter_bounded_slices(
                lengths_to_offsets(blocks["size"].to_numpy()), _PAIRS_PER_BATCH
            ):
                keys = [unpack_keys(blob) for blob in blocks["keys"][chunk].to_pylist()]
                values = [
                    unpack(blob, value_type)
                    for blob in blocks["values"][chunk].to_pylist()
                ]
                yield blocks["target"][0].as_py(), np.concatenate(keys), np.concatenate(
                    values
                )


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them with zstd, flushing after each plane."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    stream = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    compressed = [
        stream.compress(plane.copy()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join(compressed) + stream.flush()


def unpack(block: bytes, dtype: np.dtype | type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(block), np.uint8)
    return (
        np.stack(planes.reshape(np.dtype(dtype).itemsize, -1), axis=1)
        .view(dtype)
        .ravel()
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Compress ascending keys, delta-encoding a field when all higher fields are unchanged."""
    previous = np.append(0, keys[:-1])
    changed_bits = keys ^ previous
    reset_middle = changed_bits >> 2 * FIELD_BITS > 0
    reset_low = changed_bits >> FIELD_BITS > 0
    literal_bits = FIELD_BITS * (reset_middle.astype(np.int64) + reset_low)
    return pack(keys - (previous >> literal_bits << literal_bits))


def unpack_keys(block: bytes) -> np.ndarray:
    deltas = unpack(block, np.int64)
    keys = np.zeros(len(deltas), np.int64)
    for shift in (2 * FIELD_BITS, FIELD_BITS, 0):
        field_deltas = deltas >> shift & _FIELD_MASK
        totals = np.cumsum(field_deltas)
        is_reset = deltas >> shift > _FIELD_MASK
        keys |= (
            totals - np.maximum.accumulate((totals - field_deltas) * is_reset)
        ) << shift
    return keys
