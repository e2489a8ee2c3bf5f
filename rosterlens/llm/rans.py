"""Static interleaved rANS (range asymmetric numeral system) coder (Duda, 2013; Giesen, 2014).

The i-th token id of a block is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state, and
all lanes share one stream of 32-bit words, so one vectorised NumPy operation advances them all.
"""

from typing import NamedTuple

import numpy as np

from rosterlens.llm.tokenizer import ids_crc32

MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 31)


class Block(NamedTuple):
    """A block of encoded token ids that can be decoded given only the frequency table.

    Each segment of ``STEPS_PER_CHECKPOINT`` ids per lane starts at a checkpoint, which stores all
    lane ``states`` and a ``stream`` offset in ``positions``. Each segment has a CRC-32 of its ids.
    """

    n_tokens: int
    states: bytes
    positions: list[int]
    checksums: list[int]
    stream: bytes


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Non-zero counts stay non-zero."""
    total = 1 << (len(counts).bit_length() + 4)
    is_used = counts > 0
    probabilities = counts / max(counts.sum(), 1)
    frequencies = is_used + (probabilities * (total - is_used.sum())).astype(np.int64)
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies


class RansCoder:
    """Block encoder and decoder that uses a fixed frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._below = np.cumsum(self._frequency) - self._frequency
        self._bits = np.uint64(int(frequencies.sum()).bit_length() - 1)
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)

    def encode(self, ids: np.ndarray) -> Block:
        """Encode token ids in reverse order so that they decode in their original order."""
        n_lanes = min(MAX_LANES, len(ids) // STEPS_PER_CHECKPOINT + 1)
        segment_length = n_lanes * STEPS_PER_CHECKPOINT
        states = np.full(n_lanes, _MIN_STATE)
        renorm_shift = np.uint64(63) - self._bits
        words, n_written, checkpoints = [np.empty(0, "<u4")], 0, []
        for start in reversed(range(0, len(ids), segment_length)):
            segment = ids[start : start + segment_length]
            frequencies = self._frequency[segment]
            cum_freqs = self._below[segment]
            if not frequencies.all():
                raise ValueError("An id is missing from the frequency table")
            for step in reversed(range(0, len(segment), n_lanes)):
                frequency = frequencies[step : step + n_lanes]
                state = states[: len(frequency)]
                renorm_lanes = (state >> renorm_shift >= frequency).nonzero()[0]
                words.append(state[renorm_lanes].astype("<u4"))
                n_written += len(renorm_lanes)
                state[renorm_lanes] >>= _WORD_BITS
                quotient, remainder = np.divmod(state, frequency)
                state[:] = (
                    (quotient << self._bits)
                    + remainder
                    + cum_freqs[step : step + n_lanes]
                )
            checkpoints.insert(
                0, (states.astype("<u8").tobytes(), n_written, ids_crc32(segment))
            )
        return Block(
            n_tokens=len(ids),
            states=b"".join(state_bytes for state_bytes, _, _ in checkpoints),
            positions=[n_written - n_remaining for _, n_remaining, _ in checkpoints],
            checksums=[checksum for _, _, checksum in checkpoints],
            stream=np.concatenate(words[::-1]).tobytes(),
        )

    def decode(self, block: Block) -> np.ndarray:
        """Decode all token ids in the block. Raise ``ValueError`` if it is corrupt."""
        segments = [
            self.decode_segment(block, index) for index in range(len(block.positions))
        ]
        ids = np.concatenate([self._id_of_slot[:0], *segments])
        if len(ids) != block.n_tokens:
            raise ValueError("A token block has lost a checkpoint")
        return ids

    def decode_segment(self, block: Block, index: int) -> np.ndarray:
        """Decode one segment from its checkpoint, without decoding earlier segments."""
        states = (
            np.frombuffer(block.states, "<u8")
            .reshape(len(block.positions), -1)[index]
            .copy()
        )
        n_lanes = len(states)
        segment_length = n_lanes * STEPS_PER_CHECKPOINT
        length = min(segment_length, block.n_tokens - index * segment_length)
        ids = np.empty(length, self._id_of_slot.dtype)
        words = np.frombuffer(block.stream, "<u4")
        position = block.positions[index]
        slot_mask = np.uint64(len(self._id_of_slot) - 1)
        for step in range(0, length, n_lanes):
            state = states[: length - step]
            slot = state & slot_mask
            decoded_ids = ids[step : step + n_lanes] = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = self._frequency.take(decoded_ids) * (state >> self._bits) + slot
            state -= self._below.take(decoded_ids)
            renorm_lanes = (state < _MIN_STATE).nonzero()[0]
            if position + len(renorm_lanes) > len(words):
                raise ValueError("A token block is damaged: its stream ends early")
            state[renorm_lanes] = (state[renorm_lanes] << _WORD_BITS) | words[
                position : position + len(renorm_lanes)
            ]
            position += len(renorm_lanes)
        if ids_crc32(ids) != block.checksums[index]:
            raise ValueError("A token block is damaged: its checksum does not match")
        return ids
