"""An adaptive context-mixing range coder for blocks of token ids.

Each block starts from a fresh model and has its own checksums, so it decodes independently and corruption does not
affect other blocks. A block is split into stripes of consecutive ids. Each stripe has its own coder state, but all
update the block's shared model. Coding is vectorized across the stripes of all blocks in a call, one array lane each.

Block layout (little-endian): the CRC-32 of the remaining bytes; the CRC-32 of the ids; the id count; the length of the
alphabet section; the alphabet section (the block's distinct ids, delta-encoded and deflated); the digit count of each
stripe; and the 32-bit digits, interleaved across stripes (the first of every stripe, then the second, and so on).
"""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from threadscope.llm.batches import chunk_by_size, sizes_to_offsets

# Avoid a power-of-two stride, which would cause CPU cache conflict misses between stripes.
IDS_PER_STRIPE = 1000
IDS_PER_BLOCK = 128 * IDS_PER_STRIPE

# A batch of this size fills enough lanes to amortize the overhead of array operations.
IDS_PER_BATCH = 24 * IDS_PER_BLOCK

_CHECKSUM, _HEADER = "<I", "<III"

# The coder's range stays between 2^30 and 2^62, and the total frequency at each step is less than 2^20.
_FLOOR_BITS, _DIGIT_BITS = 30, 32
_FLOOR = 1 << _FLOOR_BITS
_FULL_RANGE = 1 << (_FLOOR_BITS + _DIGIT_BITS)
_COUNT_SCALE, _MAX_WEIGHT = 1 << 13, 1 << 18

_PAIR_SLOTS = 4096
_UPDATE_STEPS = (1, 4, 12, 32, 100, 300)


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _ContextMixingModel:
    """Model a symbol's frequency as its scaled running count plus a weight for each of two contexts that predict it.

    Order 0 counts the symbols. Orders 1 and 2 predict the symbol that last followed the previous one or two symbols.
    Their weights track their hit rates in the same mixer context: whether the predictions agree, and whether order 2
    was correct at the previous step. Predictions update at every step, counts and weights at ``_UPDATE_STEPS``. Symbols
    are indexed globally, so all blocks share one table. Integer-only arithmetic keeps decoding deterministic across
    platforms.
    """

    def __init__(
        self, alphabets: Sequence[np.ndarray], n_stripes: Sequence[int]
    ) -> None:
        self._sizes = np.array([len(alphabet) for alphabet in alphabets])
        self._n_stripes = np.array(n_stripes)
        self.bounds = sizes_to_offsets(self._sizes).astype(np.int32)
        self._block = np.arange(len(alphabets)).repeat(n_stripes)
        self._first = self.bounds[self._block]
        self._counts = np.zeros(self.bounds[-1], np.int64)
        self._tallies = np.zeros(16 * len(alphabets), np.int64)
        self._after_one, self._after_two = self.bounds[:-1].repeat(
            self._sizes
        ), self.bounds[:-1].repeat(_PAIR_SLOTS)
        self._pair_base, self._situation_base = (
            self._block * _PAIR_SLOTS,
            self._block * 16,
        )
        self._previous, self._pair, self._scrambled = self._first, self._pair_base, 0
        self._was_right = np.zeros(len(self._block), np.uint8)
        self._step = 0
        self._update()

    def predict(self) -> np.ndarray:
        """Look up both predictions and their weights, and return the total frequency."""
        self._guess1, self._guess2 = (
            self._after_one[self._previous],
            self._after_two[self._pair],
        )
        predictions_agree = (self._guess1 == self._guess2).view(np.uint8)
        self._situation = self._situation_base + (
            8 * self._was_right + 4 * predictions_agree
        )
        self._weight1, self._weight2 = (
            self._weights1[self._situation],
            self._weights2[self._situation],
        )
        return self._counted + self._weight1 + self._weight2

    def symbol_at(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains ``target``, by order-0 lookup after removing both weights."""
        if self._slots is None:
            self._slots = np.arange(len(self._widths), dtype=np.int32).repeat(
                self._widths
            )
        slot = target.astype(np.int32) + self._origin
        start2 = self._starts.take(self._guess2) + self._weight1 * (
            self._guess1 < self._guess2
        )
        slot = np.maximum(slot - self._weight2, np.minimum(slot, start2))
        slot = np.maximum(
            slot - self._weight1, np.minimum(slot, self._starts.take(self._guess1))
        )
        return self._slots.take(slot)

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``symbol``, and return the start and width of its interval before the update."""
        index = symbol.astype(np.intp)
        hit1 = (self._guess1 == symbol).view(np.uint8)
        hit2 = (self._guess2 == symbol).view(np.uint8)
        start = self._starts[index]
        width = (
            self._starts[1:][index]
            - start
            + self._weight1 * hit1
            + self._weight2 * hit2
        )
        start += (
            self._weight1 * (self._guess1 < symbol)
            + self._weight2 * (self._guess2 < symbol)
            - self._origin
        )

        if self._step < _UPDATE_STEPS[-1]:
            np.add.at(self._counts, index, 1)
            np.add.at(self._tallies, self._situation + (2 * hit2 + hit1), 1)
        self._after_one[self._previous] = self._after_two[self._pair] = symbol
        rank = symbol - self._first
        self._pair = self._pair_base + ((self._scrambled + rank) & (_PAIR_SLOTS - 1))
        self._previous, self._scrambled, self._was_right = index, rank * 2531, hit2
        self._step += 1
        if self._step in _UPDATE_STEPS:
            self._update()
        return start, width

    def _update(self) -> None:
        n_seen = (self._n_stripes * self._step + self._sizes).repeat(self._sizes)
        self._widths = np.maximum(
            (self._counts + 1) * _COUNT_SCALE // n_seen, 1
        ).astype(np.int32)
        self._starts, self._slots = (
            sizes_to_offsets(self._widths).astype(np.int32),
            None,
        )
        order0_totals = np.diff(self._starts[self.bounds])
        self._origin, self._counted = (
            self._starts[self._first],
            order0_totals[self._block],
        )

        neither, only1, only2, both = self._tallies.reshape(-1, 4).T
        weights = (
            order0_totals.repeat(4)
            * np.stack([2 * only1 + both, 2 * only2 + both])
            // (2 * neither + 4)
        )
        self._weights1, self._weights2 = (
            np.minimum(weights, _MAX_WEIGHT).astype(np.int32).repeat(4, axis=1)
        )


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Compress blocks of 1 to ``IDS_PER_BLOCK`` ids. Each block's output is independent of the others in its batch."""
    return [
        data
        for batch_slice in _batch_slices([len(ids) for ids in blocks])
        for data in _encode_batch(blocks[batch_slice])
    ]


def decode_blocks(blocks: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress each block into its token ids. Raises :class:`CorruptBlockError` if any block is corrupt."""
    unpacked = [_unpack(block) for block in blocks]
    return [
        ids
        for batch_slice in _batch_slices([n_ids for n_ids, *_ in unpacked])
        for ids in _decode_batch(*zip(*unpacked[batch_slice]))
    ]


def _batch_slices(sizes: Sequence[int]) -> list[slice]:
    return chunk_by_size(np.array(sizes, np.int64) + IDS_PER_STRIPE, 2 * IDS_PER_BATCH)


def _encode_batch(blocks: Sequence[np.ndarray]) -> list[bytes]:
    alphabets = [np.bincount(ids).nonzero()[0] for ids in blocks]
    lane_offsets = sizes_to_offsets(
        np.array([-(-len(ids) // IDS_PER_STRIPE) for ids in blocks])
    )
    model = _ContextMixingModel(alphabets, np.diff(lane_offsets))
    symbols = np.empty((IDS_PER_STRIPE, lane_offsets[-1]), np.int64)
    for block_index, (ids, alphabet) in enumerate(zip(blocks, alphabets)):
        id_to_symbol = np.empty(alphabet[-1] + 1, np.int32)
        id_to_symbol[alphabet] = np.arange(*model.bounds[block_index : block_index + 2])
        padded = np.pad(id_to_symbol.take(ids), (0, -len(ids) % IDS_PER_STRIPE), "edge")
        symbols[:, lane_offsets[block_index] : lane_offsets[block_index + 1]] = (
            padded.reshape(-1, IDS_PER_STRIPE).T
        )

    # Output digits overwrite already encoded symbols. Carry propagation is deferred until the stripe is complete.
    digits = symbols.reshape(-1)
    cursor = np.arange(lane_offsets[-1])
    low, range_size = np.zeros(lane_offsets[-1], np.int64), np.full(
        lane_offsets[-1], _FULL_RANGE
    )

    def emit_digits(lanes: np.ndarray) -> None:
        lane_low, positions = low[lanes], cursor[lanes]
        digits[positions], cursor[lanes] = lane_low >> _FLOOR_BITS, positions + len(
            cursor
        )
        low[lanes] = (lane_low & (_FLOOR - 1)) << _DIGIT_BITS

    for symbol in symbols:
        unit = range_size // model.predict()
        start, width = model.observe(symbol.astype(np.int32))
        low += unit * start
        range_size = unit * width
        renorm_lanes = (range_size < _FLOOR).nonzero()[0]
        emit_digits(renorm_lanes)
        range_size[renorm_lanes] <<= _DIGIT_BITS
    for _ in range(2):
        emit_digits(np.arange(lane_offsets[-1]))

    digits_by_block = np.split(symbols, lane_offsets[1:-1], axis=1)
    return list(
        map(
            _pack,
            blocks,
            alphabets,
            np.split(cursor // len(cursor), lane_offsets[1:-1]),
            digits_by_block,
        )
    )


def _decode_batch(
    lengths: Sequence[int],
    checksums: Sequence[int],
    alphabets: Sequence[np.ndarray],
    n_digits: Sequence[np.ndarray],
    streams: Sequence[np.ndarray],
) -> list[np.ndarray]:
    lane_offsets = sizes_to_offsets(
        np.array([len(digit_counts) for digit_counts in n_digits])
    )
    model = _ContextMixingModel(alphabets, np.diff(lane_offsets))
    symbols = np.empty((IDS_PER_STRIPE, lane_offsets[-1]), np.int32)

    # The 62-bit window is two bits narrower than two digits, so shift the digit stream by two bits to align it.
    digits = np.empty(
        (max(digit_counts.max() for digit_counts in n_digits), lane_offsets[-1]),
        np.uint32,
    )
    for block_digits, digit_counts, stream in zip(
        np.split(digits, lane_offsets[1:-1], axis=1), n_digits, streams
    ):
        raw_digits = np.zeros(block_digits.shape, np.uint32)
        raw_digits[
            np.arange(len(block_digits), dtype=np.uint16)[:, None] < digit_counts
        ] = stream
        block_digits[:] = (raw_digits >> 2) | (
            np.roll(raw_digits, 1, axis=0) << _FLOOR_BITS
        )
    code = ((digits[0] & (_FLOOR - 1)).astype(np.int64) << _DIGIT_BITS) | digits[1]
    digits = digits.ravel()
    cursor = np.arange(lane_offsets[-1]) + 2 * lane_offsets[-1]
    range_size = np.full(lane_offsets[-1], _FULL_RANGE)
    for symbol in symbols:
        unit = range_size // model.predict()
        symbol[:] = model.symbol_at(code // unit)
        start, width = model.observe(symbol)
        code -= unit * start
        range_size = unit * width
        renorm_lanes = (range_size < _FLOOR).nonzero()[0]
        positions = cursor[renorm_lanes]
        code[renorm_lanes], cursor[renorm_lanes] = (
            code[renorm_lanes] << _DIGIT_BITS
        ) | digits[positions], positions + len(cursor)
        range_size[renorm_lanes] <<= _DIGIT_BITS

    symbol_to_id = np.concatenate(alphabets)
    symbols_by_block = np.split(symbols, lane_offsets[1:-1], axis=1)
    decoded = [
        symbol_to_id.take(block).T.ravel()[:length]
        for block, length in zip(symbols_by_block, lengths)
    ]
    if [zlib.crc32(ids) for ids in decoded] != list(checksums):
        raise CorruptBlockError(
            "The decoded ids of a block do not match their checksum."
        )
    return decoded


def _pack(
    ids: np.ndarray, alphabet: np.ndarray, n_digits: np.ndarray, digits: np.ndarray
) -> bytes:
    is_written = np.arange(n_digits.max())[:, None] < n_digits
    digits = digits[: len(is_written)] * is_written
    while (carries := digits >> _DIGIT_BITS).any():
        digits &= (1 << _DIGIT_BITS) - 1
        digits[:-1] += carries[1:]
    alphabet_section = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4"), 1)
    header = struct.pack(
        _HEADER, zlib.crc32(ids.astype("<u4")), len(ids), len(alphabet_section)
    )
    body = b"".join(
        [
            header,
            alphabet_section,
            n_digits.astype("<u2"),
            digits.astype("<u4")[is_written],
        ]
    )
    return struct.pack(_CHECKSUM, zlib.crc32(body)) + body


def _unpack(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray, np.ndarray]:
    body = block[struct.calcsize(_CHECKSUM) :]
    if not body or not block.startswith(struct.pack(_CHECKSUM, zlib.crc32(body))):
        raise CorruptBlockError("A block of token ids does not match its checksum.")
    checksum, n_ids, section_size = struct.unpack_from(_HEADER, body)
    payload = memoryview(body)[struct.calcsize(_HEADER) :]
    alphabet = np.frombuffer(zlib.decompress(payload[:section_size]), "<u4").cumsum(
        dtype="<u4"
    )
    n_digits = np.frombuffer(payload, "<u2", -(-n_ids // IDS_PER_STRIPE), section_size)
    return (
        n_ids,
        checksum,
        alphabet,
        n_digits,
        np.frombuffer(payload, "<u4", offset=section_size + n_digits.nbytes),
    )
