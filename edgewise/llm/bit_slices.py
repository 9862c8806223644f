"""Arithmetic and top-k selection on bit-sliced integers (Rinfret, O'Neil and O'Neil, 2001).

A column of two's complement integers is stored as one bitmap per bit position, least significant first, with 64 rows
per word. In a bit-sliced array, the first axis is the bit and the last is the word; any axes in between index columns.
"""

import numpy as np

ROWS_PER_WORD = 64


def signed_bit_width(magnitude: int) -> int:
    """Return the number of bits needed to represent every integer from ``-magnitude`` to ``magnitude``."""
    return int(magnitude).bit_length() + 1


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack boolean flags along the last axis into zero-padded 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % ROWS_PER_WORD)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_bit_slices(columns: np.ndarray) -> np.ndarray:
    """Convert integers of shape (columns, rows) to bit slices of shape (bits, columns, words)."""
    width = signed_bit_width(np.abs(columns).max(initial=0))
    return np.stack([to_bitmap((columns >> bit) & 1 == 1) for bit in range(width)])


def _sign_extend(slices: np.ndarray, width: int) -> np.ndarray:
    """Sign-extend or truncate to ``width`` bits, preserving the values modulo ``2 ** width``."""
    return slices[np.minimum(np.arange(width), len(slices) - 1)]


class _CarrySaveAdder:
    """A carry-save adder. Each addition takes five bitmap operations regardless of bit width."""

    def __init__(self, shape: tuple[int, ...]):
        self._digits = np.zeros(shape, np.uint64)
        self._carries = np.zeros(shape, np.uint64)
        self._both = np.empty(shape, np.uint64)

    def add(self, addend: np.ndarray) -> None:
        """Add ``addend`` to the running sum. The argument is overwritten."""
        np.bitwise_and(self._digits, self._carries, out=self._both)
        self._carries ^= self._digits
        np.bitwise_xor(self._carries, addend, out=self._digits)
        addend &= self._carries
        np.bitwise_or(self._both[:-1], addend[:-1], out=self._carries[1:])
        self._carries[0] = 0

    def total(self) -> np.ndarray:
        """Propagate the saved carries and return the sum."""
        total = np.empty_like(self._digits)
        carry = np.uint64(0)
        for bit, (partial_sum, saved_carry) in enumerate(
            zip(self._digits, self._carries)
        ):
            half_sum = partial_sum ^ saved_carry
            total[bit], carry = (
                half_sum ^ carry,
                partial_sum & saved_carry | half_sum & carry,
            )
        return total


def _negate(slices: np.ndarray) -> np.ndarray:
    """Negate in two's complement by flipping every bit above the lowest set bit."""
    negated = slices.copy()
    negated[1:] ^= np.bitwise_or.accumulate(slices[:-1], axis=0)
    return negated


def _multiply_by_factors(column: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply a column by each factor using shift-and-add. The result has shape (bits, factors, words)."""
    width, magnitudes = len(column), np.abs(factors)
    addends = np.stack([np.zeros_like(column), column, _negate(column)], axis=1)
    adder = _CarrySaveAdder((width, len(factors), column.shape[-1]))
    for shift in range(min(int(magnitudes.max()).bit_length(), width)):
        adder.add(
            addends.take(
                ((magnitudes >> shift) & 1) * np.where(factors < 0, 2, 1), axis=1
            )
        )
        addends = np.concatenate([np.zeros_like(addends[:1]), addends[:-1]])
    return adder.total()


def weighted_sums(slices: np.ndarray, weights: np.ndarray, width: int) -> np.ndarray:
    """Sum the sliced columns using each query's row of integer ``weights``, giving shape (bits, queries, words)."""
    adder = _CarrySaveAdder((width, len(weights), slices.shape[-1]))
    for column in range(min(slices.shape[1], weights.shape[1])):
        factors, factor_indices = np.unique(weights[:, column], return_inverse=True)
        adder.add(
            _multiply_by_factors(_sign_extend(slices[:, column], width), factors).take(
                factor_indices, axis=1
            )
        )
    return adder.total()


def _count(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, keepdims=True, dtype=np.int64)


def _keep_first_set_bits(bitmaps: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return each bitmap with only its first ``limits`` set bits retained."""
    flags = np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)
    return to_bitmap(flags & (flags.cumsum(axis=-1, dtype=np.int32) <= limits))


def top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, row, value) arrays for each query's ``k`` largest sums among its ``eligible`` rows.

    Scanning from the sign bit down, ``selected`` accumulates rows known to be in the top k, and ``tied`` narrows to
    those matching the k-th value so far. Rows still tied after the last bit are equal, so ties are broken by row index.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for is_high in [~sums[-1], *sums[-2::-1]] if len(sums) > 1 else [~sums[-1]]:
        candidates = selected | tied & is_high
        exceeds_k = _count(candidates) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, is_high, ~is_high)
    tied_queries = np.flatnonzero(_count(selected | tied) > k)
    tied[tied_queries] = _keep_first_set_bits(
        tied[tied_queries], k - _count(selected[tied_queries])
    )
    query, word = np.nonzero(selected | tied)
    top_k_flags = np.unpackbits(
        (selected | tied)[query, word, None].view(np.uint8), axis=-1, bitorder="little"
    )
    entry, bit = np.nonzero(top_k_flags)
    query, word = query[entry], word[entry]
    value_bits = (
        _sign_extend(sums[:, query, word], 64) >> bit.astype(np.uint64)
    ) & np.uint64(1)
    values = (
        (value_bits << np.arange(64, dtype=np.uint64)[:, None])
        .sum(axis=0)
        .view(np.int64)
    )
    return query, word * ROWS_PER_WORD + bit, values
