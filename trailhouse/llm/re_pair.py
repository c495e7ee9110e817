"""Re-Pair grammar compression of one shard of token ids.

Frequent adjacent pairs are replaced by new symbols until none remain (Larsson and Moffat,
"Off-Line Dictionary-Based Compression", 2000). Instead of one pair per pass, each pass replaces
every occurrence that is more frequent than the two overlapping it, which vectorises well in NumPy.
"""

from dataclasses import dataclass

import numpy as np

from trailhouse.llm.arrays import ranges

# A rule stores two symbols and a length, so it must replace more than three pairs to save space.
MIN_PAIR_COUNT = 4


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence`` of symbols, where symbols below ``terminals`` are token ids.

    Nonterminal ``terminals + i`` expands to the pair ``rules[i]`` and covers ``lengths[i]`` ids.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decompress the ids in ``[start, stop)`` without expanding symbols outside that range."""
        symbol_lengths = np.concatenate(
            [np.ones(self.terminals, np.int64), self.lengths]
        )
        offsets = np.concatenate([[0], np.cumsum(symbol_lengths[self.sequence])])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        ids = np.empty(max(stop - start, 0), np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - start
        left_symbols, right_symbols = self.rules.T.copy()
        while len(ids) and len(symbols):
            # Nonterminals written here are overwritten by the correct terminal in a later pass.
            ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols[nonterminal_indices] - self.terminals
            positions = positions[nonterminal_indices]
            left = left_symbols[rule_ids]
            right = right_symbols[rule_ids]
            right_starts = positions + symbol_lengths[left]
            left_in_range = right_starts > 0
            right_in_range = right_starts < len(ids)
            symbols = np.concatenate([left[left_in_range], right[right_in_range]])
            positions = np.concatenate(
                [positions[left_in_range], right_starts[right_in_range]]
            )
        return ids


def compress(ids: np.ndarray, min_count: int = MIN_PAIR_COUNT) -> Grammar:
    """Compress ``ids`` into a grammar, stopping when no pair can be replaced ``min_count`` times."""
    sequence = ids.astype(np.int32)
    num_terminals = int(sequence.max(initial=0)) + 1
    rules = [np.zeros((0, 2), np.int32)]
    lengths = np.ones(num_terminals, np.int64)
    # Counts of existing pairs never increase, so infrequent pairs can be pruned permanently.
    is_candidate = np.ones(len(sequence), bool)
    while len(positions := _find_candidate_pairs(sequence, is_candidate)):
        positions, counts = _find_frequent_pairs(
            sequence, positions, len(lengths), min_count
        )
        is_candidate[:] = False
        is_candidate[positions] = True
        positions, counts = _select_non_overlapping_pairs(
            positions, counts, len(sequence), min_count
        )
        if not len(positions):
            break
        representatives = positions[np.cumsum(counts) - 1]
        rules.append(
            np.column_stack([sequence[representatives], sequence[representatives + 1]])
        )
        sequence[positions] = np.repeat(
            len(lengths) + np.arange(len(counts), dtype=np.int32), counts
        )
        lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))
        is_candidate[positions - 1] = True
        keep = np.ones(len(sequence), bool)
        keep[positions + 1] = False
        keep = np.flatnonzero(keep)
        sequence = sequence[keep]
        is_candidate = is_candidate[keep]
    return Grammar(
        num_terminals, np.concatenate(rules), lengths[num_terminals:], sequence
    )


def _find_candidate_pairs(sequence: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
    """Return candidate pair positions, taking every second pair in a run of identical symbols."""
    repeats = np.flatnonzero(sequence[1:] == sequence[:-1])
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    is_candidate[repeats] = (repeats - run_start) % 2 == 0
    return np.flatnonzero(is_candidate[:-1])


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``positions`` that hold frequent pairs, grouped by pair, and each pair's count."""
    pair_keys = sequence[positions] * np.int64(num_symbols)
    pair_keys += sequence[1:][positions]
    position_bits = len(sequence).bit_length()
    if num_symbols**2 << position_bits < 2**63:
        # Sorting pair and position packed into one integer is several times faster than argsort.
        pair_keys <<= position_bits
        pair_keys |= positions
        pair_keys.sort()
        positions = pair_keys & (1 << position_bits) - 1
        pair_keys >>= position_bits
    else:
        order = np.argsort(pair_keys)
        pair_keys = pair_keys[order]
        positions = positions[order]
    offsets = np.flatnonzero(
        np.concatenate([[True], pair_keys[1:] != pair_keys[:-1], [True]])
    )
    frequent = np.flatnonzero(np.diff(offsets) >= min_count)
    counts = offsets[frequent + 1] - offsets[frequent]
    return positions[ranges(offsets[frequent], counts)], counts


def _select_non_overlapping_pairs(
    positions: np.ndarray, counts: np.ndarray, sequence_length: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select occurrences that outrank both overlapping ones, if a pair retains ``min_count``."""
    # Break ties randomly; otherwise a long repeated passage would shrink by one symbol per pass.
    tie_breaker = np.random.default_rng(sequence_length).random(len(counts))
    pair_ranks = np.empty(len(counts), np.int32)
    pair_ranks[np.argsort(counts + tie_breaker)] = np.arange(1, len(counts) + 1)
    priority = np.zeros(sequence_length, np.int32)
    priority[positions] = ranks = np.repeat(pair_ranks, counts)
    is_local_max = (ranks > priority[positions - 1]) & (ranks > priority[1:][positions])
    num_selected = np.add.reduceat(
        is_local_max, np.cumsum(counts) - counts, dtype=np.int64
    )
    return (
        positions[is_local_max & np.repeat(num_selected >= min_count, counts)],
        num_selected[num_selected >= min_count],
    )
