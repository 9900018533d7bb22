"""Backtracking BPE segmentation, which matches merge-based BPE output in linear time.

A piece sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
encoding of that pair's text. Only one sequence has this property, so it can be found by searching
left to right, longest piece first.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache

import ahocorasick

PAIR_CACHE_SIZE = 1 << 17
NO_MERGE_SCORE = -math.inf


def apply_bpe_merges(text: str, scores: Mapping[str, float]) -> list[str]:
    """Split into characters and repeatedly merge the top-scoring adjacent pair, leftmost on ties."""
    pieces = list(text)
    pair_scores = [
        scores.get(text[i : i + 2], NO_MERGE_SCORE) for i in range(len(text) - 1)
    ]
    while (best_score := max(pair_scores, default=NO_MERGE_SCORE)) != NO_MERGE_SCORE:
        i = pair_scores.index(best_score)
        pieces[i] += pieces.pop(i + 1)
        del pair_scores[i]
        if i > 0:
            pair_scores[i - 1] = scores.get(pieces[i - 1] + pieces[i], NO_MERGE_SCORE)
        if i < len(pair_scores):
            pair_scores[i] = scores.get(pieces[i] + pieces[i + 1], NO_MERGE_SCORE)
    return pieces


def find_reachable_pieces(scores: Mapping[str, float]) -> dict[str, float]:
    """Filter `scores` to the pieces that BPE merges can produce."""
    return {
        piece: score
        for piece, score in scores.items()
        if apply_bpe_merges(piece, scores) == [piece]
    }


class Segmenter:
    """Splits text into reachable BPE pieces. Each out-of-vocabulary character is its own piece."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in scores:
            self._matcher.add_word(piece)
        self._matcher.make_automaton()
        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _stay_apart(self, left: str, right: str) -> bool:
        return apply_bpe_merges(left + right, self._scores) == [left, right]

    def split(self, text: str) -> list[str]:
        """Split `text` into the same pieces as `apply_bpe_merges`."""
        longest_match = [1] * (len(text) + 1)
        for match_end, length in self._matcher.iter(text):
            longest_match[match_end - length + 1] = length
        # Bitset of positions known to have no valid continuation.
        failed_positions = bytearray(len(text) // 8 + 1)
        pieces: list[str] = []
        start, length = 0, longest_match[0]
        while start < len(text):
            end = start + length
            piece = text[start:end]
            if length == 0:
                failed_positions[start >> 3] |= 1 << (start & 7)
                popped_length = len(pieces.pop())
                start = start - popped_length
                length = popped_length - 1
            elif (
                (length == 1 or piece in self._scores)
                and not failed_positions[end >> 3] >> (end & 7) & 1
                and (not pieces or self._compatible(pieces[-1], piece))
            ):
                pieces.append(piece)
                start, length = end, longest_match[end]
            else:
                length -= 1
        return pieces
