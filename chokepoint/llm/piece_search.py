"""Vectorised Viterbi search over a SentencePiece vocabulary, for a batch of words.

In a unigram model a piece's score is its log-probability, and the highest-scoring path is the encoding. In a BPE model
the scores only rank merges, so their sum is meaningless. The BPE encoding is the unique path on which re-encoding the
text of any two adjacent pieces returns the same two pieces, so for BPE the search relaxes only those transitions.
"""

import math
from collections.abc import Container, Mapping
from itertools import pairwise

import numpy as np

from chokepoint.llm.text import BoundedCache

NO_PIECE = -1

# Delimiter placed before and after every word. This byte never occurs in valid UTF-8.
BOUNDARY = 0xFF

# SentencePiece scores an unknown character as the lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

_PAIR_SLOTS = (1 << 21) - 9


class AhoCorasickAutomaton:
    """Aho-Corasick automaton with failure links compiled into the transition table, which uses nibbles to stay small.

    `longest` maps a state to the longest piece ending there. `shorter` maps a piece to the next one via its output link.
    """

    def __init__(self, pieces: list[bytes], size: int):
        children, terminal_states = {}, []
        for piece in pieces:
            state = 0
            for symbol in (
                nibble for byte in piece for nibble in (byte >> 4, byte & 15 | 16)
            ):
                state = children.setdefault((state, symbol), len(children) + 1)
            terminal_states.append(state)
        self.table = np.zeros((len(children) + 1, 32), np.int32)
        self.table[tuple(zip(*children))] = list(children.values())
        self.longest = np.full(len(self.table), NO_PIECE)
        self.shorter = np.full(size, NO_PIECE)
        self.longest[terminal_states] = range(len(pieces))

        frontier = self.table[0, self.table[0] > 0]
        failure_links = np.zeros_like(frontier)
        while len(frontier):
            matches = self.longest[frontier]
            suffix_matches = self.longest[failure_links]
            self.shorter[matches[matches != NO_PIECE]] = suffix_matches[
                matches != NO_PIECE
            ]
            self.longest[frontier] = np.where(
                matches != NO_PIECE, matches, suffix_matches
            )
            transitions = self.table[frontier]
            fallback = self.table[failure_links]
            self.table[frontier] = np.where(transitions > 0, transitions, fallback)
            frontier = transitions[transitions > 0]
            failure_links = fallback[transitions > 0]

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        return self.table[self.table[states, data >> 4], data & 15 | 16]


class PieceSearch:
    """Segments words into pieces, indexed in `scores` order. The next four indices are unknown characters of 1-4 bytes.

    A word in `symbols` is accepted as a single piece without any merges.
    """

    def __init__(
        self, scores: Mapping[str, float], by_merges: bool, symbols: Container[str] = ()
    ):
        self.scores = scores
        self.by_merges = by_merges
        self.symbols = symbols
        self.texts = [*scores, "", "", "", ""]
        self.automaton = AhoCorasickAutomaton(
            [piece.encode() for piece in scores], len(self.texts)
        )
        # If a piece's last character is out of vocabulary, end its chain of output links with an unknown character.
        for piece_idx, piece in enumerate(scores):
            if (
                piece[-1] not in scores
                and self.automaton.shorter[piece_idx] == NO_PIECE
            ):
                self.automaton.shorter[piece_idx] = (
                    len(scores) + len(piece[-1].encode()) - 1
                )
        self.lengths = np.array(
            [*(len(piece.encode()) for piece in scores), 1, 2, 3, 4]
        )
        self.gains = np.array(
            [*scores.values(), *[min(scores.values()) - _UNKNOWN_PENALTY] * 4]
        ) * (not by_merges)
        # Pair validity is cached at two levels: a dict keyed by pair, and an array of recent results for NumPy lookups.
        self.verdicts = BoundedCache(self._stay_apart)
        self.latest = np.full(_PAIR_SLOTS, -1)

    def best_paths(self, data: np.ndarray) -> np.ndarray:
        """Return the best-path piece ending at each byte, or `NO_PIECE`, for words delimited by `BOUNDARY` bytes."""
        boundaries = np.flatnonzero(data == BOUNDARY)
        backpointers = self._last_pieces(data, boundaries[:-1])
        path = np.full(len(data), NO_PIECE)
        ends = boundaries[1:] - 1
        while len(ends := ends[data[ends] != BOUNDARY]):
            path[ends] = backpointers[ends]
            ends = ends - self.lengths[backpointers[ends]]
        return path

    def _last_pieces(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the last piece of the best path to each byte, in one forward pass. Ties go to the longest piece."""
        automaton = self.automaton
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        unknown_pieces = np.full(len(data), NO_PIECE)
        unknown_pieces[char_starts[1:] - 1] = (
            len(self.scores) + np.diff(char_starts) - 1
        )
        best_scores = np.where(data == BOUNDARY, 0, -np.inf)
        backpointers = np.full(len(data), len(self.scores))

        states = np.zeros(len(positions), np.int32)
        while len(positions) > 16:
            is_active = data[positions + 1] != BOUNDARY
            positions = ends = positions[is_active] + 1
            states = automaton.step(states[is_active], data[positions])
            pieces = automaton.longest[states]
            pieces = np.where(pieces != NO_PIECE, pieces, unknown_pieces[positions])
            while len(matched := np.flatnonzero(pieces != NO_PIECE)):
                ends, pieces = ends[matched], pieces[matched]
                prev_ends = ends - self.lengths[pieces]
                scores = best_scores[prev_ends] + self.gains[pieces]
                improved = np.flatnonzero(scores > best_scores[ends])
                improved = improved[
                    self._may_follow(
                        backpointers[prev_ends[improved]], pieces[improved]
                    )
                ]
                best_scores[ends[improved]], backpointers[ends[improved]] = (
                    scores[improved],
                    pieces[improved],
                )
                pieces = automaton.shorter[pieces]

        # The few remaining words may be very long, and at this batch size a scalar loop beats array operations.
        for end, state in zip(positions.tolist(), states):
            while data[end := end + 1] != BOUNDARY:
                state = automaton.step(state, data[end])
                piece = (
                    automaton.longest[state]
                    if automaton.longest[state] != NO_PIECE
                    else unknown_pieces[end]
                )
                while piece != NO_PIECE:
                    prev_end = end - self.lengths[piece]
                    if (
                        score := best_scores[prev_end] + self.gains[piece]
                    ) > best_scores[end] and self.verdicts[
                        backpointers[prev_end], piece
                    ]:
                        best_scores[end], backpointers[end] = score, piece
                    piece = automaton.shorter[piece]
        return backpointers

    def _may_follow(
        self, prev_pieces: np.ndarray, next_pieces: np.ndarray
    ) -> np.ndarray:
        pair_keys = prev_pieces * len(self.texts) + next_pieces
        cached = self.latest[pair_keys % _PAIR_SLOTS]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        is_valid = [
            self.verdicts[pair]
            for pair in zip(prev_pieces[misses].tolist(), next_pieces[misses].tolist())
        ]
        cached[misses] = self.latest[pair_keys[misses] % _PAIR_SLOTS] = pair_keys[
            misses
        ] << 1 | np.array(is_valid, bool)
        return cached & 1 == 1

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Check that BPE re-encodes a pair's text as the same pair. Unknown characters and word starts have no text."""
        if not self.by_merges:
            return True
        texts = [self.texts[piece] for piece in pair if self.texts[piece]]
        if len(texts) == 1 and texts[0] in self.symbols:
            return True
        tokens = list("".join(texts))
        while len(tokens) > 1:
            merge_scores = [
                self.scores.get(left + right, -math.inf)
                for left, right in pairwise(tokens)
            ]
            merge_idx = merge_scores.index(max(merge_scores))
            if merge_scores[merge_idx] == -math.inf:
                break
            tokens[merge_idx : merge_idx + 2] = [
                tokens[merge_idx] + tokens[merge_idx + 1]
            ]
        return tokens == texts
