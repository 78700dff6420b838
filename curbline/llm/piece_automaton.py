"""An Aho-Corasick automaton over byte strings, vectorized across texts."""

from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np

NO_PIECE = -1


class PieceAutomaton:
    """Finds all pieces that end at each byte. State 0 is the start state.

    ``longest`` maps each state to the longest piece that ends there. ``shorter`` holds the output links: for each
    piece, the longest piece that is a proper suffix of it. Failure links are compiled into the transition table,
    which is stored in blocks of 16 entries that a state shares copy-on-write with its failure state.
    """

    def __init__(self, pieces: Mapping[bytes, int]):
        children, piece_by_state = [{}], {}
        for piece, piece_id in pieces.items():
            state = 0
            for byte in piece:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            piece_by_state[state] = piece_id

        self._rows = np.zeros((len(children), 16), np.int32)
        self._blocks = np.zeros((len(children), 16), np.int32)
        self.longest = np.full(len(children), NO_PIECE)
        self.shorter = np.full(max(pieces.values(), default=0) + 1, NO_PIECE)
        queue = deque([(0, 0)])
        while queue:
            state, failure = queue.popleft()
            self.longest[state] = piece_by_state.get(state, self.longest[failure])
            if state in piece_by_state:
                self.shorter[piece_by_state[state]] = self.longest[failure]
            self._rows[state] = self._rows[failure]
            for byte, child in children[state].items():
                # Copy on write: copy the block to the slot indexed by the child state before modifying it.
                self._blocks[child] = self._blocks[self._rows[state, byte >> 4]]
                queue.append((child, self._blocks[child, byte & 15]))
                self._blocks[child, byte & 15] = self._rows[state, byte >> 4] = child

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each of ``states`` by the corresponding byte of ``data`` and return the next states."""
        return self._blocks.take(
            16 * self._rows.take(16 * states + (data >> 4)) + (data & 15)
        )

    def scan(self, text: bytes) -> Iterator[int]:
        """Yield the id of the longest piece that ends at each byte of a single text."""
        state = 0
        for byte in text:
            state = self._blocks.item(self._rows.item(state, byte >> 4), byte & 15)
            yield self.longest.item(state)
