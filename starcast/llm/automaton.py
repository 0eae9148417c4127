"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes."""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from re import _parser as syntax

import numpy as np

# Delimits texts that are scanned together. This byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_PATTERNS = 63
MAX_STATES = 50_000

_ALL_BYTES = frozenset(range(255))
_LANE_BYTES = 128
_CATEGORIES = {
    "CATEGORY_DIGIT": rb"\d",
    "CATEGORY_NOT_DIGIT": rb"\D",
    "CATEGORY_SPACE": rb"\s",
    "CATEGORY_NOT_SPACE": rb"\S",
    "CATEGORY_WORD": rb"\w",
    "CATEGORY_NOT_WORD": rb"\W",
}


@dataclass(frozen=True)
class Automaton:
    """A multi-pattern DFA.

    State ``s`` moves to ``transitions[s, classes[byte]]``. Bit ``i`` of ``accepts[s]`` is set if it accepts pattern ``i``.
    """

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    start: int

    @classmethod
    def matching(cls, patterns: Sequence[str]) -> "Automaton":
        """Build an anchored DFA that accepts when the bytes read so far match a pattern."""
        return (
            _PositionAutomaton(patterns, backwards=False)
            .determinised(floating=False)
            .minimised()
        )

    @classmethod
    def finding_starts(cls, patterns: Sequence[str]) -> "Automaton":
        """Build an unanchored DFA that reads text in reverse and accepts at each byte where a match starts."""
        return (
            _PositionAutomaton(patterns, backwards=True)
            .determinised(floating=True)
            .minimised()
        )

    def minimised(self) -> "Automaton":
        """Merge equivalent states using Moore's partition refinement."""
        _, representatives, groups = np.unique(
            self.accepts, return_index=True, return_inverse=True
        )
        n_groups = 0
        while len(representatives) > n_groups:
            n_groups = len(representatives)
            signatures = np.column_stack([groups, groups[self.transitions]])
            rows = signatures.view(f"V{signatures.strides[0]}").ravel()
            _, representatives, groups = np.unique(
                rows, return_index=True, return_inverse=True
            )
        return Automaton(
            self.classes,
            groups[self.transitions[representatives]],
            self.accepts[representatives],
            int(groups[self.start]),
        )

    def prospects(self) -> np.ndarray:
        """Return, for each state, a bitmask of the patterns accepted by it or any state reachable from it."""
        masks = self.accepts
        while not np.array_equal(
            updated := masks | np.bitwise_or.reduce(masks[self.transitions], axis=1),
            masks,
        ):
            masks = updated
        return masks

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions of the bytes that lead to an accepting state, and their pattern bitmasks.

        The input is split into lanes that run in lockstep, each speculatively from the start state. A lane whose
        actual entry state differs is rescanned until it converges with its previous run, usually within a few bytes.
        """
        n_classes = self.transitions.shape[1]
        table = (self.transitions * n_classes).astype(np.int32).ravel()
        padded = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(self.classes)
        steps = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        states = np.empty(steps.shape, np.int32)
        current = entry_states = np.full(
            steps.shape[1], self.start * n_classes, np.int32
        )
        for inputs, step_states in zip(steps, states):
            current = table.take(current + inputs, out=step_states, mode="clip")

        while len(lanes := np.flatnonzero(states[-1, :-1] != entry_states[1:]) + 1):
            current = entry_states[lanes] = states[-1, lanes - 1]
            for inputs, step_states in zip(steps, states):
                current = table[current + inputs[lanes]]
                differs = current != step_states[lanes]
                lanes, current = lanes[differs], current[differs]
                if not len(lanes):
                    break
                step_states[lanes] = current

        step, lane = np.nonzero(
            np.repeat(self.accepts != 0, n_classes).take(states, mode="clip")
        )
        positions = np.sort(lane * _LANE_BYTES + step)
        return (
            positions,
            self.accepts[
                states[positions % _LANE_BYTES, positions // _LANE_BYTES] // n_classes
            ],
        )


class _PositionAutomaton:
    """A position (Glushkov) NFA with one state per byte set in the patterns. State sets are stored as bitmasks."""

    def __init__(self, patterns: Sequence[str], backwards: bool):
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"one automaton takes at most {MAX_PATTERNS} patterns")
        self._backwards = backwards
        self._byte_sets: list[frozenset[int]] = [frozenset()]
        self._followers = [0]
        self._finals = []
        for pattern in patterns:
            tree = syntax.parse(pattern.encode())
            self._finals.append(self._sequence(tree, 1, tree.state.flags))
            if self._finals[-1] & 1:
                raise ValueError(f"{pattern!r} matches the empty text")

    def determinised(self, floating: bool) -> Automaton:
        """Convert to a DFA by subset construction. If ``floating``, matches are unanchored and may start at any byte."""
        byte_masks = [
            sum(
                1 << i for i, byte_set in enumerate(self._byte_sets) if byte in byte_set
            )
            for byte in range(256)
        ]
        class_masks = list(dict.fromkeys(byte_masks))
        subsets, state_ids, transitions = [1], {1: 0}, []
        for subset in subsets:
            reachable = 0
            for position in _bits(subset):
                reachable |= self._followers[position]
            targets = [reachable & class_mask | floating for class_mask in class_masks]
            for target in targets:
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    f"the patterns need over {MAX_STATES} states; use fewer counted repeats"
                )
            transitions.append([state_ids[target] for target in targets])
        accepts = [
            sum(1 << i for i, final in enumerate(self._finals) if subset & final)
            for subset in subsets
        ]
        return Automaton(
            bytes(map(class_masks.index, byte_masks)),
            np.array(transitions),
            np.array(accepts),
            0,
        )

    def _sequence(self, nodes: Iterable, end_states: int, flags: int) -> int:
        """Append parsed nodes after ``end_states`` and return the new end states."""
        for opcode, value in reversed(list(nodes)) if self._backwards else nodes:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, body = value
                end_states = self._sequence(
                    body, end_states, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                entry_states, end_states = end_states, 0
                for body in value[1]:
                    end_states |= self._sequence(body, entry_states, flags)
            elif opcode is syntax.MAX_REPEAT:
                end_states = self._repeat(*value, end_states, flags)
            else:
                state = 1 << len(self._byte_sets)
                self._byte_sets.append(_byte_set(opcode, value, flags))
                self._followers.append(0)
                self._connect(end_states, state)
                end_states = state
        return end_states

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        body: Iterable,
        end_states: int,
        flags: int,
    ) -> int:
        unbounded = max_count is syntax.MAXREPEAT
        for _ in range(min_count - unbounded):
            end_states = self._sequence(body, end_states, flags)
        if unbounded:
            first_position = len(self._byte_sets)
            loop_ends = self._sequence(body, end_states, flags)
            loop_starts = (
                self._followers[next(_bits(end_states))]
                >> first_position
                << first_position
            )
            self._connect(loop_ends, loop_starts)
            return loop_ends if min_count else loop_ends | end_states
        current_ends = end_states
        for _ in range(max_count - min_count):
            current_ends = self._sequence(body, current_ends, flags)
            end_states |= current_ends
        return end_states

    def _connect(self, sources: int, targets: int) -> None:
        for source in _bits(sources):
            self._followers[source] |= targets


def _byte_set(opcode, value, flags: int) -> frozenset[int]:
    """Return the set of bytes matched by a parsed single-character node."""
    if opcode is syntax.IN:
        negated = value[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_byte_set(*member, flags) for member in value[negated:])
        )
        return _ALL_BYTES - members if negated else members
    if opcode is syntax.NOT_LITERAL:
        return _ALL_BYTES - _byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _ALL_BYTES if flags & re.DOTALL else _ALL_BYTES - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(
            b"".join(re.findall(_CATEGORIES[value.name], bytes(_ALL_BYTES)))
        )
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        literals = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return _ALL_BYTES.intersection(
            literals + literals.swapcase() if flags & re.IGNORECASE else literals
        )
    raise ValueError(f"a finite automaton over bytes has no {opcode}")


def _bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1
