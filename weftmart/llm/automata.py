"""Compile regular expressions into a single minimal byte-level DFA."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from re import _parser as syntax

import numpy as np

# Delimiter for concatenated texts: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF

_ANY_BYTE = frozenset(range(SEPARATOR))
_LANE_BYTES = 128


class Automaton:
    """A deterministic finite automaton (DFA) that matches multiple patterns at once.

    ``moves[state, byte]`` is the transition table, ``accepts[state]`` is a bitmask of matched
    patterns, and state 0 is the start state. An ``anchored`` automaton only accepts matches that
    begin at the first byte; an unanchored one accepts wherever a match ends. A ``backward``
    automaton reads text in reverse, so it accepts where matches begin. Patterns may use literals,
    character classes of literals and ranges, groups, ``(?i:...)``, alternation and greedy
    quantifiers.
    """

    def __init__(
        self, patterns: Sequence[str], anchored: bool = True, backward: bool = False
    ):
        if len(patterns) > 63:
            raise ValueError("an automaton tells at most 63 patterns apart")
        transitions, accept_masks = _ThompsonNFA(patterns, backward).determinised(
            anchored
        )
        self.moves, self.accepts = _minimise_dfa(transitions, accept_masks)

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive match end offsets in ascending order, and their pattern bitmasks.

        The data is split into lanes that are scanned speculatively in lockstep, each from the start
        state. Each lane is then rescanned from the previous lane's actual end state until it
        converges with the speculative run, which usually takes only a few bytes.
        """
        padded = data + bytes([SEPARATOR]) * (_LANE_BYTES - len(data) % _LANE_BYTES)
        text = np.frombuffer(padded, np.uint8)
        steps = np.ascontiguousarray(text.reshape(-1, _LANE_BYTES).T)
        states = np.empty(steps.shape, self.moves.dtype)
        current = np.zeros(steps.shape[1], self.moves.dtype)
        for step, row in zip(steps, states, strict=True):
            current = self.moves.take((current << 8) | step, out=row, mode="wrap")
        states = states.T.ravel()
        unverified = np.arange(_LANE_BYTES, len(text) - 1, _LANE_BYTES)
        while len(unverified):
            corrected = self.moves[states[unverified - 1], text[unverified]]
            changed = (corrected != states[unverified]) & (unverified < len(text) - 1)
            states[unverified] = corrected
            unverified = unverified[changed] + 1
        positions = np.flatnonzero((self.accepts > 0).take(states[: len(data)]))
        return positions, self.accepts[states[positions]]

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the exclusive ends of an anchored automaton's matches at ``start``, in order."""
        transitions, accept_masks, dead_state = self._plain_tables
        state = 0
        for position in range(start, len(data) + 1):
            if accept_masks[state]:
                yield position
            if position == len(data) or state == dead_state:
                return
            state = transitions[state][data[position]]

    @cached_property
    def _plain_tables(self) -> tuple[list, list, int]:
        return self.moves.tolist(), self.accepts.tolist(), int(self.moves[0, SEPARATOR])


class _ThompsonNFA:
    """An NFA built by Thompson's construction. State ``i`` is the accept state of pattern ``i``."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self._backward = backward
        self._reads: list[frozenset[int] | None] = [frozenset() for _ in patterns]
        self._onward: list[list[int]] = [[] for _ in patterns]
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self._entries = [
            self._sequence(tree, end, tree.state.flags)
            for end, tree in enumerate(trees)
        ]

    def determinised(self, anchored: bool) -> tuple[np.ndarray, np.ndarray]:
        """Convert to a DFA by subset construction over byte equivalence classes."""
        membership = [
            [byte in byte_set for byte in range(256)]
            for byte_set in set(self._reads) - {None}
        ]
        _, representatives, classes = np.unique(
            membership, axis=1, return_index=True, return_inverse=True
        )
        start = self._closure(self._entries)
        subsets = [start]
        state_ids = {start: 0}
        transitions = []
        while len(transitions) < len(subsets):
            row = []
            for byte in representatives.tolist():
                matching = (
                    state
                    for state in subsets[len(transitions)]
                    if byte in self._reads[state]
                )
                target = self._closure(self._onward[state][0] for state in matching)
                target = target if anchored else target | start
                if target not in state_ids:
                    state_ids[target] = len(subsets)
                    subsets.append(target)
                row.append(state_ids[target])
            transitions.append(row)
        accept_states = range(len(self._entries))
        accept_masks = [
            sum(1 << state for state in accept_states if state in subset)
            for subset in subsets
        ]
        return np.array(transitions)[:, classes.ravel()], np.array(
            accept_masks, np.int64
        )

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        seen, pending = set(), list(states)
        while pending:
            if (state := pending.pop()) not in seen:
                seen.add(state)
                pending += self._onward[state] if self._reads[state] is None else []
        return frozenset(state for state in seen if self._reads[state] is not None)

    def _state(self, byte_set: frozenset[int] | None, *targets: int) -> int:
        self._reads.append(byte_set)
        self._onward.append(list(targets))
        return len(self._reads) - 1

    def _sequence(self, items: Sequence, target: int, flags: int) -> int:
        """Compile ``items`` into a fragment that leads to ``target`` and return its entry state."""
        for opcode, value in items if self._backward else reversed(items):
            if opcode is syntax.SUBPATTERN:
                target = self._sequence(
                    value[3], target, (flags | value[1]) & ~value[2]
                )
            elif opcode is syntax.BRANCH:
                target = self._state(
                    None, *(self._sequence(x, target, flags) for x in value[1])
                )
            elif opcode is syntax.MAX_REPEAT:
                target = self._repeat(*value, target, flags)
            else:
                target = self._state(_byte_set(opcode, value, flags), target)
        return target

    def _repeat(
        self, min_count: int, max_count: int, items: Sequence, target: int, flags: int
    ) -> int:
        entry = self._state(None, target)
        if max_count == syntax.MAXREPEAT:
            self._onward[entry].append(self._sequence(items, entry, flags))
        else:
            for _ in range(max_count - min_count):
                entry = self._state(None, target, self._sequence(items, entry, flags))
        for _ in range(min_count):
            entry = self._sequence(items, entry, flags)
        return entry


def _byte_set(opcode: object, value: object, flags: int) -> frozenset[int]:
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _byte_set(syntax.LITERAL, value, flags)
    if opcode is syntax.IN and value[0][0] is syntax.NEGATE:
        return _ANY_BYTE - _byte_set(opcode, value[1:], flags)
    if opcode is syntax.IN:
        return frozenset().union(*(_byte_set(*part, flags) for part in value))
    if opcode is not syntax.LITERAL and opcode is not syntax.RANGE:
        raise ValueError(f"patterns can't use {opcode} {value}")
    literals = bytes(
        [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
    )
    return _ANY_BYTE.intersection(
        literals + literals.swapcase() if flags & re.IGNORECASE else literals
    )


def _minimise_dfa(
    transitions: np.ndarray, accept_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    distinct_transitions = np.unique(transitions, axis=1)
    block_ids, num_blocks = accept_masks, 0
    while True:
        signatures = np.column_stack([block_ids, block_ids[distinct_transitions]])
        _, first_states, block_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == num_blocks:
            break
        num_blocks = len(first_states)
    # Renumber blocks in order of their first state so that the start state remains 0.
    new_ids = first_states.argsort().argsort()[block_ids]
    representatives = np.sort(first_states)
    return (
        new_ids[transitions[representatives]].astype(np.int32, order="C"),
        accept_masks[representatives],
    )
