"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers.

Words are mapped to symbols, and each transducer's output feeds the next. Negation and reported
speech neutralise insults and threats before they are scored, and the final transducer adds weight
for targeted abuse. A clause's weight is the sum along its path through the composed transducer.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce

import numpy as np

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT INTENSIFIER HARM INTENT TARGET NEGATION REPORT OPEN_QUOTE CLOSE_QUOTE END THREAT",
    start=0,
)

# Contributions to a clause's weight, relative to one plain insult.
INSULT_WEIGHT = 1.0
INTENSIFIED_WEIGHT = 1.5
TARGETED_INSULT_WEIGHT = 2.0
TARGETED_THREAT_WEIGHT = 5.0
NEGATED_WEIGHT = 0.02
REPORTED_WEIGHT = 0.1

# A run of more than this many neutral words is treated as a clause boundary.
MAX_GAP = 3

_ABUSE_SYMBOLS = (Symbol.INSULT, Symbol.THREAT)


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose ``arc(state, symbol)`` returns (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with ``other``, which consumes its output."""

        def composed_arc(states: tuple, symbol: Symbol) -> tuple:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer((self.start, other.start), composed_arc)

    def table(self) -> list[list[tuple[int, float]]]:
        """Tabulate (next state, weight) by reachable state and symbol. ``END`` resets to state 0."""
        states, rows = [self.start], []
        while len(rows) < len(states):
            row = []
            for symbol in Symbol:
                next_state, _, weight = self.arc(states[len(rows)], symbol)
                next_state = self.start if symbol == Symbol.END else next_state
                if next_state not in states:
                    states.append(next_state)
                row.append((states.index(next_state), weight))
            rows.append(row)
        return rows


def _threat_transition(armed: bool, symbol: Symbol) -> tuple:
    """Rewrite a harm verb as a threat if it follows an intent word such as "will" or "gonna"."""
    output = Symbol.THREAT if armed and symbol == Symbol.HARM else symbol
    return armed or symbol == Symbol.INTENT, output, 0.0


def _negation_transition(negated: bool, symbol: Symbol) -> tuple:
    """Neutralise abuse after a negation, until the clause ends or a second negation cancels it."""
    if negated and symbol in _ABUSE_SYMBOLS:
        return negated, Symbol.WORD, NEGATED_WEIGHT
    return negated != (symbol == Symbol.NEGATION), symbol, 0.0


def _reported_speech_transition(reported: bool, symbol: Symbol) -> tuple:
    """Neutralise abuse that is quoted or follows a reporting verb such as "said"."""
    if reported and symbol in _ABUSE_SYMBOLS:
        return reported, Symbol.WORD, REPORTED_WEIGHT
    starts_report = symbol in (Symbol.REPORT, Symbol.OPEN_QUOTE)
    return starts_report or (reported and symbol != Symbol.CLOSE_QUOTE), symbol, 0.0


def _insult_transition(intensified: bool, symbol: Symbol) -> tuple:
    """Score each remaining insult, with more weight right after an intensifier such as "total"."""
    weight = INTENSIFIED_WEIGHT if intensified else INSULT_WEIGHT
    return symbol == Symbol.INTENSIFIER, symbol, weight * (symbol == Symbol.INSULT)


def _target_transition(last: Symbol, symbol: Symbol) -> tuple:
    """Add weight for an insult before or after a target, and for a threat followed by a target."""
    if {last, symbol} == {Symbol.INSULT, Symbol.TARGET}:
        return Symbol.WORD, symbol, TARGETED_INSULT_WEIGHT
    if (last, symbol) == (Symbol.THREAT, Symbol.TARGET):
        return symbol, symbol, TARGETED_THREAT_WEIGHT
    return symbol if symbol in (*_ABUSE_SYMBOLS, Symbol.TARGET) else last, symbol, 0.0


CASCADE = (
    Transducer(False, _threat_transition),
    Transducer(False, _negation_transition),
    Transducer(False, _reported_speech_transition),
    Transducer(False, _insult_transition),
    Transducer(Symbol.WORD, _target_transition),
)


def clause_weights(symbols: bytes) -> list[float]:
    """Return the weight of each clause that the grammar matches, in order."""
    if Symbol.INSULT not in symbols and Symbol.HARM not in symbols:
        return []
    transitions = _build_transition_table()
    delimiter = bytes([Symbol.END])
    weights = []
    for clause in symbols.replace(
        bytes([Symbol.WORD]) * (MAX_GAP + 1), delimiter
    ).split(delimiter):
        state, total = 0, 0.0
        for symbol in clause:
            state, weight = transitions[state][symbol]
            total += weight
        if total:
            weights.append(total)
    return weights


def count_words(symbols: bytes) -> int:
    """Count the symbols that represent words, excluding punctuation."""
    return int(np.count_nonzero(np.frombuffer(symbols, np.uint8) < Symbol.OPEN_QUOTE))


@cache
def _build_transition_table() -> list[list[tuple[int, float]]]:
    return reduce(Transducer.then, CASCADE).table()
