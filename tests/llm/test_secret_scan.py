"""Test the regex automaton used for secret scanning. All credentials are synthetic."""

import random
import re

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, read_texts_by_id
from weftmart.llm.automata import Automaton

FRAGMENTS = [
    *"token TOKEN passwd password api_key ApiKey secret ſecret toKen AKIA 0123456789".split(),
    *"abcdef ABCDEFGH é 😀 = : \" ' . @ :// ghp_ eyJ .eyJ xoxb- sk_live_ AIza".split(),
    *(" ", " " * 300, "\n", "Bearer ", "f" * 23, "-----BEGIN PRIVATE KEY-----"),
]


def test_scan_propagates_state_across_lanes():
    automaton = Automaton(["x(aa)*y", "a{3}y"], anchored=False)
    for count in (1000, 1001):
        positions, patterns = automaton.scan(b"x" + b"a" * count + b"y")
        assert (positions.tolist(), patterns.tolist()) == ([count + 1], [3 - count % 2])


def test_equivalent_patterns_minimise_to_same_state_count():
    state_counts = {
        len(Automaton([x]).moves) for x in ("(a|b)*abb", "(a*b*)*abb|abb", "[ab]*ab{2}")
    }
    assert state_counts == {5}


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a*?"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        Automaton([pattern])
