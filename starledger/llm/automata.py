"""Probabilistic automata learned from example strings by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The examples are loaded into a frequency prefix
tree. Starting from the root, each state is merged into the first retained state that is compatible
with it under the Hoeffding bound. If there is none, the state is retained.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

_END_SYMBOL = ""

# Smoothing pseudocount that reserves probability mass for a state's unseen symbols.
_UNSEEN_PSEUDOCOUNT = 0.5

# Log probability of an unseen character, assuming a uniform distribution over printable ASCII.
_UNIFORM_CHAR_LOG_PROB = -math.log(95)


class Automaton(NamedTuple):
    """Per-state transitions (log probability, next state) and unseen-symbol log probabilities."""

    moves: list[dict[str, tuple[float, int]]]
    escapes: list[float]

    def log_likelihood(self, text: str) -> float:
        """Return the natural log of the probability of emitting ``text`` and then terminating."""
        state, total = 0, 0.0
        for symbol in (*text, _END_SYMBOL):
            log_prob, state = self.moves[state].get(symbol) or (
                self.escapes[state],
                state,
            )
            total += log_prob
        return total


class _State:
    """An automaton state with its visit count, symbol counts and outgoing transitions."""

    def __init__(self) -> None:
        self.visits = 0
        self.counts: Counter[str] = Counter()
        self.next: dict[str, _State] = {}


def learn_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from ``examples``. A lower ``significance`` merges more states."""
    retained_states = [_build_prefix_tree(examples)]
    hoeffding_factor = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier_transitions(retained_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.next[symbol]
        merge_target = next(
            (
                state
                for state in reversed(retained_states)
                if _are_compatible(state, candidate, hoeffding_factor)
            ),
            None,
        )
        if merge_target is None:
            retained_states.append(candidate)
        else:
            parent.next[symbol] = merge_target
            _merge_states(merge_target, candidate)
    return _build_automaton(retained_states)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in (*example, _END_SYMBOL):
            state.visits += 1
            state.counts[symbol] += 1
            if symbol != _END_SYMBOL:
                state = state.next.get(symbol) or state.next.setdefault(
                    symbol, _State()
                )
    return root


def _get_frontier_transitions(
    retained_states: list[_State],
) -> list[tuple[_State, str]]:
    """Return the transitions from retained states to unprocessed prefix tree states."""
    retained_set = set(retained_states)
    return [
        (state, s)
        for state in retained_states
        for s, child in state.next.items()
        if child not in retained_set
    ]


def _are_compatible(
    retained: _State, candidate: _State, hoeffding_factor: float
) -> bool:
    """Check whether two states and all their descendant pairs pass the Hoeffding test."""
    stack = [(retained, candidate)]
    while stack:
        left, right = stack.pop()
        tolerance = hoeffding_factor * (left.visits**-0.5 + right.visits**-0.5)
        if tolerance >= 1:
            continue
        for symbol in left.counts | right.counts:
            frequency_diff = (
                left.counts[symbol] / left.visits - right.counts[symbol] / right.visits
            )
            if abs(frequency_diff) > tolerance:
                return False
        stack += [
            (left.next[s], child) for s, child in right.next.items() if s in left.next
        ]
    return True


def _merge_states(retained: _State, candidate: _State) -> None:
    """Merge the subtree at ``candidate`` into ``retained`` and its successors, summing counts."""
    stack = [(retained, candidate)]
    while stack:
        target, source = stack.pop()
        target.visits += source.visits
        target.counts.update(source.counts)
        for symbol, child in source.next.items():
            if symbol in target.next:
                stack.append((target.next[symbol], child))
            else:
                target.next[symbol] = child


def _build_automaton(states: list[_State]) -> Automaton:
    state_ids = {state: index for index, state in enumerate(states)}
    transitions = [
        {
            symbol: (
                math.log(count / (state.visits + _UNSEEN_PSEUDOCOUNT)),
                state_ids[state.next.get(symbol, state)],
            )
            for symbol, count in state.counts.items()
        }
        for state in states
    ]
    unseen_log_probs = [
        math.log(_UNSEEN_PSEUDOCOUNT / (state.visits + _UNSEEN_PSEUDOCOUNT))
        + _UNIFORM_CHAR_LOG_PROB
        for state in states
    ]
    return Automaton(transitions, unseen_log_probs)
