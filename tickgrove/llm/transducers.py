"""Deterministic weighted finite-state transducers, whose weights multiply under composition (Mohri, 1997)."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# (next state, output symbol, weight)
Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class Transducer:
    """A transition table indexed as ``arcs[state][symbol]``. State 0 is the initial state, and every state is final."""

    arcs: tuple[dict[str, Arc], ...]

    @classmethod
    def tabulate(
        cls,
        start: Hashable,
        transition: Callable[[Hashable, str], Arc],
        alphabet: Iterable[str],
    ) -> Transducer:
        """Build a transducer from a transition function by enumerating all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in alphabet:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(tuple(arcs))

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that applies ``other`` to this transducer's output."""

        def transition(state: tuple[int, int], symbol: str) -> Arc:
            left_state, intermediate_symbol, left_weight = self.arcs[state[0]][symbol]
            right_state, output, right_weight = other.arcs[state[1]][
                intermediate_symbol
            ]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.tabulate((0, 0), transition, self.arcs[0])

    def transduce(self, symbols: Iterable[str]) -> Iterator[tuple[str, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
