"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product

# (output symbol, weight, next state)
Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A weighted FST with integer states. ``arcs[state][symbol]`` lists the outgoing arcs."""

    starts: Sequence[int]
    arcs: Sequence[Sequence[Sequence[Arc]]]
    finals: Sequence[float]

    @classmethod
    def explore(
        cls,
        n_symbols: int,
        start_states: Iterable[Hashable],
        transition: Callable[[Hashable, int], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start_states`` via ``transition``."""
        states = list(start_states)
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        start_ids, arcs = range(len(states)), []

        def get_or_add_state(state: Hashable) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        while len(arcs) < len(states):
            arcs_by_symbol = (
                transition(states[len(arcs)], symbol) for symbol in range(n_symbols)
            )
            arcs.append(
                [
                    [
                        (out, weight, get_or_add_state(dst))
                        for out, weight, dst in symbol_arcs
                    ]
                    for symbol_arcs in arcs_by_symbol
                ]
            )
        return cls(start_ids, arcs, [float(final(state)) for state in states])

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer containing the paths of both this one and ``other``."""
        fsts = (self, other)

        def transition(state: tuple[int, int], symbol: int) -> Iterable[Arc]:
            fst_index, src = state
            return (
                (out, weight, (fst_index, dst))
                for out, weight, dst in fsts[fst_index].arcs[src][symbol]
            )

        start_states = [
            (fst_index, start)
            for fst_index in (0, 1)
            for start in fsts[fst_index].starts
        ]
        return self.explore(
            len(self.arcs[0]),
            start_states,
            transition,
            lambda s: fsts[s[0]].finals[s[1]],
        )

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: int) -> Iterable[Arc]:
            for intermediate, left_weight, left_dst in self.arcs[state[0]][symbol]:
                for out, right_weight, right_dst in other.arcs[state[1]][intermediate]:
                    yield out, left_weight * right_weight, (left_dst, right_dst)

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return self.explore(
            len(self.arcs[0]),
            product(self.starts, other.starts),
            transition,
            final_weight,
        )

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the total weight of all paths that accept ``symbols`` (forward algorithm)."""
        state_weights = dict.fromkeys(self.starts, 1.0)
        for symbol in symbols:
            next_weights: dict[int, float] = defaultdict(float)
            for state, prefix_weight in state_weights.items():
                for _, weight, dst in self.arcs[state][symbol]:
                    next_weights[dst] += prefix_weight * weight
            state_weights = next_weights
        return sum(
            weight * self.finals[state] for state, weight in state_weights.items()
        )
