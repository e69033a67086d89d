"""Deterministic weighted finite-state transducers, with composition and compilation to a transition table."""

from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the weight added to the path."""

    state: Hashable
    output: int
    weight: float = 0.0


class Transducer(NamedTuple):
    """A start state and a transition function from (state, symbol) to an arc. All states are final."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that `second` reads the output of `first`. States are paired and weights summed."""

    def transition(state: tuple, symbol: int) -> Arc:
        first_arc = first.arc(state[0], symbol)
        second_arc = second.arc(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight + second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


class CompiledTransducer:
    """A transition table over a transducer's reachable states, for the input symbols in `range(num_symbols)`."""

    def __init__(self, transducer: Transducer, num_symbols: int):
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self.arcs: list[list[Arc]] = []
        while len(self.arcs) < len(states):
            outgoing_arcs = [
                transducer.arc(states[len(self.arcs)], symbol)
                for symbol in range(num_symbols)
            ]
            for arc in outgoing_arcs:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            self.arcs.append(
                [arc._replace(state=state_ids[arc.state]) for arc in outgoing_arcs]
            )

    def weigh(self, symbols: Iterable[int]) -> float:
        """Return the total path weight for the input sequence `symbols`."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
        return total
