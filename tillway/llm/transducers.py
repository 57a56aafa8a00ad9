"""Deterministic weighted finite-state transducers. Composition multiplies the weights."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

# Maps (state, input symbol) to (next state, output symbol, weight).
TransitionFn = Callable[[Hashable, Hashable], tuple[Hashable, Hashable, float]]


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state and a transition function."""

    start: Hashable
    step: TransitionFn

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with ``other``, which takes this transducer's output as its input."""

        def step(state: tuple, symbol: Hashable) -> tuple[tuple, Hashable, float]:
            first_state, intermediate_symbol, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(
                state[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def compile(self, alphabet: Iterable[Hashable]) -> "ArcTable":
        """Build the transition table for all reachable states."""
        symbols = list(alphabet)
        states = [self.start]
        state_ids = {self.start: 0}
        arcs = []
        for state in states:
            arcs.append({})
            for symbol in symbols:
                next_state, output, weight = self.step(state, symbol)
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                arcs[-1][symbol] = (state_ids[next_state], output, weight)
        return ArcTable(arcs)


@dataclass(frozen=True)
class ArcTable:
    """A compiled transducer with integer state ids that needs one lookup per input symbol."""

    arcs: list[dict[Hashable, tuple[int, Hashable, float]]]

    def run(self, symbols: Iterable[Hashable]) -> Iterator[tuple[Hashable, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
