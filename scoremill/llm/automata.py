"""Learn the format of a set of strings as a probabilistic automaton.

Uses ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the examples, then merge each
state into an earlier one whose suffix distribution is indistinguishable under a Hoeffding test.
"""

import math
import string
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

# A symbol is a string of the characters it matches. Each class below is a single symbol.
CHARACTER_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CHAR_TO_CLASS = {
    character: members for members in CHARACTER_CLASSES for character in members
}
_END_SYMBOL = ""
_FIXED_PREFIX_SHARE = 0.2
_FIXED_PREFIX_EXAMPLES = 4


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """Per-state transitions (character to next state and cost) and termination costs, in bits."""

    steps: list[dict[str, tuple[int, float]]]
    endings: list[float]
    shortest: int

    def bits(self, candidate: str) -> float:
        """Return the string's negative log2 probability, or infinity if it is not accepted."""
        if len(candidate) < self.shortest:
            return math.inf
        state, total_bits = self._walk(candidate, 0, 0.0)
        return total_bits + self.endings[state]

    def matches(
        self,
        text: str,
        spans: Sequence[tuple[int, int]],
        baseline_bits: Callable[[int, int], float],
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (start, end, bits) for matches covering one or more ``spans`` (start, end).

        Paths that meet the minimum length and reach the same state have identical continuations.
        Only the best relative to ``baseline_bits`` is kept, so the text is scanned in a single
        pass regardless of the number of spans.
        """
        paths, offset = [], 0
        for span_start, end in spans:
            segment, offset = text[offset:end], end
            paths = [
                (start, *self._walk(segment, state, bits))
                for start, state, bits in paths
            ]
            paths.append((span_start, *self._walk(text[span_start:end], 0, 0.0)))
            paths = [path for path in paths if path[2] < math.inf]
            if eligible_paths := [
                path for path in paths if end - path[0] >= self.shortest
            ]:
                for start, state, bits in eligible_paths:
                    if self.endings[state] < math.inf:
                        yield start, end, bits + self.endings[state]
                if len(eligible_paths) > 1:
                    eligible_paths.sort(
                        key=lambda path: baseline_bits(path[0], end) - path[2]
                    )
                    paths[: len(eligible_paths)] = {
                        path[1]: path for path in eligible_paths
                    }.values()

    def _walk(self, text: str, state: int, total_bits: float) -> tuple[int, float]:
        for character in text:
            transition = self.steps[state].get(character)
            if transition is None:
                return state, math.inf
            state = transition[0]
            total_bits = total_bits + transition[1]
        return state, total_bits


def learn_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Learn an automaton from one or more examples. A lower ``significance`` merges more states."""
    examples = sorted(set(examples))
    core_states = [_build_prefix_tree(examples)]
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    while frontier := _get_frontier_edges(core_states):
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        state = parent.children[symbol]
        compatible = [
            other for other in core_states if _are_compatible(other, state, tolerance)
        ]
        if compatible:
            # A rarely visited state passes every test, so pick the merge target by likelihood.
            parent.children[symbol] = max(
                compatible, key=lambda other: _log_likelihood(other, state)
            )
            _merge_states(parent.children[symbol], state)
        else:
            core_states.append(state)
    return _build_automaton(core_states, min(map(len, examples)))


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    """Build a prefix tree with literals in frequent prefixes and character classes elsewhere."""
    prefix_counts = Counter(
        text[: end + 1] for text in examples for end in range(len(text))
    )
    min_support = max(_FIXED_PREFIX_EXAMPLES, _FIXED_PREFIX_SHARE * len(examples))
    root = _State()
    for text in examples:
        state = root
        for end, character in enumerate(text):
            is_fixed = prefix_counts[text[: end + 1]] >= min_support
            symbol = character if is_fixed else _CHAR_TO_CLASS.get(character, character)
            state.counts[symbol] += 1
            if symbol not in state.children:
                state.children[symbol] = _State()
            state = state.children[symbol]
        state.counts[_END_SYMBOL] += 1
    return root


def _get_frontier_edges(core_states: list[_State]) -> list[tuple[_State, str]]:
    core_set = set(core_states)
    return [
        (s, symbol)
        for s in core_states
        for symbol, child in s.children.items()
        if child not in core_set
    ]


def _are_compatible(core_state: _State, candidate: _State, tolerance: float) -> bool:
    pairs = deque([(core_state, candidate)])
    while pairs:
        left, right = pairs.popleft()
        n, m = left.counts.total(), right.counts.total()
        hoeffding_bound = tolerance * (n**-0.5 + m**-0.5)
        if hoeffding_bound >= 1:
            continue
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[s] / n - right.counts[s] / m) > hoeffding_bound
            for s in symbols
        ):
            return False
        pairs.extend(
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        )
    return True


def _log_likelihood(core_state: _State, candidate: _State) -> float:
    visits = core_state.counts.total()
    return sum(
        n * math.log(core_state.counts[s] / visits + 1e-6)
        for s, n in candidate.counts.items()
    )


def _merge_states(core_state: _State, candidate: _State) -> None:
    pairs = [(core_state, candidate)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                pairs.append((target.children[symbol], child))


def _build_automaton(states: list[_State], min_length: int) -> Automaton:
    state_ids = {state: index for index, state in enumerate(states)}
    transition_table, end_costs = [], []
    for state in states:
        visits, transitions = state.counts.total(), {}
        # Add literal transitions last so they override character class transitions.
        for symbol in sorted(state.children, key=len, reverse=True):
            cost = math.log2(visits * len(symbol) / state.counts[symbol])
            transitions |= dict.fromkeys(
                symbol, (state_ids[state.children[symbol]], cost)
            )
        transition_table.append(transitions)
        end_costs.append(
            math.log2(visits / state.counts[_END_SYMBOL])
            if state.counts[_END_SYMBOL]
            else math.inf
        )
    return Automaton(transition_table, end_costs, min_length)
