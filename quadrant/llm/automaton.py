"""A minimal DFA that finds the match start offsets of multiple regex patterns.

The DFA scans its input in reverse, so an accepting state marks the start of a match, as required
for leftmost matching.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np

SEPARATOR = b"\xff"  # Never occurs in valid UTF-8 and is not matched by any pattern.
MAX_PATTERNS = 63
MAX_STATES = 50_000
LANE_BYTES = 256

_SINGLE_BYTE = re.compile(
    rb"\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\[^0-9AbBZ]|[^\\()|?*+{^$]",
    re.DOTALL,
)
_GROUP = re.compile(rb"\((?!\?)|\(\?:|\(\?P<\w+>")
_REPEAT = re.compile(rb"(?:([?*+])|\{(\d+)(,?)(\d*)\})\??")


class Automaton(NamedTuple):
    """A DFA stored as flat arrays. A state's id is its row offset in the transition table."""

    byte_classes: bytes
    transitions: np.ndarray
    accepted: np.ndarray
    initial: int

    def match_starts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return ascending match start offsets and a bitmask of the patterns matching at each."""
        n_lanes = len(data) // LANE_BYTES + 1
        classes = data.ljust(n_lanes * LANE_BYTES, SEPARATOR)[::-1].translate(
            self.byte_classes
        )
        classes_by_step = (
            np.frombuffer(classes, np.uint8).reshape(n_lanes, LANE_BYTES).T.copy()
        )
        states_by_step = np.empty(classes_by_step.shape, np.int32)
        lane_states = np.full(n_lanes, self.initial, np.int32)
        for step, lane_classes in enumerate(classes_by_step):
            lane_states = states_by_step[step] = self.transitions.take(
                lane_states + lane_classes
            )
        states = states_by_step.T.ravel()

        # Each lane started speculatively from the initial state. Propagate the correct state across
        # each lane boundary until the two converge, which almost always takes only a few bytes.
        state_view = memoryview(states)
        transitions = memoryview(self.transitions)
        for boundary in range(LANE_BYTES, len(classes), LANE_BYTES):
            for offset in range(boundary, len(classes)):
                state = transitions[state_view[offset - 1] + classes[offset]]
                if state == state_view[offset]:
                    break
                state_view[offset] = state

        offsets = np.flatnonzero((self.accepted != 0).take(states))[::-1]
        return len(classes) - 1 - offsets, self.accepted[states[offsets]]


def compile_patterns(patterns: Sequence[re.Pattern[bytes]]) -> Automaton:
    """Compile patterns into a single DFA by subset construction, then minimise it.

    Supports literals, character classes, groups, alternation and quantifiers. Anchors, lookaround,
    backreferences and patterns that match the empty string are rejected.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"one automaton holds at most {MAX_PATTERNS} patterns")
    nfa = _GlushkovAutomaton()
    roots = [_PatternParser(pattern, nfa).read() for pattern in patterns]
    entry_positions = frozenset().union(*(root.last for root in roots))
    positions_by_byte = [
        frozenset(pos for pos, allowed in enumerate(nfa.allowed) if byte in allowed)
        for byte in range(256)
    ]
    classes = list(dict.fromkeys(positions_by_byte))

    subsets: list[frozenset[int]] = [frozenset()]
    state_ids, table = {subsets[0]: 0}, []
    while len(table) < len(subsets):
        reachable = entry_positions.union(
            *(nfa.before[pos] for pos in subsets[len(table)])
        )
        targets = [reachable & positions for positions in classes]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        table.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                "the patterns need too many states; avoid long counted repeats"
            )

    accepted = [
        sum(1 << i for i, root in enumerate(roots) if root.first & subset)
        for subset in subsets
    ]
    byte_classes = bytes(classes.index(positions) for positions in positions_by_byte)
    return _minimise_dfa(byte_classes, np.array(table), np.array(accepted, np.int64))


def _minimise_dfa(
    byte_classes: bytes, table: np.ndarray, accepted: np.ndarray
) -> Automaton:
    """Merge equivalent DFA states using Moore's partition refinement algorithm."""
    group_ids, n_groups = accepted, 0
    while True:
        signatures = np.column_stack([group_ids, group_ids[table]])
        _, states, group_ids = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(states) == n_groups:
            break
        n_groups = len(states)
    width = table.shape[1]
    transitions = (group_ids[table[states]] * width).astype(np.int32).ravel()
    return Automaton(
        byte_classes,
        transitions,
        np.repeat(accepted[states], width),
        int(group_ids[0]) * width,
    )


class _Fragment(NamedTuple):
    """A subexpression: whether it matches the empty string, and its first and last positions."""

    optional: bool = True
    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()


class _GlushkovAutomaton:
    """A Glushkov NFA that stores the allowed bytes and the predecessors of each position."""

    def __init__(self) -> None:
        self.allowed: list[bytes] = []
        self.before: list[set[int]] = []

    def single(self, allowed: bytes) -> _Fragment:
        positions = frozenset([len(self.allowed)])
        self.allowed.append(allowed)
        self.before.append(set())
        return _Fragment(False, positions, positions)

    def chain(self, left: _Fragment, right: _Fragment) -> _Fragment:
        for position in right.first:
            self.before[position] |= left.last
        return _Fragment(
            left.optional and right.optional,
            left.first | right.first if left.optional else left.first,
            left.last | right.last if right.optional else right.last,
        )

    def repeat(
        self, build: Callable[[], _Fragment], n_min: int, n_max: int | None
    ) -> _Fragment:
        copies = [build() for _ in range(max(n_min, 1) if n_max is None else n_max)]
        if n_max is None:
            self.chain(copies[-1], copies[-1])
        copies[n_min:] = [copy._replace(optional=True) for copy in copies[n_min:]]
        return reduce(self.chain, copies, _Fragment())


class _PatternParser:
    """Parses a pattern into fragment factories, since quantifiers can need multiple copies."""

    def __init__(self, pattern: re.Pattern[bytes], nfa: _GlushkovAutomaton):
        self._text = pattern.pattern
        self._flags = pattern.flags
        self._positions = nfa
        self._at = 0

    def read(self) -> _Fragment:
        root = self._alternatives()()
        if self._at < len(self._text) or root.optional or self._flags & re.VERBOSE:
            raise ValueError(f"{self._text!r} cannot be part of an automaton")
        return root

    def _take(self, token: re.Pattern[bytes] | bytes) -> re.Match[bytes] | None:
        if match := re.compile(token).match(self._text, self._at):
            self._at = match.end()
        return match

    def _alternatives(self) -> Callable[[], _Fragment]:
        factories = list(iter(self._item, None))
        rest = self._alternatives() if self._take(rb"\|") else None

        def build() -> _Fragment:
            branch = reduce(
                self._positions.chain, (factory() for factory in factories), _Fragment()
            )
            return (
                _Fragment(*(a | b for a, b in zip(branch, rest()))) if rest else branch
            )

        return build

    def _item(self) -> Callable[[], _Fragment] | None:
        if self._take(_GROUP):
            build = self._alternatives()
            self._take(rb"\)")
        elif atom := self._take(_SINGLE_BYTE):
            allowed = b"".join(
                re.findall(atom[0], bytes(range(SEPARATOR[0])), self._flags)
            )
            build = partial(self._positions.single, allowed)
        else:
            return None
        if not (quantifier := self._take(_REPEAT)):
            return build
        symbol, n_min, comma, n_max = quantifier.groups()
        if symbol:
            bounds = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}[symbol]
        else:
            bounds = int(n_min), None if comma and not n_max else int(n_max or n_min)
        return partial(self._positions.repeat, build, *bounds)
