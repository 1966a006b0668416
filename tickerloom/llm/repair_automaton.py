"""Minimum-cost repair of conversation role order, reusing work across conversations with a common suffix.

A *signature* has one letter per turn: ``s``, ``u``, ``a`` or ``o`` for a system, user, assistant or other role, in
upper case if the text is truncated, and ``x`` for a turn that must be deleted. A well-formed conversation matches
``(s?(ua)+)?``. An *edit script* has one letter per edit: Delete, Insert, Keep or Rerole.

The optimal edits from a given turn onward depend only on the remaining suffix and the grammar state. Signatures are
therefore merged from their ends into an acyclic word graph with one node per distinct suffix, and each node is solved
once for all four states. As in incremental construction from sorted words (Daciuk et al. 2000), a node that is not on
the next signature's path is never needed again, so only one path of the graph is held in memory.
"""

from dataclasses import dataclass
from os.path import commonprefix
from typing import NamedTuple

DELETE = "D"
INSERT = "I"
KEEP = "K"
REROLE = "R"
STOP = ""
INVALID_SYMBOL = "x"

# Grammar states. Each expects one role, which leads to the next state; only START also accepts a system turn.
STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
EXPECTED_ROLE = "uuau"
NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
ACCEPTING_STATES = (START, AFTER_ASSISTANT)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )


class SuffixNode(NamedTuple):
    """Per state, the remaining cost relative to the cheapest state and the first edit of the optimal edit script.

    That edit transitions to a state of this node or the next, where the script continues. ``rise`` is this node's
    minimum cost minus the next node's.
    """

    rise: int
    excess: tuple[int, ...]
    edits: tuple[str, ...]


def _next_state_on_keep(state: int, symbol: str) -> int | None:
    if symbol.lower() == EXPECTED_ROLE[state]:
        return NEXT_STATE[state]
    return AFTER_SYSTEM if (state, symbol.lower()) == (START, "s") else None


class SuffixGraph:
    """Repairs signatures. If they arrive sorted by their reversed string, each suffix is solved only once."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._known: dict[tuple[str, tuple[int, ...]], SuffixNode] = {}
        self._ending = ""
        self._path = [
            self._settle(
                [[(0, STOP)] if state in ACCEPTING_STATES else [] for state in STATES]
            )
        ]
        self.nodes = 1

    def repair(self, signature: str) -> tuple[int, str]:
        """Return the minimum cost and its edit script, breaking ties lexicographically."""
        reversed_signature = signature[::-1]
        common_length = len(commonprefix([reversed_signature, self._ending]))
        del self._path[common_length + 1 :]
        for symbol in reversed_signature[common_length:]:
            self._path.append(self._node_before(symbol, self._path[-1].excess))
        self._ending = reversed_signature
        self.nodes += len(reversed_signature) - common_length
        return (
            sum(node.rise for node in self._path) + self._path[-1].excess[START],
            self._audit(),
        )

    def _node_before(self, symbol: str, suffix_costs: tuple[int, ...]) -> SuffixNode:
        """Return the memoized node for ``symbol`` prepended to a suffix with the given costs.

        Costs are relative, so there are few distinct nodes and a long path holds only references to them.
        """
        if (symbol, suffix_costs) not in self._known:
            penalty = self._costs.truncated * symbol.isupper()
            options = []
            for state in STATES:
                options.append([(self._costs.delete + suffix_costs[state], DELETE)])
                if symbol != INVALID_SYMBOL:
                    options[state].append(
                        (
                            self._costs.rerole
                            + penalty
                            + suffix_costs[NEXT_STATE[state]],
                            REROLE,
                        )
                    )
                if (next_state := _next_state_on_keep(state, symbol)) is not None:
                    options[state].append((penalty + suffix_costs[next_state], KEEP))
            self._known[symbol, suffix_costs] = self._settle(options)
        return self._known[symbol, suffix_costs]

    def _settle(self, options: list[list[tuple[int, str]]]) -> SuffixNode:
        """Build a node from the cheapest option per state, including the option of inserting a turn first.

        Two passes suffice because a third consecutive insertion would only complete a cycle.
        """
        for _ in range(2):
            for state in STATES:
                if options[NEXT_STATE[state]]:
                    options[state].append(
                        (
                            self._costs.insert + min(options[NEXT_STATE[state]])[0],
                            INSERT,
                        )
                    )
        costs, edits = zip(*map(min, options))
        return SuffixNode(min(costs), tuple(cost - min(costs) for cost in costs), edits)

    def _audit(self) -> str:
        edits = []
        state = START
        turns_left = len(self._ending)
        while edit := self._path[turns_left].edits[state]:
            edits.append(edit)
            if edit != DELETE:
                state = (
                    _next_state_on_keep(state, self._ending[turns_left - 1])
                    if edit == KEEP
                    else NEXT_STATE[state]
                )
            turns_left -= edit != INSERT
        return "".join(edits)
