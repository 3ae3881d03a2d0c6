"""Find the minimum-cost edits that make a conversation's roles alternate, as a DAG shortest path.

A node is a position between two turns paired with the state of the grammar ``(s?(ua)+)?`` there. A
path's weight is packed into one integer: the high bits hold the cost, and the low bits hold the
audit edit codes, one octal digit each, left-aligned and zero-padded to a fixed width. The smallest
integer is therefore the cheapest path, with ties broken lexicographically.

Turns are passed in as a signature with two characters per turn: the role's initial, and a status of
``SOUND``, ``TRUNCATED`` or ``WORTHLESS``. ``CLOSING`` follows a conversation's last turn.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import batched
from typing import NamedTuple

# States, by what was last seen: nothing, a system prompt, a user turn, an assistant turn, or the end.
START, BRIEFED, ASKED, ANSWERED, END = range(5)
SOUND = "+"
TRUNCATED = "~"
WORTHLESS = "-"
CLOSING = "$$"

_EXPECTED_ROLE = {START: "user", BRIEFED: "user", ASKED: "assistant", ANSWERED: "user"}
_NEXT_STATE = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
_DELETE, _INSERT, _KEEP, _REROLE = _DIGITS = "1234"
_DIGIT_TO_EDIT_CODE = str.maketrans(_DIGITS, "DIKR")
_DIGIT_BITS = 3


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for keeping a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class Transition(NamedTuple):
    """A state transition that consumes one turn or a sequence of turns."""

    entry: int
    exit: int
    cost: int
    digits: str


# The transitions from one layer of the DAG to the next.
Step = Sequence[Transition]


class Repair(NamedTuple):
    """A repair plan: each output message's source turn (-1 if inserted) and new role, if any."""

    cost: int
    audit: str
    sources: list[int]
    roles: list[str | None]


def find_best_paths(steps: Sequence[Step], exit: int) -> dict[int, Transition]:
    """Return the best path through all steps to ``exit`` from each state that can reach it."""
    max_digits = sum(
        max(len(transition.digits) for transition in step) for step in steps
    )
    low_bits = _DIGIT_BITS * max_digits
    low_mask = (1 << low_bits) - 1
    weights = {exit: 0}
    for step in reversed(steps):
        next_weights, weights = weights, {}
        for entry, next_state, cost, digits in step:
            if (suffix_weight := next_weights.get(next_state)) is not None:
                packed_cost = (cost + (suffix_weight >> low_bits)) << low_bits
                packed_edits = (int(digits or "0", 8) << low_bits) + (
                    suffix_weight & low_mask
                )
                weight = packed_cost + (packed_edits >> (_DIGIT_BITS * len(digits)))
                weights[entry] = min(weight, weights.get(entry, weight))
    return {
        entry: Transition(
            entry, exit, weight >> low_bits, f"{weight & low_mask:o}".rstrip("0")
        )
        for entry, weight in weights.items()
    }


def decode_best_path(steps: Sequence[Step], entry: int, exit: int) -> list[Transition]:
    """Decode the best path's digits into the transition taken at each step."""
    digits, offset, state, path = (
        find_best_paths(steps, exit)[entry].digits,
        0,
        entry,
        [],
    )
    for step in steps:
        transition = next(
            t for t in step if t.entry == state and digits.startswith(t.digits, offset)
        )
        offset, state = offset + len(transition.digits), transition.exit
        path.append(transition)
    return path


def all_pairs_best_paths(steps: Sequence[Step]) -> list[Transition]:
    """Return the best path through all steps for each connected pair of entry and exit states."""
    exits = {transition.exit for transition in steps[-1]}
    return [
        path for exit in sorted(exits) for path in find_best_paths(steps, exit).values()
    ]


def collapse_steps(steps: Sequence[Step]) -> list[Transition]:
    """Collapse steps into one, encoding each path as a single digit: its rank within its entry state.

    These paths consume the same turns and end on the last one, so no audit string is a prefix of
    another. Their order therefore breaks any tie regardless of later edits, so ranks can replace them.
    """
    paths = all_pairs_best_paths(steps)

    def get_rank(path: Transition) -> int:
        return sum(
            other.entry == path.entry and other.digits <= path.digits for other in paths
        )

    return [path._replace(digits=str(get_rank(path))) for path in paths]


class ConversationRepairer:
    """Repairs conversations under the given costs, caching steps by turn type; create one per task."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._step = cache(
            lambda role_code, status: all_pairs_best_paths(
                [list(self._moves(role_code, status))]
            )
        )

    def steps(self, signature: str) -> list[Step]:
        return [self._step(*turn) for turn in batched(signature, 2)]

    def summary(self, signature: str) -> list[Transition]:
        """Collapse a chunk of a conversation into a single step."""
        return collapse_steps(self.steps(signature))

    def repair(self, signature: str, entry: int = START, exit: int = END) -> Repair:
        """Return the minimum-cost edits for a conversation, or for a chunk between the given states."""
        path = decode_best_path(self.steps(signature), entry, exit)
        sources = []
        roles = []
        for turn_index, (state, _, _, digits) in enumerate(path):
            for digit in digits.removesuffix(_DELETE):
                sources.append(-1 if digit == _INSERT else turn_index)
                roles.append(None if digit == _KEEP else _EXPECTED_ROLE[state])
                state = _state_after_expected_role(state)
        audit = "".join(transition.digits for transition in path).translate(
            _DIGIT_TO_EDIT_CODE
        )
        return Repair(
            sum(transition.cost for transition in path), audit, sources, roles
        )

    def _moves(self, role_code: str, status: str) -> Iterator[Transition]:
        """Yield transitions of up to two insertions plus the turn's edit; a third would form a cycle."""
        for entry in _EXPECTED_ROLE:
            state = entry
            for num_inserts in range(3):
                for digit, exit, cost in self._edits(state, role_code, status):
                    total_cost = cost + num_inserts * self._costs.insert
                    yield Transition(
                        entry, exit, total_cost, _INSERT * num_inserts + digit
                    )
                state = _state_after_expected_role(state)

    def _edits(
        self, state: int, role_code: str, status: str
    ) -> Iterator[tuple[str, int, int]]:
        if role_code + status == CLOSING:
            if state in (START, ANSWERED):
                yield "", END, 0
            return
        yield _DELETE, state, self._costs.delete
        if status != WORTHLESS:
            penalty = self._costs.truncated if status == TRUNCATED else 0
            yield _REROLE, _state_after_expected_role(
                state
            ), penalty + self._costs.rerole
            if (state, role_code) in _NEXT_STATE:
                yield _KEEP, _NEXT_STATE[state, role_code], penalty


def _state_after_expected_role(state: int) -> int:
    return _NEXT_STATE[state, _EXPECTED_ROLE[state][0]]
