"""Find the minimum-cost edits that make a conversation well formed, using dynamic programming.

A well-formed conversation is either empty, or an optional system turn followed by user/assistant
turn pairs. Edits are coded as D (delete), I (insert), K (keep) and R (reassign role). Ties in cost
go to the lexicographically smallest edit sequence.
"""

from array import array
from collections.abc import Iterable, Sequence

# The state is the role of the last turn so far, or START if there is none.
STATES = START, SYSTEM, USER, ASSISTANT = range(4)
# A row's kind is encoded as ``4 * defect + speaker``; speaker is a state, or 0 for any other role.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

_EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
_TRUNCATED_COST = 1
_NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_CLOSING_EDITS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

# Up to four transitions from a state, each a (target state, cost, ...), sorted by edit sequence.
Transitions = Sequence[Sequence]


def _build_transitions(kind: int, state: int) -> Transitions:
    """Return the transitions from ``state`` for a row of the given kind.

    Omits an insertion before a deletion and two consecutive insertions, which are never optimal.
    """
    defect, speaker = divmod(kind, 4)
    targets = {"D": state}
    if defect not in (BLANK, DUPLICATE):
        for prefix, target in (
            ("", _NEXT_STATE[state]),
            ("I", _NEXT_STATE[_NEXT_STATE[state]]),
        ):
            targets[prefix + ("K" if speaker == target else "R")] = target
        if (state, speaker) == (START, SYSTEM):
            targets["K"] = SYSTEM
    penalty = _TRUNCATED_COST * (defect == TRUNCATED)
    return [
        (target, _edit_cost(edits) + penalty * (edits != "D"), edits)
        for edits, target in sorted(targets.items())
    ]


def _edit_cost(edits: str) -> int:
    return sum(_EDIT_COSTS[edit] for edit in edits)


# Transition table indexed by row kind, then by current state.
ROW_TRANSITIONS = [
    [_build_transitions(kind, state) for state in STATES] for kind in range(16)
]


class Trellis:
    """A Viterbi trellis of the minimum-cost paths from an entry state to each reachable state.

    Attributes:
        ends: Each path's final state and cost, sorted by edit sequence. These act as transitions
            over all steps so far, so a whole trellis can be used as one step of another.
        pointers: Backpointers per step, four bits per state: previous state and transition index.
    """

    def __init__(self, entry: int = START):
        self.ends = [(entry, 0)]
        self.pointers = array("H")

    def step(self, transitions: Sequence[Transitions]) -> None:
        """Advance one step using the given transitions for each state."""
        best = {}
        for state, path_cost in self.ends:
            for choice, transition in enumerate(transitions[state]):
                target, cost = transition[0], path_cost + transition[1]
                if target not in best or cost < best[target][0]:
                    # Candidates arrive sorted by edit sequence; reinserting preserves that order.
                    best.pop(target, None)
                    best[target] = cost, (4 * state + choice) << 4 * target
        self.ends = [(target, cost) for target, (cost, _) in best.items()]
        self.pointers.append(sum(pointer for _, pointer in best.values()))

    def best_end(self) -> int:
        """Return the final state of the cheapest path, including the cost of its closing edits."""
        return min(
            self.ends, key=lambda end: end[1] + _edit_cost(_CLOSING_EDITS[end[0]])
        )[0]


def backtrack(backpointers: Sequence[int], state: int) -> list[tuple[int, int]]:
    """Return (previous state, transition index) for each step of the best path to ``state``."""
    path = []
    for packed in reversed(backpointers):
        state, choice = divmod(packed >> 4 * state & 15, 4)
        path.append((state, choice))
    return path[::-1]


def apply_edits(
    rows: Iterable[tuple[int, str, str]],
    backpointers: Sequence[int],
    end_state: int,
    closes: bool,
) -> dict:
    """Apply the best path's edits to (kind, role, text) rows, plus closing edits if ``closes``.

    Returns the new ``roles`` and ``texts``, the edit sequence as ``audit``, and the total ``cost``.
    """
    roles, texts, audit, total_cost = [], [], [], 0

    def insert_turn(prev_state: int) -> int:
        roles.append(_ROLES[_NEXT_STATE[prev_state]])
        texts.append("")
        return _NEXT_STATE[prev_state]

    for (kind, role, text), (state, choice) in zip(
        rows, backtrack(backpointers, end_state), strict=True
    ):
        target, cost, edits = ROW_TRANSITIONS[kind][state][choice]
        if edits[0] == "I":
            insert_turn(state)
        if edits != "D":
            roles.append(role if edits[-1] == "K" else _ROLES[target])
            texts.append(text)
        audit.append(edits)
        total_cost += cost
    closing_edits = _CLOSING_EDITS[end_state] if closes else ""
    for _ in closing_edits:
        end_state = insert_turn(end_state)
    edits = "".join(audit) + closing_edits
    return {
        "roles": roles,
        "texts": texts,
        "audit": edits,
        "cost": total_cost + _edit_cost(closing_edits),
    }


def is_illegal_transition(kind: int, next_kind: int) -> bool:
    """Return whether the roles of two consecutive rows form an invalid sequence."""
    return kind % 4 == START or _NEXT_STATE[kind % 4] != next_kind % 4
