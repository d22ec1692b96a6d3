"""Fuzzy matching of words against a lexicon within a bounded edit distance.

Terms are stored in a trie. A state of the Levenshtein automaton over that trie is the set of nodes
reachable from the input read so far, each with its minimum edit distance (Schulz and Mihov,
2002). States are built lazily and cached, after which each character costs one lookup
regardless of the size of the lexicon.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field

STEM_WILDCARD = "*"

# Leetspeak digits and symbols, mapped to the letters they can replace.
_LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_ROOT = ""


@dataclass
class _State:
    edits_at: dict[str, int]
    match: tuple[int, str] | None
    moves: dict[str, "_State"] = field(default_factory=dict)


def max_edit_distance(term: str) -> int:
    """Return a term's edit budget. Short terms and stems get none, to limit false positives."""
    if term.endswith(STEM_WILDCARD) or len(term) < 5:
        return 0
    return 1 if len(term) < 10 else 2


class FuzzyLexicon:
    """Fuzzy matcher for lowercase words, and for stems that end in ``*`` and match any suffix.

    An edit is an insertion, deletion, substitution or adjacent transposition. The first letter
    must match, and leetspeak substitutions such as ``0`` for ``o`` do not count as edits.
    """

    def __init__(self, terms: Iterable[str]):
        self._terms = set(terms)
        # Trie nodes are keyed by prefix. A node's edit budget is the largest of any term below it.
        self._children: dict[str, set[str]] = {_ROOT: set()}
        self._allowance = {_ROOT: 0}
        for term in self._terms:
            for node in (term[:end] for end in range(1, len(term) + 1)):
                self._children[node[:-1]].add(node)
                self._children.setdefault(node, set())
                self._allowance[node] = max(
                    self._allowance.get(node, 0), max_edit_distance(term)
                )
        self._alphabet = set("".join(self._terms)) | set(_LEET_SUBSTITUTIONS)
        self._states: dict[frozenset, _State] = {}
        self._start = self._state([(_ROOT, 0)])

    def match(self, word: str) -> tuple[int, str] | None:
        """Return the closest match as (edit distance, term), or None. Ties break by sort order."""
        state = self._start
        for char in word:
            state = state.moves.get(char) or self._move(state, char)
            if not state.edits_at:
                return None
        return state.match

    def _move(self, state: _State, char: str) -> _State:
        # Unknown characters share one transition, so the lexicon bounds the automaton's size.
        char = char if char in self._alphabet else ""
        if char not in state.moves:
            variants = char + _LEET_SUBSTITUTIONS.get(char, "")
            successors = [
                self._steps(node, edits, variants)
                for node, edits in state.edits_at.items()
            ]
            state.moves[char] = self._state(
                [pair for pairs in successors for pair in pairs]
            )
        return state.moves[char]

    def _steps(self, node: str, edits: int, variants: str) -> Iterable[tuple[str, int]]:
        if node.endswith(STEM_WILDCARD):
            yield node, edits
        elif node not in self._children:
            # A transposition is in progress, so the skipped character must come next.
            if node[-3] in variants:
                yield node[:-1], edits
        else:
            yield from (
                (child, edits)
                for child in self._children[node]
                if child[-1] in variants
            )
            if node != _ROOT:
                yield node, edits + 1
                for child in self._children[node]:
                    yield child, edits + 1
                    transposed = (
                        grandchild
                        for grandchild in self._children[child]
                        if grandchild[-1] in variants
                    )
                    yield from (
                        (grandchild + " ", edits + 1) for grandchild in transposed
                    )

    def _state(self, pending: list[tuple[str, int]]) -> _State:
        """Get or create the state for these nodes and those reachable by deletion or wildcard."""
        edits_at: dict[str, int] = {}
        while pending:
            node, edits = pending.pop()
            if edits <= self._allowance[node.rstrip()] and edits < edits_at.get(
                node, edits + 1
            ):
                edits_at[node] = edits
                children = self._children.get(node, ()) if node != _ROOT else ()
                pending += [
                    (child, edits + (child[-1] != STEM_WILDCARD)) for child in children
                ]
        key = frozenset(edits_at.items())
        if key not in self._states:
            terminals = [
                (edits, node) for node, edits in edits_at.items() if node in self._terms
            ]
            match = min(
                (pair for pair in terminals if pair[0] <= max_edit_distance(pair[1])),
                default=None,
            )
            self._states[key] = _State(edits_at, match)
        return self._states[key]
