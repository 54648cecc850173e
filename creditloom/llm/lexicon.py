"""Exact and fuzzy matching of lexicon terms using Levenshtein automata over a trie."""

from collections.abc import Iterable
from typing import NamedTuple

# A term ending in this wildcard is a stem and matches any word with that prefix.
STEM_WILDCARD = "*"

# Minimum term lengths for allowing one edit and two edits, respectively.
ONE_EDIT_CHARS, TWO_EDIT_CHARS = 5, 9

_MAX_STATES = 200_000


class Match(NamedTuple):
    """A matched term and its Levenshtein distance from the input word."""

    edits: int
    term: str


def allowed_edits(term: str) -> int:
    """Return a term's maximum edit distance. Stems need two more characters for the same limit."""
    effective_length = len(term) - 3 * term.endswith(STEM_WILDCARD)
    return (effective_length >= ONE_EDIT_CHARS) + (effective_length >= TWO_EDIT_CHARS)


class _AutomatonState:
    """A DFA state: the trie nodes reachable from the input so far and their minimum edit distances."""

    __slots__ = ("edits", "following", "stem", "word")

    def __init__(
        self, edits: dict[int, int], word_match: Match | None, stem_match: Match | None
    ) -> None:
        self.edits = edits
        self.word = word_match
        self.stem = stem_match
        self.following: dict[str, _AutomatonState] = {}


class LexiconAutomaton:
    """The product of a Levenshtein automaton and a trie of all terms.

    Terms with a common prefix share states, and a trie branch is pruned once it exceeds the edit
    budget of every term in it. The DFA is built lazily and cached, so matching costs one lookup
    per character, and most words are rejected after a few characters.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._words: dict[int, str] = {}
        self._stems: dict[int, str] = {}
        for term in terms:
            self._insert(term)
        self._forget_states()

    def match(self, word: str) -> Match | None:
        """Return the closest term within its edit budget, if any, breaking ties alphabetically."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        state, matches = self._start, []
        for char in word:
            state = state.following.get(char) or self._follow(state, char)
            if not state.edits:
                break
            if state.stem:
                matches.append(state.stem)
        if state.word:
            matches.append(state.word)
        return min(matches) if matches else None

    def _insert(self, term: str) -> None:
        node, budget = 0, allowed_edits(term)
        self._budgets[0] = max(self._budgets[0], budget)
        for char in term.removesuffix(STEM_WILDCARD):
            node = self._children[node].setdefault(char, len(self._children))
            if node == len(self._children):
                self._children.append({})
                self._budgets.append(0)
            self._budgets[node] = max(self._budgets[node], budget)
        (self._stems if term.endswith(STEM_WILDCARD) else self._words)[node] = term

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state([(0, 0)])

    def _follow(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.edits.items():
            children = self._children[node]
            if char in children:
                frontier.append((children[char], edits))
            if edits < self._budgets[node]:
                # Treat the character as an insertion or a substitution.
                frontier.append((node, edits + 1))
                frontier.extend((child, edits + 1) for child in children.values())
        state.following[char] = self._state(frontier)
        return state.following[char]

    def _state(self, frontier: list[tuple[int, int]]) -> _AutomatonState:
        """Get or create the state for ``frontier`` plus the nodes reachable from it by deletions."""
        distances: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < distances.get(node, self._budgets[node] + 1):
                distances[node] = edits
                frontier.extend(
                    (child, edits + 1) for child in self._children[node].values()
                )
        cache_key = frozenset(distances.items())
        if cache_key not in self._states:
            word_match = _find_closest_match(distances, self._words)
            stem_match = _find_closest_match(distances, self._stems)
            self._states[cache_key] = _AutomatonState(distances, word_match, stem_match)
        return self._states[cache_key]


def _find_closest_match(
    distances: dict[int, int], terms: dict[int, str]
) -> Match | None:
    matches = (
        Match(edits, terms[node]) for node, edits in distances.items() if node in terms
    )
    return min((m for m in matches if m.edits <= allowed_edits(m.term)), default=None)
