"""A generalised suffix automaton over word ids (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class SuffixAutomaton:
    """Recognises every substring of any item, in time and space linear in the total item length.

    An item's *windows* are its n-grams of `window` words, or the whole item if it is shorter. A
    state represents suffixes of one substring, the longest of which has `length[state]` words.
    `link` holds the suffix links, which point to the state of the next shorter suffixes.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self.window = window
        self.shortest_window = min([window, *(len(item) for item in items if item)])
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._index_windows(items)

    def longest_matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each word."""
        edges = self.edges
        link = self.link
        length = self.length
        state = match_length = 0
        for word in words:
            while state and word not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            yield state, match_length

    def occurrences(
        self, words: Sequence[int]
    ) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield the end offset, longest match length and `items_with` key of each window found."""
        for end, (state, match_length) in enumerate(self.longest_matches(words), 1):
            if match_length >= self.window:
                yield end, match_length, (self._full_window[state], self.window)
            state = self._short_item[state]
            while state:
                if self.length[state] <= match_length:
                    yield end, match_length, (state, self.length[state])
                state = self._short_item[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        if word in self.edges[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.edges[last]:
            self.edges[last][word] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the successor on `word` that is one word longer than `state`, cloning if needed."""
        target = self.edges[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, self.link[target], {**self.edges[target]}
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.edges.append(edges)
        return len(self.edges) - 1

    def _index_windows(self, items: Sequence[Sequence[int]]) -> None:
        """Map each window, keyed by (state, length), to its items, and each state to its windows."""
        states_by_length = sorted(
            range(1, len(self.edges)), key=self.length.__getitem__
        )
        self._full_window = list(range(len(self.edges)))
        for state in states_by_length:
            if self.length[self.link[state]] >= self.window:
                self._full_window[state] = self._full_window[self.link[state]]

        self.items_with: dict[tuple[int, int], list[int]] = {}
        self._short_item = [0] * len(self.edges)
        for item_index, item in enumerate(items):
            window_keys = set()
            for state, match_length in self.longest_matches(item):
                if match_length >= self.window:
                    window_keys.add((self._full_window[state], self.window))
                elif match_length == len(item):
                    window_keys.add((state, match_length))
                    self._short_item[state] = state
            for window_key in window_keys:
                self.items_with.setdefault(window_key, []).append(item_index)
        for state in states_by_length:
            self._short_item[state] = (
                self._short_item[state] or self._short_item[self.link[state]]
            )
