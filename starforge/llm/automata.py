"""Suffix automata over word sequences, and matching statistics against them."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Accepts every run of words in the sequences added so far; runs never cross two sequences."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.size = [-1], [0]

    def matches(self, words: Iterable[int]) -> list[int]:
        """For each word, how long the longest run is that ends there and was added before."""
        follow, link, size = self.next, self.link, self.size
        state = length = 0
        out = []
        for word in words:
            while state and word not in follow[state]:
                state = link[state]
                length = size[state]
            if word in follow[state]:
                state = follow[state][word]
                length += 1
            out.append(length)
        return out

    def add(self, words: Iterable[int]) -> None:
        """Add a sequence."""
        follow, link, size = self.next, self.link, self.size
        last = 0
        for word in words:
            known = follow[last].get(word)
            if known is not None and size[known] == size[last] + 1:
                last = known
                continue
            if known is None:
                new = len(follow)
                follow.append({})
                size.append(size[last] + 1)
                link.append(0)
                state = last
                while state >= 0 and word not in follow[state]:
                    follow[state][word] = new
                    state = link[state]
                last = new
                if state < 0:
                    continue
                known = follow[state][word]
                if size[known] == size[state] + 1:
                    link[new] = known
                    continue
            else:
                new, state = -1, last
            copy = len(follow)
            follow.append(dict(follow[known]))
            size.append(size[state] + 1)
            link.append(link[known])
            link[known] = copy
            if new < 0:
                last = copy
            else:
                link[new] = copy
            while state >= 0 and follow[state].get(word) == known:
                follow[state][word] = copy
                state = link[state]
