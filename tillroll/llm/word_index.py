"""An FM-index over a delimited vocabulary that finds words one slip away from each other."""

from __future__ import annotations

import numpy as np

# words searched at once, which bounds the memory of a search
BATCH = 20_000


def _suffix_order(symbols: np.ndarray, longest: int) -> np.ndarray:
    """Where the suffixes of ``symbols`` start, in order; each ends at its first delimiter (0), ties go by place.

    Doubling: a rank by the first k symbols and the rank k places on give the rank by the first 2k.
    """
    places = np.arange(len(symbols))
    delimiters = np.flatnonzero(symbols == 0)
    last = delimiters[np.searchsorted(delimiters, places)]
    rank, k = symbols.astype(np.int64), 1
    while k <= longest:
        ahead = places + k
        follows = np.where(ahead <= last, rank[np.minimum(ahead, len(rank) - 1)] + 1, 0)
        rank = np.unique(rank * (len(rank) + 2) + follows, return_inverse=True)[1]
        k *= 2
    return np.argsort(rank, kind="stable")


class WordIndex:
    """Sorted distinct words, searched from their last symbol to their first.

    The indexed text is ``$word$word$...$``. All suffixes that begin with the
    same symbols have neighbouring ranks, so a search holds one interval of
    ranks, and a step to the left narrows it. A search that ends with the
    delimiter on its left has an interval of word numbers.
    """

    def __init__(self, words: list[str]):
        text = "\0" + "".join(f"{w}\0" for w in words)
        alphabet, symbols = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_inverse=True)
        self.symbols, self.alphabet = symbols, len(alphabet)
        self.ends = np.flatnonzero(symbols == 0)[1:]
        self.lengths = np.diff(np.flatnonzero(symbols == 0)) - 1
        order = _suffix_order(symbols, int(self.lengths.max(initial=0)) + 1)
        left = np.where(order > 0, symbols[order - 1], self.alphabet)  # nothing stands before the first delimiter
        self.width = len(symbols) + 1
        self.slots = np.sort(left * self.width + np.arange(len(left)))

    def _step(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.slots, symbol * self.width + rank) + (symbol > 0)

    def near(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word, near word): they end in the same ``exact`` symbols, and one slip before those parts them.

        A slip is a symbol inserted, deleted or replaced. Each pair comes once.
        """
        found = [self._near(asked[i:i + BATCH], exact[i:i + BATCH]) for i in range(0, len(asked), BATCH)]
        pairs = np.unique(np.concatenate([np.empty(0, np.int64), *found]))
        return pairs // self.width, pairs % self.width

    def _near(self, word: np.ndarray, exact: np.ndarray) -> np.ndarray:
        # a search: its word, the place of the symbol to match next, its interval of ranks, and how many
        # symbols it still has to match before a slip may come
        same = np.stack([word, self.ends[word] - 1, np.zeros_like(word), np.full_like(word, len(self.ends) + 1), exact])
        slipped, found = same[:, :0], []
        others, back = np.arange(1, self.alphabet)[:, None], np.array([[0], [1], [0], [0], [0]])
        while same.size or slipped.size:
            slipped, whole = self._match(slipped)
            found.append(whole[0] * self.width + whole[2])
            free = same[:, same[4] <= 0]
            low, high = self._step(others, free[2]), self._step(others, free[3])
            other, i = np.nonzero(high > low)
            wanted = self.symbols[free[1]]
            inserted = np.stack([free[0, i], free[1, i], low[other, i], high[other, i], free[4, i]])
            replaced = inserted[:, (wanted[i] > 0) & (wanted[i] != other + 1)] - back
            slipped = np.concatenate([slipped, inserted, replaced, free[:, wanted > 0] - back], axis=1)
            same, _ = self._match(same)
            same = same[:, same[3] - same[2] > 1]  # else only the word itself is left
        return np.concatenate([np.empty(0, np.int64), *found])

    def _match(self, search: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every search one symbol on: those that go on, and those that have matched a whole word."""
        symbol = self.symbols[search[1]]
        search = np.stack([search[0], search[1] - 1, self._step(symbol, search[2]), self._step(symbol, search[3]),
                           search[4] - 1])
        alive = search[3] > search[2]
        return search[:, alive & (symbol > 0)], search[:, alive & (symbol == 0)]
