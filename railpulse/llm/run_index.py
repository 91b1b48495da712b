"""A full-text index that stays small on repetitive text (run-length Burrows-Wheeler).

The texts' suffixes are sorted, and the characters before them, which repeat in long runs
when texts repeat, are kept as runs, with the text position of each run's first and last
suffix.  ``match`` streams a query through the index from its end to its start and gives,
for every position, the longest match that begins there (matching statistics): a character
that goes on as the current row's run says moves every row of the run alike; otherwise the
search jumps to the nearest run with that character whose suffix agrees for longer.
"""

from __future__ import annotations

import numpy as np

FIRST_DEPTH = 7  # characters, 9 bits each, that one number can hold
# What a number must reach so that its last 1, 2, ... characters are not all zero.
LAST_CHARACTERS = np.array([1 << 9 * i for i in range(FIRST_DEPTH)], np.int64)


class RunIndex:
    """An index of ``data[start:end]`` for each pair of ``starts`` and ``ends``."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts + 1  # with a terminator
        last = np.cumsum(sizes) - 1
        self.text = np.zeros(int(sizes.sum()) + 1, np.int64)
        keep = np.ones(len(self.text), bool)
        keep[last] = keep[-1] = False
        at = np.repeat(starts - (last + 1 - sizes), sizes - 1) + np.flatnonzero(keep)
        self.text[keep] = data[at].astype(np.int64) + 1
        self.number = np.repeat(np.arange(len(sizes)), sizes)
        self.left = np.repeat(last, sizes) - np.arange(len(self.number))  # characters before the terminator
        self.ranks = {}
        self.rows = self._sort(int(sizes.max(initial=1)))

        first = self.rows == (last + 1 - sizes)[self.number[self.rows]]
        before = np.where(first, 0, self.text[self.rows - 1])
        self.heads = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        self.letter = before[self.heads]
        tails = np.append(self.heads[1:], len(before)) - 1
        self.head_place, self.tail_place = self.rows[self.heads], self.rows[tails]
        self.tails = tails
        by_letter = np.argsort(self.letter, kind="stable")
        length = (tails - self.heads + 1)[by_letter]
        self.step = np.empty(len(self.heads), np.int64)  # where a run's first row goes
        self.step[by_letter] = np.cumsum(length) - length
        self.shift = self.step - self.heads
        self.next_run = np.searchsorted(self.heads, self.step, side="right") - 1  # the run it goes to
        self.by_letter = by_letter
        self.letter_keys = self.letter[by_letter] * len(self.heads) + by_letter

    def _sort(self, longest: int) -> np.ndarray:
        """Places in suffix order; equal rests of texts go by place.  Keeps the ranks of each depth."""
        n = len(self.number)
        key = np.zeros(n, np.int64)
        padded = np.concatenate([self.text, np.zeros(FIRST_DEPTH, np.int64)])
        for i in range(FIRST_DEPTH):
            key = key << 9 | np.where(self.left > i, padded[i:i + n], 0)
        self.opening = key  # the first characters from each place on
        order = np.argsort(key)
        depth, place = FIRST_DEPTH, np.arange(n)
        while True:
            sorted_key = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
            self.ranks = {d: r for d, r in self.ranks.items() if d == 4 * FIRST_DEPTH} | {depth: rank}
            if depth >= longest:
                return self._by(rank, place)
            ahead = np.concatenate([rank[depth:], np.zeros(min(depth, n), np.int64)])
            key = rank * (n + 1) + ahead * (self.left > depth)
            order = self._by(key, place)
            depth *= 2

    @staticmethod
    def _by(key: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Places by key, then place; sorting both as one number is fastest where it holds them."""
        bits = len(place).bit_length()
        if 3 * bits > 62:
            return np.argsort(key, kind="stable")
        return np.sort(key << bits | place) & ((1 << bits) - 1)

    def rank_at(self, rank: np.ndarray, place: np.ndarray, ahead: int) -> np.ndarray:
        """The rank ``ahead`` characters on, 0 beyond the text's end."""
        inside = self.left[place] > ahead
        return np.where(inside, rank[np.where(inside, place + ahead, 0)], 0)

    def classes(self, length: int) -> np.ndarray:
        """For every row a number that suffixes with the same first ``length`` characters share."""
        depth = max(d for d in self.ranks if d <= length)
        rank, new = self.ranks[depth], np.zeros(len(self.rows), bool)
        for ahead in {*range(0, length - depth, depth), length - depth}:
            part = self.rank_at(rank, self.rows, ahead)
            new[1:] |= part[1:] != part[:-1]
        return np.cumsum(new)

    def _common(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common characters of the suffixes at ``a`` and ``b``, ``most`` at most."""
        most = np.minimum(most, np.minimum(self.left.take(a), self.left.take(b)))
        out, depth, live = np.zeros(len(a), np.int64), 0, np.flatnonzero(most > 0)
        while len(live):
            differ = self.opening.take(a.take(live) + depth) ^ self.opening.take(b.take(live) + depth)
            depth += FIRST_DEPTH
            out[live] = depth - np.searchsorted(LAST_CHARACTERS, differ, side="right")
            live = live[(differ == 0) & (most.take(live) > depth)]
        return np.minimum(out, most)

    def _nearest(self, choice: np.ndarray, letter: np.ndarray, place: np.ndarray, most: np.ndarray,
                 places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``choice``-th run by letter and what its sampled suffix shares with ``place``; -1 for another letter."""
        run = self.by_letter[np.clip(choice, 0, len(self.heads) - 1)]
        there = (choice >= 0) & (choice < len(self.heads)) & (self.letter[run] == letter)
        return run, np.where(there, self._common(place, places[run], most), -1)

    def match(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Longest match and its row for every place of the queries ``data[start:end]``, in order."""
        sizes = ends - starts
        length, rows = np.zeros(int(sizes.sum()), np.int64), np.zeros(int(sizes.sum()), np.int64)
        order = np.argsort(-sizes, kind="stable")
        # The last place of each query, the longest query first: those still searched are the first ones.
        last, out = ends[order] - 1, np.cumsum(sizes)[order] - 1
        run, row, place, size = (np.zeros(len(sizes), np.int64) for _ in range(4))
        place += self.rows[0]
        runs = len(self.heads)
        longer = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))))
        for t, n in enumerate(longer.tolist()):  # queries longer than t
            run, row, place, size = run[:n], row[:n], place[:n], size[:n]
            letter = data.take(last[:n] - t).astype(np.int64) + 1
            other = np.flatnonzero(self.letter.take(run) != letter)
            if len(other):
                wanted, here, most = letter.take(other), place.take(other), size.take(other)
                at = np.searchsorted(self.letter_keys, wanted * runs + run.take(other))
                up, up_common = self._nearest(at - 1, wanted, here, most, self.tail_place)
                down, down_common = self._nearest(at, wanted, here, most, self.head_place)
                below = down_common > up_common
                run[other] = target = np.where(below, down, up)
                row[other] = np.where(below, self.heads[target], self.tails[target])
                place[other] = np.where(below, self.head_place[target], self.tail_place[target])
                size[other] = np.maximum(up_common, down_common)
            row, run = row + self.shift.take(run), self.next_run.take(run)
            ahead = np.flatnonzero(row > self.tails.take(run))
            while len(ahead):  # a row deep in its run may go to a later run than the first row
                run[ahead] += 1
                ahead = ahead[row[ahead] > self.tails[run[ahead]]]
            place, size = place - 1, size + 1
            if size.min() <= 0:  # the index lacks this letter: begin anew anywhere
                lost = np.flatnonzero(size <= 0)
                run[lost], row[lost], place[lost], size[lost] = 0, 0, self.rows[0], 0
            at = out[:n] - t
            length[at] = size
            rows[at] = row
        return length, rows
