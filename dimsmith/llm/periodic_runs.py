"""Passages that repeat one word sequence over and over, found in compressed texts.

A run is a stretch of words with a period: each word equals the one a fixed
number of words later.  Comparing every text with itself at every distance would
take quadratic time, so runs are looked for in a grammar:

1. Only stretches whose five-word shingles all occur again in the text can be
   part of a run.  The rest, nearly all of most texts, is left out.
2. The stretches are compressed by Re-Pair: pairs of neighbouring symbols that
   occur most often become new symbols, until no pair repeats.  What is left is
   joined two by two.
3. Each run lies in some symbol's expansion and crosses the border between its
   two halves.  So each symbol is searched once for runs across its border, and
   what is found holds at every place where the symbol occurs.
4. A run cut off by the end of an expansion is found whole in a larger one;
   overlapping finds of one period are merged.

All steps are numpy operations on many texts together.  Word sequences are
compared by hashes of 62 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.words import combine, hash_words, mix

COPIES = 4     # a run holds its period at least so often
SHORTEST = 6   # and has at least so many words
_SHINGLE = 5   # any five words of such a run occur in it twice
_AT_ONCE = 500_000  # words, and comparisons, handled together
_RUNS = "array<struct<start: long, length: long, period: long>>"


class Comparer:
    """Finds how far two places of a word sequence agree, for many pairs at once."""

    # Two primes below 2**31, so that products stay within 64 bits, each with its factor.
    _FIELDS = ((2_147_483_647, 1_103_515_245), (2_147_483_629, 69_069_069))

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for number, (prime, factor) in enumerate(self._FIELDS):
            powers = np.ones(1, np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(factor, len(powers), prime) % prime])
            values = (mix(words + np.uint64(number)) % np.uint64(prime)).astype(np.int64)
            terms = values * powers[:len(words)] % prime
            self.sums.append(np.append(0, np.cumsum(terms) % prime))
            self.powers.append(powers)

    def same(self, i: np.ndarray, j: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``i`` equal those from ``j``, a later place."""
        equal = np.ones(len(i), bool)
        for (prime, _), sums, powers in zip(self._FIELDS, self.sums, self.powers):
            equal &= ((sums[i + length] - sums[i]) * powers[j - i] - sums[j + length] + sums[j]) % prime == 0
        return equal

    def reach(self, i: np.ndarray, j: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``i`` and ``j`` on are equal, or before them; at most ``most``."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            half = (low + high + 1) // 2
            equal = self.same(i - half, j - half, half) if back else self.same(i, j, half)
            low, high = np.where(equal, half, low), np.where(equal, high, half - 1)
        return low


def repeated_stretches(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the stretches whose shingles all occur twice in their text."""
    places = len(words) - _SHINGLE + 1
    if places < 2:
        return np.empty((2, 0), np.int64)
    keys = combine([text[:places].astype(np.uint64), *(words[i:i + places] for i in range(_SHINGLE))])
    # Counted in a table of four cells a word: a cell shared by chance lets too much through, never too little.
    cells = (keys >> np.uint64(64 - (4 * places).bit_length())).astype(np.int64)
    again = (np.bincount(cells)[cells] > 1) & (text[:places] == text[_SHINGLE - 1:])
    # Shingles of two texts are never in one stretch: those across the border are not counted.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2] + _SHINGLE - 1
    long_enough = ends - begins >= SHORTEST
    return begins[long_enough], ends[long_enough]


def _frequent_pairs(symbols: np.ndarray, joinable: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to replace pairs in one round of Re-Pair, and the number of the pair.

    A pair is replaced when it is the most frequent one for both its symbols.
    The replaced pairs then have no symbol in common, and the order in which
    they are replaced does not matter."""
    at = np.flatnonzero(joinable)
    keys, number, counts = np.unique(symbols[at] * known + symbols[at + 1], return_inverse=True, return_counts=True)
    order = np.lexsort([mix(keys.astype(np.uint64)), counts])
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.arange(1, len(keys) + 1)
    best = np.zeros(known, np.int64)
    for symbol in (keys // known, keys % known):
        np.maximum.at(best, symbol, rank)
    chosen = (counts > 1) & (best[keys // known] == rank) & (best[keys % known] == rank)
    hit = chosen[number]
    return at[hit], number[hit]


def _every_other(at: np.ndarray) -> np.ndarray:
    """Mask that keeps the first, third, ... of neighbouring places."""
    begins = np.diff(at, prepend=-2) > 1
    first = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    return (np.arange(len(at)) - first) % 2 == 0


def grammar(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Compress stretches of words (one after another, ending at ``ends``).

    Yields the joined symbols of each round: number, begin, border and end in
    ``words`` of every occurrence."""
    symbols = np.unique(words, return_inverse=True)[1]
    stretch = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    begin, end = np.arange(len(words)), np.arange(len(words)) + 1
    known, repair = int(symbols.max(initial=0)) + 1, True
    while True:
        joinable = stretch[:-1] == stretch[1:]
        if not joinable.any():
            return
        if repair:
            at, number = _frequent_pairs(symbols, joinable, known)
            keep = _every_other(at)
            at, number = at[keep], number[keep]
            # Rounds that replace next to nothing cost more than the longer grammar.
            repair = len(at) > len(symbols) // 64
        if not repair:
            at = np.flatnonzero(joinable)
            at = at[_every_other(at)]
            number = np.arange(len(at))
        number = np.unique(number, return_inverse=True)[1] + known
        known = int(number.max()) + 1
        yield number, begin[at], begin[at + 1], end[at + 1]
        symbols[at], end[at] = number, end[at + 1]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, stretch, begin, end = symbols[left], stretch[left], begin[left], end[left]


def _smallest_periods(found: np.ndarray) -> np.ndarray:
    """Of rows that differ in their last column only, the one where it is smallest:
    a run also has the multiples of its period."""
    found = found[np.lexsort(found.T[::-1])]
    return found[np.append(True, (found[1:, :-1] != found[:-1, :-1]).any(axis=1))[:len(found)]]


class Borders:
    """Searches symbols for runs across the border of their halves."""

    def __init__(self, words: np.ndarray):
        self.comparer = Comparer(words)
        pairs = np.unique(combine([words[:-1], words[1:]]), return_inverse=True)[1]
        # Places of each pair of neighbouring words, in order.
        self.pair = np.append(0, pairs) * (len(words) + 1)
        self.places = np.sort(self.pair[1:] + np.arange(1, len(words)))

    def runs(self, begin: np.ndarray, border: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Symbol, begin, end and period of all runs, as far as they lie inside.

        One period before or after the border stands the same pair of words as
        there, so only the distances to that pair are tried."""
        longest = (end - begin) // COPIES
        low = np.searchsorted(self.places, self.pair[border] + np.maximum(border - longest, begin + 1))
        high = np.searchsorted(self.places, self.pair[border] + np.minimum(border + longest, end - 1), "right")
        tries = np.cumsum(high - low)
        blocks = np.searchsorted(tries, np.arange(_AT_ONCE, tries.max(initial=0), _AT_ONCE))
        for part in np.split(np.arange(len(begin)), blocks):
            count = (high - low)[part]
            symbol = np.repeat(part, count)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            other = self.places[low[symbol] + within] - self.pair[border[symbol]]
            symbol, other = symbol[other != border[symbol]], other[other != border[symbol]]
            i, j = np.minimum(other, border[symbol]), np.maximum(other, border[symbol])
            before, after = i - begin[symbol], end[symbol] - j
            # All but one of the run's periods agree; more than half of that on one side of the place.
            side = ((COPIES - 1) * (j - i) + 1) // 2
            likely = np.zeros(len(i), bool)
            fits = np.flatnonzero(after >= side)
            likely[fits] = self.comparer.same(i[fits], j[fits], side[fits])
            fits = np.flatnonzero(~likely & (before >= side))
            likely[fits] = self.comparer.same(i[fits] - side[fits], j[fits] - side[fits], side[fits])
            symbol, i, j, before, after = (values[likely] for values in (symbol, i, j, before, after))
            start = i - self.comparer.reach(i, j, before, back=True)
            stop = j + self.comparer.reach(i, j, after)
            good = stop - start >= np.maximum(SHORTEST, COPIES * (j - i))
            yield _smallest_periods(np.column_stack([symbol, start, stop, j - i])[good]).T


def _merged(start: np.ndarray, stop: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Rows ``start, stop, period`` of whole runs.  Parts of one run overlap by a
    period or more, different runs of one period do not."""
    order = np.lexsort([start, period])
    start, stop, period = start[order], stop[order], period[order]
    apart = period * (2 * int(stop.max(initial=0)) + 1)
    furthest = np.maximum.accumulate(stop + apart)
    new = np.append(True, start[1:] + period[1:] + apart[1:] > furthest[:-1])[:len(start)]
    first = np.flatnonzero(new)
    last = np.maximum.reduceat(stop, first) if len(first) else first
    return _smallest_periods(np.column_stack([start[first], last, period[first]]))


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Begin, end and period of all runs in texts that lie one after another:
    ``words`` are hashes, ``text`` the number of each word's text."""
    begins, ends = repeated_stretches(words, text)
    lengths = ends - begins
    if not len(lengths):
        return np.empty((0, 3), np.int64)
    upto = np.cumsum(lengths)
    shift = begins - (upto - lengths)
    held = words[np.arange(upto[-1]) + np.repeat(shift, lengths)]
    borders, found = Borders(held), []
    for number, begin, border, end in grammar(held, upto):
        order = np.argsort(number, kind="stable")
        first = order[np.diff(number[order], prepend=-1) > 0]
        for symbol, start, stop, period in borders.runs(begin[first], border[first], end[first]):
            # Every occurrence of a symbol holds the same runs.
            low = np.searchsorted(number, number[first[symbol]], sorter=order)
            times = np.searchsorted(number, number[first[symbol]], "right", sorter=order) - low
            run = np.repeat(np.arange(len(symbol)), times)
            which = order[low[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)]
            moved = begin[which] - begin[first[symbol[run]]]
            found.append(np.column_stack([start[run] + moved, stop[run] + moved, period[run]]))
    whole = _merged(*np.concatenate(found).T) if found else np.empty((0, 3), np.int64)
    whole[:, :2] += shift[np.searchsorted(upto, whole[:, 0], "right"), None]
    return whole[np.lexsort(whole.T[::-1])]


def _answers(texts: list[list[bytes]]) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text, given as words."""
    lengths = np.array([len(text) for text in texts], np.int64)
    ends = np.cumsum(lengths)
    runs = find_runs(hash_words([word for text in texts for word in text]), np.repeat(np.arange(len(texts)), lengths))
    owner = np.searchsorted(ends, runs[:, 0], "right")
    upto = np.searchsorted(owner, np.arange(len(texts) + 1))
    collapsed = []
    for text, begin, low, high in zip(texts, np.append(0, ends), upto, upto[1:]):
        if low < high:
            repeats = np.zeros(len(text) + 1, np.int64)
            np.add.at(repeats, runs[low:high, 0] + runs[low:high, 2] - begin, 1)
            np.add.at(repeats, runs[low:high, 1] - begin, -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(repeats)[:-1] == 0)]
        collapsed.append(b" ".join(text))
    columns = runs[:, 0] - np.append(0, ends)[owner], runs[:, 1] - runs[:, 0], runs[:, 2]
    fields = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                        ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(upto, pa.int32()), fields),
                                       pa.array(collapsed, pa.binary())], ["runs", "collapsed"])


def _search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        done, held, size = [], [], 0
        for raw in batch:
            held.append((raw.as_py() or b"").split())
            size += len(held[-1])
            if size >= _AT_ONCE:
                done.append(_answers(held))
                held, size = [], 0
        yield pa.concat_arrays([*done, _answers(held)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Add to every document its ``runs`` and its ``collapsed`` text.

    Words are what space and the ASCII controls 9-13 separate, numbered from 0.
    A run is a stretch of at least six words that holds its smallest period at
    least four times and cannot be extended.  ``runs`` is an array of ``(start,
    length, period)`` in words, by start, then period.  ``collapsed`` holds the
    words joined by one space, without those that some run repeats: of each run
    its first period stays.

    ``docs`` needs ``text``; all rows and columns stay, and columns of the two
    names are replaced.  A missing or blank text has no runs and collapses to an
    empty one.
    """
    search = F.arrow_udf(_search, f"struct<runs: {_RUNS}, collapsed: binary>")
    found = docs.withColumn("runs", search(F.col("text").cast("binary")))
    return found.withColumn("collapsed", F.col("runs.collapsed").cast("string")).withColumn("runs", F.col("runs.runs"))


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in numbers: their count, the one that holds its
    period most often, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs.select("doc_id", "text"))
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
