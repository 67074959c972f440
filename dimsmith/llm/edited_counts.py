"""Token counts that follow edits without encoding the whole text again.

Byte-level BPE encodes each part of a text (a word with its leading space, a
run of digits, ...) on its own.  The parts of a document, in order, are the
leaves of a segment tree whose nodes hold the characters and tokens below them.
An edit finds its place by character sums, splits and encodes only the parts it
touches and their neighbours, and corrects the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.llm.byte_bpe import PartCounter, read_ranks

LEAF = 32        # parts per leaf
_LOOK_AHEAD = 2  # characters after a part that can decide where it ends


class CountTree:
    """Parts of one text under a segment tree of character and token sums."""

    def __init__(self, text: str, counter: PartCounter):
        self.counter = counter
        self.encoded = 0  # parts encoded for edits
        self._build(counter.split(text))

    def _build(self, parts: list[str]) -> None:
        self.counter.learn(parts)
        self.leaves = [parts[i:i + LEAF] for i in range(0, len(parts), LEAF)] or [[]]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.size), [0] * (2 * self.size)
        for i, leaf in enumerate(self.leaves):
            self._sum_leaf(i, leaf)
        for node in range(self.size - 1, 0, -1):
            self._sum_node(node)

    def _sum_leaf(self, i: int, leaf: list[str]) -> None:
        self.chars[self.size + i] = sum(map(len, leaf))
        self.tokens[self.size + i] = sum(map(self.counter.__getitem__, leaf))

    def _sum_node(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(part for leaf in self.leaves for part in leaf)

    def _find(self, char: int) -> tuple[int, int, int]:
        """Leaf, part and place in the part of a character.  The end of the
        text counts as the place after its last part."""
        node = 1
        while node < self.size:
            node *= 2
            if char >= self.chars[node] and self.chars[node + 1]:
                char -= self.chars[node]
                node += 1
        leaf = node - self.size
        for i, part in enumerate(self.leaves[leaf]):
            if char < len(part):
                return leaf, i, char
            char -= len(part)
        return leaf, len(self.leaves[leaf]), 0

    def replace(self, start: int, length: int, new: str) -> None:
        """Put ``new`` in the place of ``length`` characters from ``start``.
        Places beyond the text mean its end."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        before = max(start - _LOOK_AHEAD, 0)  # parts that end here or earlier stay
        first, i, into = self._find(before)
        last, j, cut = self._find(end)
        head = self._between(first, i, last, j + 1)[:into + start - before]
        changed = head + new + (self.leaves[last][j][cut:] if cut else "")
        if cut:
            j += 1
        fresh, last, j = self._split_until_aligned(changed, last, j)
        self.encoded += len(fresh)
        rest = self.leaves[last][j:]
        fresh = self.leaves[first][:i] + fresh
        touched = {first: fresh + rest} if first == last else {
            first: fresh, **{leaf: [] for leaf in range(first + 1, last)}, last: rest}
        for leaf, parts in touched.items():
            self.leaves[leaf] = parts
        if len(fresh) > 8 * LEAF:
            self._build([part for leaf in self.leaves for part in leaf])
            return
        for leaf, parts in touched.items():
            self._sum_leaf(leaf, parts)
        above = {(self.size + leaf) // 2 for leaf in touched} - {0}
        while above:
            for node in above:
                self._sum_node(node)
            above = {node // 2 for node in above} - {0}

    def _between(self, first: int, i: int, last: int, j: int) -> str:
        if first == last:
            return "".join(self.leaves[first][i:j])
        inner = (part for leaf in range(first + 1, last) for part in self.leaves[leaf])
        return "".join((*self.leaves[first][i:], *inner, *self.leaves[last][:j]))

    def _split_until_aligned(self, changed: str, leaf: int, i: int) -> tuple[list[str], int, int]:
        """Split the changed text and as many of the following parts as it takes
        until a new part ends where an old one did: from there on nothing moves.
        Returns the new parts and the first old part that stays."""
        old_ends, region, wanted = {len(changed): (leaf, i)}, [changed], 4
        length = len(changed)
        while True:
            for _ in range(wanted):
                while i == len(self.leaves[leaf]) and leaf + 1 < len(self.leaves):
                    leaf, i = leaf + 1, 0
                if i == len(self.leaves[leaf]):
                    break
                region.append(self.leaves[leaf][i])
                length, i = length + len(region[-1]), i + 1
                old_ends[length] = (leaf, i)
            at_end = i == len(self.leaves[leaf]) and not any(self.leaves[leaf + 1:])
            fresh = self.counter.split("".join(region))
            for n, end in enumerate(accumulate(map(len, fresh), initial=0)):
                if end in old_ends and (at_end or end + _LOOK_AHEAD <= length):
                    return fresh[:n], *old_ends[end]
            wanted *= 4


def count_edited(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token counts of documents before and after their pending edits.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of
    ``(start, length, text)`` applied in order: ``length`` characters from
    ``start`` (from 0, in the text as the edits before left it) give way to
    ``text``.  Other columns are not read.  Returns one row per input row:
    ``doc_id``, ``tokens_before``, ``n_tokens`` and ``parts_encoded``, the parts
    that the edits made it encode.  A missing text is empty; so is a missing
    replacement; missing edits change nothing, and missing numbers count as 0.
    """
    tokens = read_ranks(ranks_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PartCounter(tokens)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text"), batch.column("edits")):
                tree = CountTree(text.as_py() or "", counter)
                before = tree.n_tokens
                for edit in edits.as_py() or ():
                    if edit:
                        tree.replace(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
                rows.append((before, tree.n_tokens, tree.encoded))
                counter.forget()
            sums = [pa.array(column, pa.int64()) for column in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *sums],
                                             ["doc_id", "tokens_before", "n_tokens", "parts_encoded"])

    edits = F.col("edits").cast("array<struct<start: int, length: int, text: string>>")
    return docs.select(F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text"), edits.alias("edits")).mapInArrow(
        count, "doc_id long, tokens_before long, n_tokens long, parts_encoded long")
