"""Token counts that follow edits without encoding documents again.

A document is cut into segments where no token can cross: before a blank that
follows a visible character.  Their lengths and token counts are kept.  To apply
edits, a tree of sums over the segments leads from a place in the text to its
segment; only the segments that an edit touches are encoded anew, together with
neighbours whose border is no longer one that no token can cross, and the sums
above them are updated.

Edge cases: a null text is empty.  Edits are applied in order, each to the text
that the one before it left; places beyond the end mean the end, and an edit
without a text deletes.  Null edits change nothing.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters after which a segment ends at the next possible place.
SEGMENT = 512
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoding(path: str):
    """The byte-level encoding in a rank file; one per worker."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _border(left: str, right: str) -> bool:
    """Whether no token can cross from ``left`` to ``right``."""
    return right.startswith(" ") and not left[-1:].isspace() and left != ""


def segments(text: str) -> list[str]:
    out, start, at = [], 0, SEGMENT
    while 0 < (at := text.find(" ", at)):
        if text[at - 1].isspace():
            at += 1
        else:
            out.append(text[start:at])
            start, at = at, at + SEGMENT
    return [*out, text[start:]]


class SegmentTree:
    """Sums of characters and tokens over a document's segments."""

    def __init__(self, texts: list[str], tokens: list[int], count):
        self.count, self.texts, self.encoded = count, list(texts), 0
        self.leaves = 1 << max(0, len(texts) - 1).bit_length()
        self.chars = [0] * self.leaves + [len(t) for t in texts] + [0] * (self.leaves - len(texts))
        self.tokens = [0] * self.leaves + list(tokens) + [0] * (self.leaves - len(texts))
        for k in range(self.leaves - 1, 0, -1):
            self._sum(k)

    def _sum(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds a place in the text, and the place within it."""
        k = 1
        while k < self.leaves:
            k *= 2
            if place > self.chars[k]:
                place -= self.chars[k]
                k += 1
        return min(k - self.leaves, len(self.texts) - 1), place

    def _set(self, segment: int, text: str, tokens: int) -> None:
        self.texts[segment], k = text, segment + self.leaves
        self.chars[k], self.tokens[k] = len(text), tokens
        while k > 1:
            k //= 2
            self._sum(k)

    def _next(self, segment: int, step: int) -> int | None:
        segment += step
        while 0 <= segment < len(self.texts):
            if self.texts[segment]:
                return segment
            segment += step
        return None

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        size = self.chars[1]
        start = min(max(start, 0), size)
        end = min(max(end, start), size)
        (first, at), (last, to) = self._find(start), self._find(end)
        text = self.texts[first][:at] + new + self.texts[last][to:]
        low, high = first, last
        while (before := self._next(low, -1)) is not None and not (text and _border(self.texts[before], text)):
            text, low = self.texts[before] + text, before
        while (after := self._next(high, 1)) is not None and not _border(text, self.texts[after]):
            text, high = text + self.texts[after], after
        for segment in range(low + 1, high + 1):
            if self.texts[segment]:
                self._set(segment, "", 0)
        self.encoded += len(text)
        self._set(low, text, self.count(text))


def token_segments(text: Column, ranks: str) -> Column:
    """Lengths and token counts of a text's segments, to be kept with the document.

    ``ranks`` is a rank file at the same path on every machine.
    """

    @F.pandas_udf("chars array<int>, tokens array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks).encode_ordinary
        for batch in batches:
            cut = [segments(text or "") for text in batch]
            yield pd.DataFrame({"chars": [list(map(len, x)) for x in cut],
                                "tokens": [[len(encode(s)) for s in x] for x in cut]})

    return count(text)


def recounted(text: Column, kept: Column, edits: Column, ranks: str) -> Column:
    """Token counts before and after edits, and how many characters were encoded for it.

    ``kept`` is what :func:`token_segments` gave for the text before the edits;
    ``edits`` is an array of structs ``start``, ``end`` and ``text``.
    """

    @F.pandas_udf("n_tokens long, n_tokens_after long, n_chars_after long, n_chars_encoded long")
    def apply(batches: Iterator[tuple[pd.Series, pd.DataFrame, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = encoding(ranks).encode_ordinary
        for texts, trees, changes in batches:
            rows = []
            for text, chars, tokens, edited in zip(texts, trees["chars"], trees["tokens"], changes):
                cut, at = [], 0
                for n in chars:
                    cut.append((text or "")[at:at + n])
                    at += n
                tree = SegmentTree(cut, list(map(int, tokens)), lambda t: len(encode(t)))
                before = tree.tokens[1]
                for edit in edited if edited is not None else ():
                    if edit is not None and pd.notna(edit["start"]):
                        end = edit["start"] if pd.isna(edit["end"]) else edit["end"]
                        tree.replace(int(edit["start"]), int(end), edit["text"] or "")
                rows.append((before, tree.tokens[1], tree.chars[1], tree.encoded))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_tokens_after", "n_chars_after", "n_chars_encoded"])

    return apply(text, kept, edits)
