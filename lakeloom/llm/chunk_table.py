"""Token ids of distinct chunks of text, each encoded once.

Subword vocabularies whose pieces never run from a word into the white space
after it can be applied chunk by chunk: cut the text where white space begins,
look each distinct chunk up, and join the ids back in order of position.  Words
repeat, so the library encodes a small share of the text and the rest is lookup.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator

#: Characters of text that are cut at a time.
PIECE_CHARS = 1_000_000


class ChunkTable:
    """Maps chunks to their ids as packed 32-bit integers, in bounded memory.

    The table has two generations.  When the young one is full it becomes the
    old one, and chunks still in use move back to the young one when next seen;
    frequent words stay, and words seen once are forgotten.  ``generation`` is the
    number of chunks that one holds; 100,000 take about 20 MB.  The strings in
    ``whole`` are chunks of their own wherever they occur, and texts are cut around them.
    """

    def __init__(self, chunk: re.Pattern, cut: re.Pattern, encode: Callable[[list[str]], list[bytes]], generation: int = 100_000, whole: Collection[str] = ()):
        self.chunk, self.cut, self.encode, self.generation = chunk, cut, encode, generation
        self.whole = sorted(whole, key=len, reverse=True)  # of two that start alike the longer one counts
        self.around = re.compile(f"({'|'.join(map(re.escape, self.whole))})")
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while len(text) - start > PIECE_CHARS:
            found = self.cut.search(text, start + PIECE_CHARS)
            if not found:
                break
            yield text[start : found.start() + 1]
            start = found.start() + 1
        yield text[start:] if start else text

    def _chunks(self, text: str) -> list[str]:
        if any(string in text for string in self.whole):
            parts = self.around.split(text)  # every second part is one of the strings
            return [chunk for i, part in enumerate(parts) for chunk in ([part] if i % 2 else self._plain_chunks(part))]
        return self._plain_chunks(text)

    def _plain_chunks(self, text: str) -> list[str]:
        if len(text) <= PIECE_CHARS:
            return self.chunk.findall(text)
        return [chunk for piece in self._pieces(text) for chunk in self.chunk.findall(piece)]

    def _learn(self, missing: Collection[str]) -> None:
        if len(self.young) + len(missing) > self.generation:
            self.old, self.young = self.young, {}
        new = []
        for chunk in missing:
            ids = self.old.get(chunk)
            if ids is None:
                new.append(chunk)
            else:
                self.young[chunk] = ids
        self.young.update(zip(new, self.encode(new), strict=True))

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as packed 32-bit integers in machine order."""
        look = self.young.get
        cut = [self._chunks(text) for text in texts]
        found = [list(map(look, chunks)) for chunks in cut]
        missing: dict[str, None] = {}
        for chunks, ids in zip(cut, found, strict=True):
            if None in ids:
                missing.update((chunk, None) for chunk, known in zip(chunks, ids, strict=True) if known is None)
        if missing:
            self._learn(missing.keys())
            learned = self.young
            for chunks, ids in zip(cut, found, strict=True):
                if None in ids:
                    ids[:] = [learned[chunk] if known is None else known for chunk, known in zip(chunks, ids, strict=True)]
        return [b"".join(ids) for ids in found]
