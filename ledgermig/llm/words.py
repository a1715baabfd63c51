"""Encoding texts word by word, each distinct word once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

CHARS_AT_ONCE = 1 << 20
# Distinct words a Python worker remembers, some 120 MB. The first ones stay: frequent words are among them.
KNOWN_WORDS = 600_000


def in_groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """The texts in order, null as empty, in groups of some million characters; a longer text is a group."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= CHARS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


class WordEncoder:
    """Encodes texts whose words can be encoded apart. ``split`` cuts a text into
    words, ``encode`` gives the bytes of each of many distinct words."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[bytes]]):
        self.split, self.encode = split, encode
        self.known: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        known = self.known
        found = [list(map(known.get, words)) for words in split]
        # Most words are known by now, so only the places of the others are visited again.
        gaps = [[at for at, encoded in enumerate(one) if encoded is None] for one in found]
        new = list({words[at] for words, places in zip(split, gaps) for at in places})
        fresh = dict(zip(new, self.encode(new)))
        for words, one, places in zip(split, found, gaps):
            for at in places:
                one[at] = fresh[words[at]]
        if len(known) < KNOWN_WORDS:
            known.update(fresh)
        return [b"".join(one) for one in found]
