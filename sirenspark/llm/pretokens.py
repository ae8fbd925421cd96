"""Split texts into the words that a tokenizer merges by themselves, and remember what became of each.

Tokenizer files name letters, digits and white space by their Unicode classes, and
libraries follow different versions of the standard. The classes here hold only
characters on which the versions agree; a text with any other character is left to
the library.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable

import numpy as np

#: Code points looked at; those above are left to the library.
_CODES = range(0x20000)
_WHITE = {0x85, *range(0x09, 0x0E)}


def _kind(code: int, data) -> str:
    """L, N, Z or another letter for what counts as neither."""
    if code in _WHITE:
        return "Z"
    kind = data.category(chr(code))[0]
    return kind if kind in "LNZ" else "O"


def _ranges(codes: list[int]) -> str:
    """The codes as the inside of a regular expression's character class."""
    out, first = [], None
    for i, code in enumerate(codes):
        first = code if first is None else first
        if i + 1 == len(codes) or codes[i + 1] != code + 1:
            out.append(f"\\U{first:08x}-\\U{code:08x}")
            first = None
    return "".join(out)


def char_classes(usable: Callable[[str], bool] = lambda c: True) -> tuple[str, str, str, np.ndarray]:
    """Letters, digits and white space, each for use in a character class, and which code points are left to the library."""
    found: dict[str, list[int]] = {"L": [], "N": [], "Z": [], "O": [], "?": []}
    for code in _CODES:
        kind = _kind(code, unicodedata)
        agreed = unicodedata.category(chr(code)) not in ("Cn", "Cs") and kind == _kind(code, unicodedata.ucd_3_2_0)
        found[kind if agreed and usable(chr(code)) else "?"].append(code)
    odd = np.ones(0x110000, dtype=bool)
    odd[[*found["L"], *found["N"], *found["Z"], *found["O"]]] = False
    return _ranges(found["L"]), _ranges(found["N"]), _ranges(found["Z"]), odd


def left_to_library(text: str, odd: np.ndarray, special: list[str]) -> bool:
    """Whether a text holds an odd character or a special token's string."""
    if any(s in text for s in special):
        return True
    return not text.isascii() and bool(odd[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)].any())


class WordMemory:
    """What ``compute`` gives for words, asked for many at once and remembered for up to ``most`` of them."""

    def __init__(self, compute: Callable[[list[str]], Iterable], most: int, always: dict | None = None):
        self.compute, self.most, self.always = compute, most, always or {}
        self.known = dict(self.always)

    def of(self, words: set[str]) -> dict:
        """A table that holds all of ``words``, to be used before the next call."""
        new = words.difference(self.known)
        if new and len(self.known) + len(new) > self.most:
            self.known = dict(self.always)
            new = words.difference(self.known)
        if new:
            new = list(new)
            self.known.update(zip(new, self.compute(new), strict=True))
        return self.known


def groups(texts: Iterable[str], characters: int = 1 << 18) -> Iterable[list[str]]:
    """Consecutive texts in groups of about so many characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= characters:
            yield group
            group, size = [], 0
    if group:
        yield group
