"""Encoding texts piece by piece, so that a repeated word is encoded once.

A text may be cut before a space that a visible character follows: no token
of the byte-level or the word-level vocabularies spans such a cut, and what
stands beside it does not change how either part is encoded. The ids of a
text are therefore those of its pieces, one after the other.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# A space before white space or the end of the text is no place to cut.
_UNSAFE_SPACE = re.compile(r" (?=\s|\Z)")
_SAFE_CUT = re.compile(r" (?=\S)")

# How a byte-level vocabulary divides a text into words, which it encodes one by one.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Up to this character, all Unicode tables agree on what is a letter or a number. Beyond it, new letters are still
# being added, and only the tokenizers library knows which of them it takes for letters.
_LAST_SETTLED = "\u024f"

# Pieces above this many characters are encoded each time, not remembered.
_LONGEST_KEPT = 64


def slices(text: str, length: int = 1 << 19) -> Iterator[str]:
    """The text in parts of about ``length`` characters, cut where it is safe.

    Bounds the memory that the pieces of one very long text take. Every part
    but the first begins with the space at its cut.
    """
    start = 0
    while len(text) - start > length:
        cut = _SAFE_CUT.search(text, start + length)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def split_pieces(text: str) -> list[str]:
    """The text split at its safe cuts; every piece but the first lacks its leading space."""
    if _UNSAFE_SPACE.search(text) is None:
        return text.split(" ")
    return _SAFE_CUT.split(text)


def _words_of(text: str) -> list[str]:
    """The words into which a byte-level vocabulary divides a text."""
    if text.isascii() or max(text) <= _LAST_SETTLED:
        return _WORD.findall(text)
    return [text[a:b] for _, (a, b) in _library_splitter().pre_tokenize_str(text)]


@functools.lru_cache(maxsize=1)
def _library_splitter():
    from tokenizers.pre_tokenizers import ByteLevel

    return ByteLevel(add_prefix_space=False)


class PieceMemo:
    """Remembers a value per piece; starts anew once it holds ``limit`` pieces.

    ``encode`` maps a list of pieces to the list of their values. ``limit``
    bounds the memory of a worker, not what is encoded.
    """

    def __init__(self, encode: Callable[[list[str]], list], limit: int):
        self._encode, self._limit, self._known = encode, limit, {}

    def values_of(self, pieces: list[str]) -> list:
        values = list(map(self._known.get, pieces))
        if None in values:
            missing = [k for k, v in enumerate(values) if v is None]
            new = list({pieces[k] for k in missing})
            found = dict(zip(new, self._encode(new), strict=True))
            for k in missing:
                values[k] = found[pieces[k]]
            self.keep(found)
        return values

    def known(self, pieces: list[str]) -> list:
        """The remembered value of each piece, None where there is none."""
        return list(map(self._known.get, pieces))

    def keep(self, found: dict) -> None:
        """Remember further values."""
        if len(self._known) + len(found) > self._limit:
            self._known.clear()
        if max(map(len, found), default=0) > _LONGEST_KEPT:
            found = {p: v for p, v in found.items() if len(p) <= _LONGEST_KEPT}
        self._known.update(found)


def runs_of_texts(texts: Iterable[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters, longer texts alone."""
    run, size = [], 0
    for t in texts:
        if run and size + len(t) > chars:
            yield run
            run, size = [], 0
        run.append(t)
        size += len(t)
    if run:
        yield run


class TextEncoder:
    """Ids of texts with a byte-level vocabulary, from the ids of their words.

    ``encode_words`` maps words to their ids as bytes, ``width`` each;
    ``special`` strings are words of their own wherever they stand. The ids
    of up to ``kept`` words that follow a space are remembered.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]], special: Sequence[str], width: str, kept: int = 1_000_000):
        self._width = np.dtype(width)
        self._words = PieceMemo(encode_words, limit=200_000)
        # Words of letters after a space, without it.
        self._spaced = PieceMemo(lambda words: encode_words([" " + w for w in words]), limit=kept)
        longest_first = sorted(special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if special else None

    def _split(self, piece: str) -> list[str]:
        if self._special is None or self._special.search(piece) is None:
            return _words_of(piece)
        parts = self._special.split(piece)
        return [w for k, p in enumerate(parts) for w in ([p] if k % 2 else _words_of(p))]

    def _encode_spaced(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces with a space before them."""
        out = self._spaced.known(pieces)
        # Most other pieces are a new word, or a word and a mark.
        marks = {m: self._encode([m])[0] for m in ",."}
        plain, marked, rest, foreign = [], [], [], []
        for k, p in enumerate(pieces):
            if out[k] is not None:
                continue
            if not p.isascii() and max(p) > _LAST_SETTLED:
                foreign.append(k)
            elif p.isalpha():
                plain.append(k)
            elif p[-1:] in marks and p[:-1].isalpha():
                marked.append(k)
            else:
                rest.append(k)
        for k, ids in zip(plain, self._spaced.values_of([pieces[k] for k in plain]), strict=True):
            out[k] = ids
        stems = self._spaced.values_of([pieces[k][:-1] for k in marked])
        found = {pieces[k]: ids + marks[pieces[k][-1]] for k, ids in zip(marked, stems, strict=True)}
        for k in marked:
            out[k] = found[pieces[k]]
        self._spaced.keep(found)
        for k, ids in zip(rest, self._encode_joined([" " + pieces[k] for k in rest]), strict=True):
            out[k] = ids
        for k, ids in zip(foreign, self._encode([" " + pieces[k] for k in foreign]), strict=True):
            out[k] = ids
        return out

    def _encode_joined(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces of settled characters that begin with a space, divided into words as one text.

        No other word of a piece begins with a space and a visible character,
        so such words show where the pieces begin.
        """
        if not pieces:
            return []
        text = "".join(pieces)
        if self._special is None or self._special.search(text) is None:
            words = _WORD.findall(text)
            starts = [k for k, w in enumerate(words) if w[0] == " " and w[1:2].strip()]
            if len(starts) == len(pieces):
                ids = self._words.values_of(words)
                return [b"".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
        return self._encode(pieces)

    def _encode(self, pieces: list[str]) -> list[bytes]:
        split = [self._split(p) for p in pieces]
        ids = iter(self._words.values_of([w for words in split for w in words]))
        return [b"".join(islice(ids, len(words))) for words in split]

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for run in runs_of_texts(texts, chars=1 << 23):
            if len(run) == 1:
                yield b"".join(self._encode_texts([part])[0] for part in slices(run[0]))
            else:
                yield from self._encode_texts(run)

    def _encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; every different piece is looked up once, and its ids are then copied to all its places."""
        heads, plain, other = [], [], []
        for t in texts:
            if _UNSAFE_SPACE.search(t) is None:
                head, space, tail = t.partition(" ")
                plain.append(tail if space else None)
                other.append(None)
            else:
                head, *rest = _SAFE_CUT.split(t)
                plain.append(None)
                other.append(rest)
            heads.append(head)
        lists = pc.coalesce(pc.split_pattern(pa.array(plain, pa.string()), " "), pa.array(other, pa.list_(pa.string())))
        pieces = lists.flatten().dictionary_encode()
        known = self._encode_spaced(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(known), self._width)
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // self._width.itemsize
        at = pieces.indices.to_numpy()
        length = sizes[at]
        ends = np.concatenate([[0], np.cumsum(length)])
        # Each place copies a run of ids, which begins where its piece's ids do.
        moved = (np.cumsum(sizes) - sizes)[at] - ends[:-1]
        data = ids[np.arange(ends[-1]) + np.repeat(moved, length)].tobytes()
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        cuts = (ends[np.concatenate([[0], np.cumsum(counts)])] * self._width.itemsize).tolist()
        return [head + data[a:b] for head, a, b in zip(self._encode(heads), cuts, cuts[1:], strict=False)]
