"""Token ids of whole texts, with each distinct word encoded once per worker.

Both byte-level and word-end BPE tokenizers never merge across the start of a
run of white space, so a text's ids are those of its words (with the space
before them) in a row.  Workers remember the ids of words they have met, which
leaves only new words to the tokenizer.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

#: White space as Unicode defines it, which is what the tokenizers split on, without the blank and the line end.
_RARE = "\t\x0b-\r" + "".join(map(chr, (0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x2000))) + "-" + chr(0x200A)
_WORD = re.compile(f"[ \n{_RARE}]*[^ \n{_RARE}]+|[ \n{_RARE}]+")
#: Texts in which some words do not begin at a single blank or line end.
_UNEVEN = f"[ \n]{{2}}|[{_RARE}]"
#: Marks where words begin; no UTF-8 text holds this byte.
_CUT = b"\xff"

#: Characters encoded at a time, and words remembered, which bound a worker's memory.
BATCH_CHARS = 2_000_000
MAX_WORDS = 900_000
#: New words encoded as one text.
_JOINED = 200


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    Jobs read it where they start and send it along, so executors need no file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class TextEncoder:
    """Encodes batches of texts as ``encode(text, add_special_tokens=False)`` does."""

    def __init__(self, definition: str, most_words: int = MAX_WORDS):
        from tokenizers import Tokenizer

        self.most_words = most_words
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.removesuffix("</w>"))
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts, self.counts = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.pool, self.used = np.zeros(4096, np.int32), 0

    def _counts_within(self, words: list[str], text: str, ids: np.ndarray) -> np.ndarray | None:
        """How many ids of a text belong to each of the words it is made of.

        Told from the bytes that each token stands for; None if that fails.
        """
        if self.tokenizer.normalizer is not None:
            words = self.tokenizer.normalizer.normalize_str(text).split(" ")[1:]
        wanted = np.cumsum(np.fromiter(map(len, map(str.encode, words)), np.int64, len(words)))
        ends = np.cumsum(self.widths[ids])
        if not len(ids) or ends[-1] != wanted[-1]:
            return None
        at = np.searchsorted(ends, wanted)
        return np.diff(at, prepend=-1) if (ends[at] == wanted).all() else None

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, most of them encoded many at a time."""
        spaced, apart = [], []
        for w in words:
            (spaced if len(w) > 1 and w[0] in " \n" and w[1] not in " \n\t\r" else apart).append(w)
        groups = [spaced[i:i + _JOINED] for i in range(0, len(spaced), _JOINED)]
        texts = ["".join(group) for group in groups]
        order, found, counts = [], [], []
        for group, text, encoded in zip(groups, texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, np.int32)
            own = self._counts_within(group, text, ids)
            if own is None or len(own) != len(group):
                apart += group
                continue
            order += group
            found.append(ids)
            counts.append(own)
        order += apart
        for encoded in self.tokenizer.encode_batch_fast(apart, add_special_tokens=False):
            found.append(np.array(encoded.ids, np.int32))
            counts.append([len(found[-1])])
        first, n = len(self.codes), len(order)
        self.codes.update(zip(order, range(first, first + n)))
        ids, counts = np.concatenate(found), np.concatenate(counts)
        self.starts, self.counts = (_room(a, first + n) for a in (self.starts, self.counts))
        self.starts[first:first + n], self.counts[first:first + n] = self.used + np.cumsum(counts) - counts, counts
        self.pool = _room(self.pool, self.used + len(ids))
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and how many belong to each text."""
        words, per_text = _words(texts)
        if len(self.codes) > self.most_words:
            self._forget()
        found = words.dictionary_encode()
        different = found.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        if new := [w for w in different if w not in self.codes]:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, different), np.int64, len(different))[found.indices.to_numpy()]
        n = self.counts[codes]
        ends = np.cumsum(n)
        ids = self.pool[runs(self.starts[codes], n)]
        ends = np.concatenate([[0], ends])[np.cumsum([0, *per_text])]
        return ids, np.diff(ends)


def _words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, each with the white space before it, and how many each text has."""
    whole = pa.array(texts, pa.string())
    uneven = pc.match_substring_regex(whole, _UNEVEN)
    marked = whole.cast(pa.binary())
    for blank in (b" ", b"\n"):
        marked = pc.replace_substring(marked, blank, _CUT + blank)
    if pc.any(uneven).as_py():
        apart = [_CUT.join(map(str.encode, _WORD.findall(texts[i]))) for i in np.flatnonzero(uneven)]
        marked = pc.replace_with_mask(marked, uneven, pa.array(apart, pa.binary()))
    lists = pc.split_pattern(marked, _CUT)
    return lists.flatten(), pc.list_value_length(lists).to_numpy()


def _room(array: np.ndarray, size: int) -> np.ndarray:
    """The array, with at least ``size`` places."""
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, len(array) * 3 // 2) - len(array), array.dtype)])


_encoders: dict[int, TextEncoder] = {}


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder for a tokenizer file's content; only the latest is kept."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of runs of the given sizes, in a row."""
    ends = np.cumsum(sizes)
    small = not len(ends) or max(ends[-1], starts.max()) < 1 << 30
    places = np.repeat((starts - ends + sizes).astype(np.int32 if small else np.int64), sizes)
    places += np.arange(len(places), dtype=places.dtype)
    return places


def text_groups(texts: list[str], most: int = BATCH_CHARS) -> Iterator[slice]:
    """Cuts a batch into runs of about ``most`` characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
