"""Token ids of whole texts by a public vocabulary file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
from tokenizers import Tokenizer

# Words remembered by each worker process in one memory; when it is full, only words that recur are carried over.
MEMORY = 500_000
# Only in a longer run of white space does the vocabulary join one of its characters to the next.
_RUN = re.compile(r"\s\s")
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Marks that end a word; both vocabularies part them from the letter before.  An apostrophe may join it, and a bar may
# belong to a special token.  A capital dotted I is left out: lower-cased, it ends in a dot above that goes with the mark.
_MARKS = re.compile(r"""(?<=[A-Za-zÀ-ÖØ-öø-įı-ɏ])[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{}~]+$""")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Known(dict):
    """Ids of each piece met so far, as little-endian unsigned 32-bit integers.

    With ``marks``, which holds the ids of closing marks, a word is tokenized
    once, whatever marks follow it."""

    def __init__(self, tokenizer: Tokenizer, marks: _Known | None = None):
        super().__init__()
        self.tokenizer, self.marks, self.old = tokenizer, marks, {}

    def join(self, pieces: list[str]) -> bytes:
        found = list(map(self.get, pieces))
        if None in found:
            at = [i for i, ids in enumerate(found) if ids is None]
            self._learn({pieces[i] for i in at})
            for i in at:
                found[i] = self[pieces[i]]
        return b"".join(found)

    def _learn(self, new: set[str]) -> None:
        if len(self) > MEMORY:
            self.old = dict(self)
            self.clear()
        marked = {p: m.start() for p in new if (m := _MARKS.search(p))} if self.marks is not None else {}
        plain = {p[:marked.get(p)] for p in new}
        self.update([(p, self.old[p]) for p in plain if p in self.old])
        unknown = [p for p in plain if p not in self]
        found = self.tokenizer.encode_batch_fast(unknown, add_special_tokens=False)
        self.update(zip(unknown, (array("I", e.ids).tobytes() for e in found)))
        self.update([(p, self[p[:at]] + self.marks.join([p[at:]])) for p, at in marked.items()])


class Encoder:
    """Encodes texts piece by piece and remembers the ids of each piece.

    A tokenizer of this kind never joins characters across a single space or
    line break between two words, so a text's ids are those of its pieces in
    a row.  Most words recur, and only new ones are tokenized.
    ``spaced`` says that the vocabulary keeps the space before a word.
    Special tokens in a text become their ids, as for the whole text."""

    def __init__(self, path: str, spaced: bool):
        # The tasks of an executor already use all its cores.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.spaced = Tokenizer.from_file(path), spaced
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = any(" " in t for t in special)
        normalizer = self.tokenizer.normalizer
        self.uncased, self.special = normalizer is not None and normalizer.normalize_str("A") == "a", [t.lower() for t in special]
        self.pieces = _Known(self.tokenizer, _Known(self.tokenizer))

    def _lowered(self, text: str) -> str:
        """The text with A-Z in lower case, so that a word is met in one spelling; unchanged where its ids might differ."""
        low = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        # A small letter may join an accent that a capital does not, and a special token counts only as it is written.
        return low if is_normalized("NFC", low) and not any(t in low for t in self.special) else text

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers (null: none)."""
        if self.whole:
            return array("I", self.tokenizer.encode(text or "", add_special_tokens=False).ids).tobytes()
        text = text or ""
        if not self.spaced:
            text = self._lowered(text) if self.uncased else text
            return self.pieces.join(text.replace("\n", " ").split(" "))
        if "\0" in text or _RUN.search(text):
            return self.pieces.join(_CUT.split(text))
        return self.pieces.join(text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))


@lru_cache(maxsize=2)
def shared_encoder(path: str, spaced: bool) -> Encoder:
    """One encoder for all tasks that a worker process runs, so that each starts from the words of those before."""
    return Encoder(path, spaced)


def ids_of(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u4")
