"""Token ids of many texts, encoding each distinct word once.

Calling a tokenizer on whole texts spends most of its time on the same words
again and again. Byte-pair encoders first split a text by a pattern and never
merge across those splits, so a text can be cut where the pattern always
splits, and each distinct piece encoded once: the ids of a text are the ids of
its pieces in order. Two places are always splits: before white space that
follows something else, and between an ASCII letter and the ASCII punctuation
after it. Texts in which a cut could matter (a special token's string, or white
space beyond ASCII, which can merge with a following space) are encoded whole.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerlens.llm import words as W

#: White space of Unicode beyond ASCII, and control characters that some patterns count as such.
WIDE_SPACE = r"[\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

_PIECES_PER_TEXT = 1000

_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(65, 91), *range(97, 123)]] = True
_IS_PUNCTUATION = np.zeros(256, dtype=bool)
_IS_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


@lru_cache(maxsize=2)
def word_encoder(path: str, most_pieces: int = 600_000) -> WordEncoder:
    """The encoder of a tokenizer file, shared by all tasks that a Python worker runs."""
    with open(path, encoding="utf-8") as f:
        return WordEncoder(f.read(), most_pieces)


def tokenizer_digest(path: str) -> str:
    """SHA-256 of a tokenizer file: it names the version that token counts belong to."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


class WordEncoder:
    """Encodes texts with a tokenizer; remembers up to ``most_pieces`` distinct pieces, then starts anew."""

    def __init__(self, definition: str, most_pieces: int = 600_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_pieces = most_pieces
        self._forget()

    def _forget(self) -> None:
        #: The number of each known piece; its ids lie between two ``bounds``.
        self.known: dict[str, int] = {}
        self.bounds = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins (one more for the end). Null is empty."""
        texts = texts.fill_null("").cast(pa.large_string())
        whole = pc.match_substring_regex(texts, WIDE_SPACE)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        data, offsets = W.text_bytes(texts)
        cuts = self._cuts(data, offsets, whole.to_numpy(zero_copy_only=False))
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        number = self._numbers(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())[pieces.indices.to_numpy()]
        begins = self.bounds[number]
        per_piece = self.bounds[number + 1] - begins
        before = np.concatenate([[0], np.cumsum(per_piece)])
        return self.ids[W.ranges(begins, per_piece)], before[np.searchsorted(cuts, offsets)]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Where pieces begin, in bytes (one more for the end)."""
        cut = np.zeros(len(data) + 1, dtype=bool)
        if len(data):
            space = W.IS_SPACE[data]
            cut[1:-1] = (space[1:] & ~space[:-1]) | (_IS_PUNCTUATION[data[1:]] & _IS_LETTER[data[:-1]])
        for i in np.flatnonzero(whole):
            cut[offsets[i] : offsets[i + 1]] = False
        cut[offsets] = True
        return np.flatnonzero(cut)

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The number of each piece, encoding those that are new."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > self.most_pieces:
            self._forget()
            new = pieces
        if new:
            new, ids, lengths = self._encode_pieces(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
            self.ids = np.concatenate([self.ids, ids])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def _encode_pieces(self, pieces: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Pieces, perhaps in another order, their ids in a row, and the number of ids of each.

        Many pieces are encoded as one text, with a special token between them, which saves a call for each.
        """
        apart = [p for p in pieces if not self.special or self.special[0] in p]
        joined = [p for p in pieces if self.special[0] not in p] if self.special else []
        texts = [self.special[0].join(joined[a : a + _PIECES_PER_TEXT]) for a in range(0, len(joined), _PIECES_PER_TEXT)]
        ids = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts + apart, add_special_tokens=False)]
        lengths = []
        for i in range(len(texts)):
            between = np.flatnonzero(ids[i] == self.tokenizer.token_to_id(self.special[0]))
            lengths.append(np.diff(between, prepend=-1, append=len(ids[i])) - 1)
            ids[i] = np.delete(ids[i], between)
        lengths.append(np.array([len(x) for x in ids[len(texts) :]], np.int64))
        return joined + apart, np.concatenate(ids), np.concatenate(lengths)
