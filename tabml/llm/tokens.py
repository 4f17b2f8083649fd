"""Fast tokenization of whole texts with a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer never merges across a space that a visible character follows.
Texts are cut there, and every distinct piece is encoded once and remembered;
the ids are the same as for the whole text.  Other kinds of tokenizer encode
each text as it is.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

PIECES_KEPT = 600_000
WORDS_AT_ONCE = 300
MARKS = ".,;:!?*#%$&|"
_CUT = re.compile(r" (?=\S)")


def default_tokenizer() -> str:
    """The byte-level BPE file of the folder that TOKENIZER_DIR names (the same path on every executor)."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Texts to arrays of ids, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        with open(path, encoding="utf-8") as f:
            splitter = json.load(f).get("pre_tokenizer") or {}
        self.tokenizer = Tokenizer.from_file(path)
        self.n_ids = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype(np.uint16 if self.n_ids <= 1 << 16 else np.uint32)
        self.by_piece = splitter.get("type") == "ByteLevel" and not splitter.get("add_prefix_space")
        self.opens = np.zeros(self.n_ids, bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.opens[i] = token.startswith("Ġ")  # how byte-level BPE writes a space
        self.known: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces that follow a space.

        Marks after a letter are tokens of their own, so a word is encoded once for all its endings.  Words without
        inner spaces are encoded many at a time and told apart by the ids that begin with a space.
        """
        ended = {p: word for p in pieces if (word := p.rstrip(MARKS)) != p and word[-1:].isalpha()}
        words = list((pieces - ended.keys()).union(ended.values()).difference(self.known))
        plain, width = [w for w in words if " " not in w], self.dtype.itemsize
        groups = [plain[i:i + WORDS_AT_ONCE] for i in range(0, len(plain), WORDS_AT_ONCE)]
        for group, raw in zip(groups, self._whole([" " + " ".join(g) for g in groups])):
            at = (np.flatnonzero(self.opens[np.frombuffer(raw, self.dtype)]) * width).tolist()
            if len(at) == len(group):
                self.known.update(zip(group, (raw[a:b] for a, b in zip(at, [*at[1:], len(raw)]))))
        rest = [w for w in words if w not in self.known]
        self.known.update(zip(rest, self._whole([" " + w for w in rest])))
        marks = list({p[len(word):] for p, word in ended.items()})
        ids = dict(zip(marks, self._whole(marks)))
        self.known.update((p, self.known[word] + ids[p[len(word):]]) for p, word in ended.items())

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        if not self.by_piece:
            return [np.frombuffer(b, self.dtype) for b in self._whole(list(texts))]
        cut = [_CUT.split(text) for text in texts]
        firsts = self._whole([pieces[0] for pieces in cut])
        if len(self.known) > PIECES_KEPT:
            for piece in list(islice(self.known, PIECES_KEPT // 2, None)):  # common pieces came first
                del self.known[piece]
        new = set(chain.from_iterable(pieces[1:] for pieces in cut)).difference(self.known)
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join([first, *map(self.known.__getitem__, pieces[1:])]), self.dtype)
                for first, pieces in zip(firsts, cut)]


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between tasks."""
    return TextEncoder(path)
