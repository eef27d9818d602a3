"""Token ids of whole texts, encoding each different piece of text once per task.

A tokenizer of the ``tokenizers`` library cuts a text into pieces before it
looks up tokens, and no piece reaches over the end of a word that white space
follows.  Texts are therefore cut there, each new piece is encoded by the
library itself, and known pieces are looked up.  Joined together, the pieces
give exactly the ids of the whole text, however long it is.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np

#: Different pieces remembered by a Python worker (roughly 150 bytes each); beyond that it starts anew.
MOST_PIECES = 1_000_000

#: White space, then a word, up to where a space or line feed follows; other white space stays inside.
_PIECES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S+)*|\s+")


class WordEncoder:
    """Encodes texts with one tokenizer file, without added special tokens.

    ``value`` turns the ids of one piece into what is kept for it: its packed
    ids (:meth:`ids`) or their number (:meth:`counts`).
    """

    def __init__(self, tokenizer_file: str, value: Callable[[np.ndarray], object]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one thread per task; Spark spreads the work
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.value = value
        self.known: dict[str, object] = {}
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: A tokenizer that drops white space gives the same ids for a word with or without it.
        self.drops_space = not self._encode([" \n "])[0].ids and self._encode([" a"])[0].ids == self._encode(["a"])[0].ids

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _pieces(self, text: str) -> list[str]:
        if any(token in text for token in self.special):
            return [text]
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        return _PIECES.findall(text)

    def encode(self, texts: Sequence[str | None]) -> list[list]:
        """For each text the kept values of its pieces, in order; a null text is empty."""
        pieces = [self._pieces(text or "") for text in texts]
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        new = list(set().union(*pieces).difference(self.known))
        for piece, encoding in zip(new, self._encode(new)):
            self.known[piece] = self.value(encoding.ids)
        return [list(map(self.known.__getitem__, own)) for own in pieces]


def id_type(tokenizer_file: str) -> np.dtype:
    """The smallest little-endian unsigned type that holds every id of the tokenizer."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    largest = max(tokenizer.get_vocab(with_added_tokens=True).values())
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


@cache
def count_encoder(tokenizer_file: str) -> Callable[[Sequence[str | None]], list[int]]:
    """A function giving the number of tokens of each text; a Python worker keeps it for its later tasks."""
    encoder = WordEncoder(tokenizer_file, len)
    return lambda texts: [sum(counts) for counts in encoder.encode(texts)]


@cache
def id_encoder(tokenizer_file: str, kind: np.dtype) -> Callable[[Sequence[str | None]], list[bytes]]:
    """A function giving the ids of each text, packed as ``kind``; a Python worker keeps it for its later tasks."""
    encoder = WordEncoder(tokenizer_file, lambda ids: struct.pack(f"<{len(ids)}{kind.char}", *ids))
    return lambda texts: [b"".join(parts) for parts in encoder.encode(texts)]
