"""Token ids of whole texts, from a ``tokenizers`` vocabulary file.

The vocabularies used here split a text into words, digits and runs of punctuation
before they look for tokens, so a piece that was seen before comes from memory.
"""

from __future__ import annotations

import functools
import os
import re
from pathlib import Path

from tokenizers import Tokenizer

#: Characters beyond printable ASCII and the letters and punctuation of Latin-1.
UNUSUAL = re.compile(r"[^\t-\r -~¡-©«-±´¶-¸»¿-ÿ]|<\|")
#: The vocabulary's own pieces, for lower-case texts without unusual characters.
PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")


def vocabulary(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The vocabulary file's JSON text, by default ``name`` in the folder ``TOKENIZER_DIR``.

    It is read where the job is planned and travels with the tasks (a few MB),
    so that executors need no copy of the file.
    """
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], name)).read_text(encoding="utf-8")


class PieceEncoder(dict):
    """Piece of text -> its token ids as little-endian unsigned 32-bit integers.

    For ``word_bpe_49k``: lower case, white space dropped. Holds at most
    ``capacity`` pieces; when full, it starts anew.
    """

    def __init__(self, vocabulary_json: str, capacity: int = 1_000_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.model = self.tokenizer.model
        self.capacity = capacity
        self.packed = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        pieces = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c)) for c in range(0xA1, 0x100)}
        self.letters = {c: found[0][0] for c, found in pieces.items()}

    def __missing__(self, piece: str) -> bytes:
        known = piece if piece.isascii() else piece.translate(self.letters)
        packed = self.packed
        return self._keep(piece, b"".join([packed[token.id] for token in self.model.tokenize(known)]))

    def _keep(self, piece: str, ids: bytes) -> bytes:
        if len(self) >= self.capacity:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk between spaces that may hold any characters."""
        if not UNUSUAL.search(chunk):
            return self.encode(chunk)
        key = f" {chunk}"  # no piece starts with a space
        if key in self:
            return self[key]
        return self._keep(key, b"".join([self.packed[i] for i in self.tokenizer.encode(chunk, add_special_tokens=False).ids]))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, without special tokens added."""
        if UNUSUAL.search(text):
            return b"".join(map(self._chunk, text.replace("\n", " ").split(" ")))
        return b"".join(map(self.__getitem__, PIECES.findall(text.lower())))


@functools.lru_cache(maxsize=1)
def encoder(vocabulary_json: str) -> PieceEncoder:
    """The encoder of this Python worker, which its next tasks go on using."""
    return PieceEncoder(vocabulary_json)
