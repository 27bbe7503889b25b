"""Token ids and token counts of whole texts by a byte-level tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lexilink.llm.rows import map_rows

#: Word pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 1_000_000
#: A word with the ASCII white space before it; no token reaches over the start of one.
PIECES = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+").findall
OTHER_SPACE = re.compile("[\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search


class TextEncoder:
    """Encodes texts as the tokenizers library does, asking it for each distinct word piece once."""

    def __init__(self, path: str, plain_specials: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.library = Tokenizer.from_file(path)
        self.library.encode_special_tokens = plain_specials
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if OTHER_SPACE(text):
            return self._encode([text])[0]
        pieces, known = PIECES(text), self.known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        if new := list(set(pieces).difference(known)):
            known.update(zip(new, self._encode(new)))
        return b"".join(map(known.__getitem__, pieces))

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = (e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False))
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]


@lru_cache(2)
def text_encoder(path: str, plain_specials: bool = False) -> TextEncoder:
    """The encoder of a file, loaded once in each Python worker.

    With ``plain_specials`` the strings of special tokens are ordinary text.
    """
    return TextEncoder(path, plain_specials)


def count_tokens(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``n_tokens`` of every row; a null text has none."""

    def work(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = text_encoder(tokenizer).encode
        for key, text in rows:
            yield key, len(encode(text or "")) // 4

    kind = documents.select(id_col).schema[0].dataType.simpleString()
    return map_rows(documents.select(id_col, text_col), work, f"`{id_col}` {kind}, n_tokens long")
