"""Token ids of whole texts from a byte-level BPE definition of the tokenizers library."""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

#: A single line break, a run of white space and the word after it, or what follows a letter from a full stop or comma on.
#: Byte-level BPE never joins two such units, so the ids of a text are those of its units in a row.
UNIT = re.compile(
    r"\n(?=[^ \t\n\r])|[ \t\n\r]*[^ \t\n\r.,]+(?:(?<![0-9A-Za-zÀ-ÖØ-öø-ÿ])[.,][^ \t\n\r]*)?|[ \t\n\r]*[.,][^ \t\n\r]*|[ \t\n\r]+"
)
#: Other white space, next to which the split pattern looks further than a unit.
OTHER_SPACE = re.compile("[\x0b\x0c\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Units remembered in each of two generations, and their greatest length.
CACHED_UNITS, CACHED_LENGTH = 600_000, 40


class IdEncoder(dict[str, bytes]):
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of the units it has met."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.model = self.tokenizer.model
        self.spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.older: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit) or self.encoded(unit)
        if len(unit) <= CACHED_LENGTH:
            self[unit] = ids
        return ids

    def encoded(self, unit: str) -> bytes:
        if unit.removeprefix(" ").isalpha():  # one word needs no splitting, and the model alone is quicker
            spelled = unit.replace(" ", "Ġ") if unit.isascii() else self.spelled(unit)[0][0]
            found = [token.id for token in self.model.tokenize(spelled)]
        else:
            found = self.tokenizer.encode(unit, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if len(self) > CACHED_UNITS:  # units in use move on from the older generation, the others are forgotten
            self.older = dict(self)
            self.clear()
        if OTHER_SPACE.search(text):
            return self.encoded(text)
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=1)
def id_encoder(definition: bytes) -> IdEncoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    return IdEncoder(definition)


def read_definition(path: str) -> bytes:
    """A tokenizer file's bytes, read once and then sent to the workers."""
    with open(path, "rb") as file:
        return file.read()
