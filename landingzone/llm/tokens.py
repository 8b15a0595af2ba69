"""Token ids of a byte-level vocabulary: a fast encoder, and the vocabulary's own one for the texts it can't take."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The fast encoder gives up on very long white space.
_LONG_GAP = r"\s{1000}"


class Vocabulary(NamedTuple):
    """The same vocabulary as lines of a base64 token and its id, and as its library's own file."""

    ranks: bytes
    full: bytes


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> Vocabulary:
    """``name``.tiktoken and ``name``.json of a folder, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(*(read_file(f"{name}.{kind}", folder) for kind in ("tiktoken", "json")))


def read_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def encoder(vocabulary: Vocabulary, special: bool) -> Callable[[str], list[int]]:
    """Encodes one text. With ``special``, the name of a special token in a text is that token, else ordinary text."""
    pairs = (line.split() for line in vocabulary.ranks.splitlines() if line)
    ranks = {base64.b64decode(token): int(i) for token, i in pairs}
    fast = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_str(vocabulary.full.decode())
    full.encode_special_tokens = not special
    names = [re.escape(token.content) for token in full.get_added_tokens_decoder().values()]
    hard = re.compile("|".join([_LONG_GAP, *(names if special else [])]))

    def encode(text: str) -> list[int]:
        return full.encode(text, add_special_tokens=False).ids if hard.search(text) else fast.encode_ordinary(text)

    return encode


def byte_level_tokens(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of each id; ids of special tokens stand for their names."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    # Bytes that can't be shown have the characters from U+0100 on, in order.
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    full = Tokenizer.from_str(vocabulary.full.decode())
    special = {i: token.content for i, token in full.get_added_tokens_decoder().items()}
    out = [b""] * full.get_vocab_size()
    for token, i in full.get_vocab().items():
        out[i] = special[i].encode() if i in special else bytes(byte_of[c] for c in token)
    return out
