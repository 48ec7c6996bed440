"""Load public tokenizers inside tasks, with the bytes that each id stands for.

Each Python worker loads a file once.  Nothing is trained here.
"""

from __future__ import annotations

import json
from functools import lru_cache

import sentencepiece
import tiktoken

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_bpe(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """The byte-level BPE of a ``tokenizer.json`` file, whose ids follow the order of its merges, and the bytes of its ids.

    ``encode_ordinary`` reads the special tokens' strings as plain text.
    """
    with open(path, encoding="utf-8") as handle:
        held = json.load(handle)
    letters, special = byte_letters(), {t["content"]: t["id"] for t in held["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
    size = max([*ranks.values(), *special.values()]) + 1
    content = [b""] * size
    for token, i in [*ranks.items(), *((s.encode(), i) for s, i in special.items())]:
        content[i] = token
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), content


@lru_cache(maxsize=4)
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A SentencePiece model and the bytes of its ids; the mark for a space is one."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    content = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
               for i in range(model.vocab_size())]
    return model, content
