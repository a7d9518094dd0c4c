"""Token ids of texts under a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os

import numpy as np
import regex
import tiktoken

#: How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A text may spell out this marker, which is then one id.
END_OF_TEXT = {"<|endoftext|>": 50256}

_ENCODINGS: dict[bytes, tiktoken.Encoding] = {}


def default_ranks_file() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer for the content of a rank file, built once per process."""
    if ranks not in _ENCODINGS:
        merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        _ENCODINGS[ranks] = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=END_OF_TEXT)
    return _ENCODINGS[ranks]


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text.

    The library's own search for words gives up on very long white space.
    Such a text is split here and its parts are encoded one by one.
    """
    try:
        return np.asarray(tokenizer.encode_to_numpy(text, allowed_special="all"), dtype=np.uint32)
    except ValueError:
        ids: list[int] = []
        for part in regex.split(f"({'|'.join(map(regex.escape, END_OF_TEXT))})", text):
            if part in END_OF_TEXT:
                ids.append(END_OF_TEXT[part])
            else:
                for word in regex.finditer(PATTERN, part):
                    ids += tokenizer._encode_single_piece(word.group())
        return np.array(ids, np.uint32)
