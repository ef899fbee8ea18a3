"""Byte-level subword ids of whole texts, from a public vocabulary of ranked tokens."""

from __future__ import annotations

import base64

import numpy as np

#: How the vocabulary's tokenizer splits a text into words before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The text that the vocabulary reads as one token, which follows the ranked ones.
END_OF_TEXT = "<|endoftext|>"

_encoders: dict[int, object] = {}


def read_vocabulary(path: str) -> bytes:
    """The contents of a ``.tiktoken`` file (about 1 MB), to be sent along with a job."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: str, vocabulary: bytes) -> np.ndarray:
    """The ids of a text as uint32.  No special tokens are added; where the text itself holds
    ``END_OF_TEXT``, that is one token.  Each worker builds the encoder once."""
    key = hash(vocabulary)
    if key not in _encoders:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        _encoders[key] = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return _encoders[key].encode_to_numpy(text, allowed_special={END_OF_TEXT})
