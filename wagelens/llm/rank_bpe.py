"""A fast path for byte-level BPE encoding, for words where it produces identical token ids.

``tiktoken`` merges the adjacent pair that forms the token with the lowest id. This is equivalent
to applying a trained merge list if token ids follow merge order. It does not track offsets, which
saves most of the encoding time.
"""

import json
from itertools import pairwise

import numpy as np
import tiktoken

from wagelens.llm.ragged import Ragged

# The regex that byte-level tokenizers use to split text before applying merges.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MAX_WORD_BYTES = 256
_FIRST_THREE_BYTE_LEAD = 0xE0


def build_tiktoken_encoding(
    tokenizer_json: str, token_bytes: list[bytes]
) -> tiktoken.Encoding | None:
    """Build the ``tiktoken`` equivalent of a lossless tokenizer, or return None if there is none."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if pre_tokenizer.get("type") != "ByteLevel" or not pre_tokenizer.get(
        "use_regex", True
    ):
        return None
    if "merges" not in model or model.get("dropout"):
        return None
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in pairs]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        return None
    ranks = {
        token: token_id for token_id, token in enumerate(token_bytes) if len(token) == 1
    }
    ranks |= {token_bytes[token_id]: token_id for token_id in merged_ids}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return tiktoken.Encoding(
        "ranks",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def is_rank_encodable(words: Ragged) -> np.ndarray:
    """Return a mask of the words that are short and contain only characters below U+0800.

    Merging by rank is quadratic in word length, and the two libraries' Unicode tables may disagree
    on newer characters.
    """
    is_encodable = words.lengths <= _MAX_WORD_BYTES
    is_encodable[
        words.row_at(np.flatnonzero(words.values >= _FIRST_THREE_BYTE_LEAD))
    ] = False
    return is_encodable
