"""A byte-level BPE vocabulary, with the proof of which of its strings need no merging."""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache
from pathlib import Path
from typing import TypedDict

from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# Byte-level vocabularies map printable bytes to themselves and all other bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte <= 0x20 or 0x7F <= byte <= 0xA0 or byte == 0xAD
]
BYTE_TO_CHAR = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


class Vocabulary(TypedDict):
    """Broadcastable vocabulary data, bounded in size by the tokenizer file. Packed ids are little-endian uint32.

    ``whole`` holds the strings that encode to a single token in isolation; ``special`` holds those never split.
    """

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    whole: dict[bytes, bytes]
    special: dict[bytes, bytes]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Tokenizers other than plain byte-level BPE are rejected.
    """
    return _build_vocabulary(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)).read_text(
            encoding="utf-8"
        )
    )


@lru_cache(maxsize=2)
def _build_vocabulary(description: str) -> Vocabulary:
    tokenizer = Tokenizer.from_str(description)
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(
            "Only byte-level BPE without normalisation, dropout or word affixes is supported."
        )
    return Vocabulary(
        ids=config["model"]["vocab"],
        merges=[tuple(pair) for pair in config["model"]["merges"]],
        whole=_verify_whole_tokens(tokenizer),
        special={
            token["content"].encode(): struct.pack("<I", token["id"])
            for token in config["added_tokens"]
        },
    )


def _verify_whole_tokens(tokenizer: Tokenizer) -> dict[bytes, bytes]:
    """Return the entries that tokenize to their own id. Higher-priority merges can make an entry unreachable."""
    model = tokenizer.model
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_TO_CHAR)}
    return {
        bytes(map(char_to_byte.get, string)): struct.pack("<I", token_id)
        for string, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if char_to_byte.keys() >= set(string)
        and [token.id for token in model.tokenize(string)] == [token_id]
    }


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(model[option] for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
