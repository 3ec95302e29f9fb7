"""Byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import sys
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd

from ordermill.llm.words import Ragged

OTHER, LETTER, NUMBER, SPACE, SPECIAL = range(5)

# The format maps these bytes to the code point of the same value, and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + offset): byte
    for offset, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding. ``pairs`` and ``merged`` are ordered by merge rank."""

    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    spellings: Ragged
    special_ids: dict[str, int]
    character_classes: np.ndarray
    lookahead: int

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a tokenizer file. Raises ``ValueError`` if it uses features beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: _token_to_bytes(token)
            for token, token_id in (vocab | special_ids).items()
        }
        token_bytes = [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)]
            ),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in merges],
                dtype=np.int64,
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int64),
            spellings=Ragged.of_sizes(
                np.frombuffer(b"".join(token_bytes), np.uint8), [*map(len, token_bytes)]
            ),
            special_ids=special_ids,
            character_classes=_character_classes(),
            lookahead=compute_lookahead(merges),
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or one past the last rank if the pair has no merge."""
        indices = self.pairs.get_indexer(left << 32 | right)
        return np.where(indices < 0, len(self.merged), indices).astype(np.int32)


def compute_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Return the maximum number of trailing bytes whose tokens can change when more text is appended.

    A change propagates left only when a merge joins a stable token to an unstable one, which extends
    the unstable suffix by the length of the left token. Each such step requires a later merge than
    the previous step, so a single pass over the merges gives the maximum propagation distance at the
    start of each token. Raises ``ValueError`` if a merge produces a token used by an earlier merge,
    since merges would then not apply in list order.
    """
    max_distance: dict[str, int] = defaultdict(int)
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(
                f"The token {left + right!r} is used before the merge that makes it."
            )
        used_tokens.update((left, right))
        max_distance[left] = max(max_distance[left], max_distance[right] + len(left))
        max_distance[left + right] = max(max_distance[left + right], max_distance[left])
    return max(max_distance.values(), default=0)


def code_points(text: str) -> np.ndarray:
    """Return the text as an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation, affixes or dropout is supported."
        )


@cache
def _character_classes() -> np.ndarray:
    """Return the character class of each code point, using the same Unicode version as ``tokenizers``."""
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    assigned_planes = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        classes[
            code_points(
                Replace(Regex(f"[^{pattern}]+"), "").normalize_str(assigned_planes)
            )
        ] = char_class
    return classes
