"""Byte-level BPE encoding and decoding as streaming transducers.

Appending text can only change tokens within a lookahead distance of the end, determined by the merge
list (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits every token
further back than this lookahead, so its state stays bounded even within an arbitrarily long word.
"""

import codecs
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.columns import column
from ordermill.llm.batches import text_or_empty, with_batch_columns
from ordermill.llm.bpe_vocabulary import SPACE, SPECIAL, Vocabulary, code_points
from ordermill.llm.words import Ragged, as_bytes

TOKEN_ID = np.dtype("<u4")

# Contraction suffixes that, with the preceding apostrophe, form separate pre-tokens.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# A lone surrogate never occurs in valid text, so it can delimit texts when a batch is encoded as one stream.
_TEXT_END = "\ud800"
_TEXT_END_ID = np.iinfo(TOKEN_ID).max
_CHUNK_SIZE = 1 << 19
_ENCODED = "n_tokens long, token_ids binary"
_DECODED = "decoded string"


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian 32-bit integers. Requires no shuffle.

    The ids match the ``tokenizers`` library: no tokens are added, and a special token that appears
    literally in a text maps to its id. Null and empty texts produce no tokens. Long texts are encoded
    in chunks, with the same result. Among merges of equal rank, the leftmost is applied first.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_batch_columns(
        df,
        text_or_empty(text_col),
        lambda texts: _encode_batch(texts, broadcast_vocab.value),
        _ENCODED,
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text for token ids in the packed format of ``encode``. Requires no shuffle.

    Special tokens decode to their literal text, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    Null ids decode to the empty string.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce(column(ids_col), F.lit(b""))
    return with_batch_columns(
        df,
        ids,
        lambda batch: _decode_batch(as_bytes(batch), broadcast_vocab.value),
        _DECODED,
    )


def round_trip(
    df: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> dict:
        encoded = _encode_batch(texts, broadcast_vocab.value)
        return encoded | _decode_batch(encoded["token_ids"], broadcast_vocab.value)

    return with_batch_columns(
        df, text_or_empty(text_col), encode_and_decode, f"{_ENCODED}, {_DECODED}"
    )


def encode_texts(texts: Iterable[str], vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text. The texts share one encoder, so a repeated word is merged once."""
    stream = _TEXT_END.join([*texts, ""])
    encoder = Encoder(vocabulary)
    id_chunks = [
        encoder.feed(stream[i : i + _CHUNK_SIZE])
        for i in range(0, len(stream), _CHUNK_SIZE)
    ]
    ids = np.concatenate([*id_chunks, encoder.finish()])
    is_end = ids == _TEXT_END_ID
    return Ragged(ids, np.append(0, np.flatnonzero(is_end) + 1)).where(~is_end)


class Encoder:
    """Incrementally encodes text to token ids, emitting each as soon as no further input can change it.

    Between calls it buffers the few characters not yet assigned to a pre-token, and the bytes of an
    incomplete pre-token that fall within the lookahead or belong to a token that overlaps it.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._special_ids = vocabulary.special_ids | {_TEXT_END: _TEXT_END_ID}
        self._special = re.compile(
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
        )
        self._undecided = max(map(len, self._special_ids)) + 2
        self._text, self._unsettled = "", b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting further input."""
        return len(self._text) + len(self._unsettled)

    def feed(self, text: str) -> np.ndarray:
        """Consume a chunk of text and return the token ids that are now final."""
        return self._advance(self._text + text, self._undecided)

    def finish(self) -> np.ndarray:
        """Flush the buffers at the end of the stream and return the remaining token ids."""
        return self._advance(self._text, 0)

    def _advance(self, text: str, n_deferred_chars: int) -> np.ndarray:
        special_matches = list(self._special.finditer(text))
        stable_end = max(len(text) - n_deferred_chars, 0)
        boundaries = np.flatnonzero(
            self._piece_edges(text, special_matches)[: stable_end + 1]
        )
        # Start encoding an incomplete pre-token once it is too long to be a special token. Keep two of
        # its characters in the text buffer so that the next split continues it.
        is_partial = stable_end - boundaries[-1] > self._undecided
        if is_partial:
            boundaries = np.append(boundaries, stable_end - 2)
        self._text = text[boundaries[-1] :]
        if len(boundaries) == 1:
            return np.empty(0, TOKEN_ID)

        new_bytes = np.frombuffer(
            text[: boundaries[-1]].encode(errors="surrogatepass"), np.uint8
        )
        byte_offsets = np.flatnonzero(np.append(new_bytes & 0xC0 != 0x80, True))
        pretokens = Ragged(
            np.concatenate([np.frombuffer(self._unsettled, np.uint8), new_bytes]),
            np.append(0, byte_offsets[boundaries[1:]] + len(self._unsettled)),
        )
        special_ids = {
            match.start(): self._special_ids[match[0]]
            for match in special_matches
            if match.start() < boundaries[-1]
        }
        ids = _encode_pieces(
            pretokens,
            np.searchsorted(boundaries, list(special_ids)),
            list(special_ids.values()),
            self._vocabulary,
        )
        n_pending = 0
        if is_partial:
            last_ids = Ragged.of_sizes(ids[len(ids) - 1], ids.sizes[-1:])
            n_pending = np.count_nonzero(
                _count_trailing_bytes(last_ids, self._vocabulary)
                < self._vocabulary.lookahead
            )
        finalized_ids, pending_ids = np.split(ids.values, [len(ids.values) - n_pending])
        self._unsettled = self._vocabulary.spellings.take(pending_ids).values.tobytes()
        return finalized_ids

    def _piece_edges(self, text: str, special_matches: list[re.Match]) -> np.ndarray:
        """Return a mask of pre-token boundaries, with one entry per character plus one for the end of the text.

        A pre-token is a special token, a contraction, or a run of letters, digits, whitespace or other
        characters. The last whitespace character before a word is split off, and joins the word if it
        is a space. Merges never cross these boundaries.
        """
        codepoints = code_points(text + "\0\0")
        classes = self._vocabulary.character_classes.take(codepoints[:-2])
        for match in special_matches:
            classes[match.start() : match.end()] = SPECIAL
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        before_word = (classes[:-1] == SPACE) & (classes[1:] < SPACE)
        is_boundary[:-2] |= before_word
        is_boundary[1:-1] &= ~(before_word & (codepoints[:-3] == ord(" ")))
        is_boundary[[match.start() for match in special_matches]] = True
        apostrophes = np.flatnonzero(is_boundary[:-1] & (codepoints[:-2] == ord("'")))
        for suffix in _CONTRACTIONS:
            letter_matches = [
                codepoints[apostrophes + offset] == ord(letter)
                for offset, letter in enumerate(suffix, 1)
            ]
            starts = apostrophes[np.all(letter_matches, axis=0)]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True
        return is_boundary


class Decoder:
    """Incrementally decodes token ids to text, buffering up to three bytes of an incomplete character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = vocabulary.spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray) -> str:
        """Consume a chunk of token ids and return the characters that are now complete."""
        return self._characters.decode(
            self._spellings.take(ids[ids < len(self._spellings)]).values.tobytes()
        )

    def finish(self) -> str:
        """Flush the decoder, returning U+FFFD if the stream ends mid-character and the empty string otherwise."""
        return self._characters.decode(b"", final=True)


def _encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> dict:
    ids = encode_texts(texts.to_numpy(zero_copy_only=False), vocabulary)
    return {"n_tokens": ids.sizes, "token_ids": [row_ids.tobytes() for row_ids in ids]}


def _decode_batch(packed_ids: Iterable[bytes], vocabulary: Vocabulary) -> dict:
    def decode_row(packed: bytes) -> str:
        ids = np.frombuffer(packed, TOKEN_ID)
        decoder = Decoder(vocabulary)
        return (
            "".join(
                decoder.feed(ids[i : i + _CHUNK_SIZE])
                for i in range(0, len(ids), _CHUNK_SIZE)
            )
            + decoder.finish()
        )

    return {"decoded": [decode_row(packed) for packed in packed_ids]}


def _encode_pieces(
    pretokens: Ragged,
    special_rows: np.ndarray,
    special_ids: list[int],
    vocabulary: Vocabulary,
) -> Ragged:
    """Return the token ids of each pre-token. Those in ``special_rows`` get the matching id from ``special_ids``."""
    buffers = [None, pa.py_buffer(pretokens.offsets), pa.py_buffer(pretokens.values)]
    codes = (
        pa.Array.from_buffers(pa.large_binary(), len(pretokens), buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    unique_rows = np.empty(codes.max() + 1, np.int64)
    unique_rows[codes] = np.arange(len(codes))
    unique_encodings = _merge_in_windows(pretokens.take(unique_rows), vocabulary)
    codes = codes.astype(np.int64)
    codes[special_rows] = len(unique_encodings) + np.arange(len(special_rows))
    ids = np.append(unique_encodings.values, special_ids).astype(TOKEN_ID)
    return Ragged.of_sizes(
        ids, np.append(unique_encodings.sizes, np.ones_like(special_rows))
    ).take(codes)


def _merge_in_windows(pretokens: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Merge each pre-token in a fixed-size sliding window that advances to the first token not yet finalized."""
    window_size = 8 * (vocabulary.lookahead + vocabulary.spellings.sizes.max())
    rows = np.arange(len(pretokens))
    starts = pretokens.offsets[:-1]
    ends = pretokens.offsets[1:]
    ids, token_rows = [], []
    while len(rows):
        window_ends = np.minimum(starts + window_size, ends)
        windows = Ragged(
            pretokens.values, np.column_stack([starts, window_ends]).ravel()
        ).take(2 * np.arange(len(rows)))
        merged = _apply_merges(windows, vocabulary)
        required_lookahead = np.where(window_ends < ends, vocabulary.lookahead, 0)
        finalized = merged.where(
            _count_trailing_bytes(merged, vocabulary) >= required_lookahead[merged.rows]
        )
        ids.append(finalized.values)
        token_rows.append(rows[finalized.rows])
        starts = starts + finalized.totals(
            vocabulary.spellings.sizes[finalized.values]
        ).astype(np.int64)
        is_active = starts < ends
        rows = rows[is_active]
        starts = starts[is_active]
        ends = ends[is_active]
    token_rows = np.concatenate(token_rows)
    return Ragged.of_sizes(
        np.concatenate(ids)[np.argsort(token_rows, kind="stable")],
        np.bincount(token_rows),
    )


def _count_trailing_bytes(tokens: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Count the bytes that follow each token in its row."""
    ends = np.cumsum(vocabulary.spellings.sizes[tokens.values])
    return ends[tokens.offsets[1:] - 1][tokens.rows] - ends


def _apply_merges(pretokens: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Run vectorized BPE: each iteration applies the lowest-rank merge of every unfinished pre-token."""
    no_merge_rank = len(vocabulary.merged)
    tokens = vocabulary.byte_ids[pretokens.values]
    positions = np.arange(len(tokens))
    sizes = pretokens.sizes
    ranks = vocabulary.ranks(tokens, np.roll(tokens, -1))
    ranks[pretokens.offsets[1:] - 1] = no_merge_rank
    while len(positions):
        min_ranks = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
        target_ranks = np.repeat(min_ranks, sizes)
        is_active = target_ranks < no_merge_rank
        left = _drop_overlapping_positions(
            np.flatnonzero(is_active & (ranks == target_ranks))
        )
        tokens[positions[left]], tokens[positions[left + 1]] = (
            vocabulary.merged[ranks[left]],
            -1,
        )
        is_active[left + 1] = False
        ranks[left] = ranks[left - 1] = -1

        active_indices = np.flatnonzero(is_active)
        positions = positions[active_indices]
        ranks = ranks[active_indices]
        ends = np.flatnonzero(np.diff(pretokens.rows[positions], append=-1))
        ranks[ends], sizes = no_merge_rank, np.diff(ends, prepend=-1)
        stale_indices = np.flatnonzero(ranks < 0)
        ranks[stale_indices] = vocabulary.ranks(
            tokens[positions[stale_indices]], tokens[positions[stale_indices + 1]]
        )
    return Ragged(tokens, pretokens.offsets).where(tokens >= 0)


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on of each run of consecutive positions, where pairs overlap as in ``aaaa``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]
