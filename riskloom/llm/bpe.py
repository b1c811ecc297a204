"""Byte-level BPE encoding and decoding using batched merge rounds.

The distinct words in a chunk of texts are stored in one flat symbol array. Each round looks up the ranks of new
adjacent pairs by binary search over the sorted pair keys, then merges every word's lowest-ranked pair at once.
Each worker caches frequent words. No shuffle is required, and only the vocabulary is broadcast.
"""

import json
import re
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    Ragged,
    WordCache,
    chunk_bounds,
    lengths_to_offsets,
    positions_in_run,
    concat_ranges,
)
from riskloom.session import share

# Byte-level pre-tokenization regex for ASCII text, and the bytes that the byte-to-Unicode mapping leaves unchanged.
WORD_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class BytePairCodec:
    """An array-backed byte-level BPE codec. ``merged_ids`` is indexed by merge rank and ``token_bytes`` by token ID."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    token_bytes: Ragged
    added_tokens: dict[str, int]
    stand_ins: str = field(repr=False)
    _cache: WordCache = field(default_factory=WordCache, repr=False)

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a tokenizer JSON file. Raises ``ValueError`` unless it describes plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        non_printable_bytes = [
            byte for byte in range(256) if byte not in PRINTABLE_BYTES
        ]
        byte_decoder = {byte: byte for byte in PRINTABLE_BYTES} | dict(
            enumerate(non_printable_bytes, 256)
        )
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_tokens.items()
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys)
        return cls(
            byte_ids=np.array(
                [
                    vocab[chr(code)]
                    for code in sorted(byte_decoder, key=byte_decoder.get)
                ],
                np.int32,
            ),
            # Append a maximal sentinel key so that binary search always returns an in-bounds index.
            pair_keys=np.append(keys[ranks], np.iinfo(np.int64).max),
            pair_ranks=np.append(ranks, NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            token_bytes=Ragged.of(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)], np.uint8
            ),
            added_tokens=added_tokens,
            stand_ins=_build_ascii_class_table(),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text into token IDs."""
        segments, offsets = _split_at_spaces(texts.fill_null(""))
        return self._cache.ids_of(segments, self._encode_pieces).joined(offsets)

    def decode(self, ids: np.ndarray) -> str:
        """Decode one sequence of token IDs into text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self.token_bytes))].astype(np.int64)
        return (
            self.token_bytes.take(valid_ids).values.tobytes().decode(errors="replace")
        )

    def decode_all(self, sequences: Ragged) -> pa.Array:
        """Decode each sequence of token IDs into text."""
        return pa.array(map(self.decode, sequences), pa.string(), size=len(sequences))

    def _encode_pieces(self, segments: list[str]) -> Ragged:
        words, offsets = self._split(segments)
        # Prepend the added tokens so that they get the first dictionary indices and bypass merging.
        n_added = len(self.added_tokens)
        dict_array = pa.array(
            [*self.added_tokens, *words], pa.large_string()
        ).dictionary_encode()
        ids = Ragged.of([[token_id] for token_id in self.added_tokens.values()])
        ids += self._merge(Ragged.from_strings(dict_array.dictionary[n_added:]))
        return ids.take(dict_array.indices.to_numpy()[n_added:]).joined(offsets)

    def _split(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        added_token_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        words: list[str] = []
        offsets = [0]
        for text in texts:
            for index, part in enumerate(added_token_pattern.split(text)):
                words += [part] if index % 2 else self._words_of(part)
            offsets.append(len(words))
        return words, np.array(offsets)

    def _words_of(self, text: str) -> list[str]:
        if text.isascii():
            return WORD_PATTERN.findall(text)
        return [
            text[match.start() : match.end()]
            for match in WORD_PATTERN.finditer(text.translate(self.stand_ins))
        ]

    def _ranks_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        next_pos = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_pos]
        slots = np.searchsorted(self.pair_keys, keys)
        is_pair = (
            (self.pair_keys[slots] == keys)
            & (word_ids[positions] == word_ids[next_pos])
            & (next_pos > positions)
        )
        return np.where(is_pair, self.pair_ranks[slots], NO_MERGE)

    def _merge(self, words: Ragged) -> Ragged:
        """Apply BPE merges to all words, removing each from the working arrays once it has no mergeable pairs."""
        symbols = self.byte_ids[words.values]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), words.lengths)
        ranks = self._ranks_at(symbols, word_ids, np.arange(len(symbols)))
        max_token_length = int(self.token_bytes.lengths.max())
        finished = [(symbols[:0], word_ids[:0])]
        while len(symbols):
            merge_pos, is_done = _select_merges(ranks, word_ids, max_token_length)
            finished.append((symbols[is_done], word_ids[is_done]))
            symbols[merge_pos] = self.merged_ids[ranks[merge_pos]]
            ranks[merge_pos] = ranks[np.maximum(merge_pos - 1, 0)] = -1
            is_done[merge_pos + 1] = True
            active_pos = np.flatnonzero(~is_done)
            symbols = symbols[active_pos]
            word_ids = word_ids[active_pos]
            ranks = ranks[active_pos]
            stale_pos = np.flatnonzero(ranks < 0)
            ranks[stale_pos] = self._ranks_at(symbols, word_ids, stale_pos)
        symbols, word_ids = map(np.concatenate, zip(*finished))
        return Ragged(
            symbols[np.argsort(word_ids, kind="stable")],
            lengths_to_offsets(np.bincount(word_ids, minlength=len(words))),
        )


def encode_texts(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add or replace ``ids_col`` with the token IDs of each full text. Added tokens in a text map to their own IDs.

    Null or empty text yields an empty array. Rows are encoded independently, so duplicates are preserved and empty
    input produces empty output. All other columns pass through unchanged.
    """
    codec_bc = share(docs.sparkSession.sparkContext, codec)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                codec_bc.value.encode(texts[chunk]).to_lists()
                for chunk in chunk_bounds(texts)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each expression that reads the IDs.
    encode_udf = encode.asNondeterministic()
    return docs.withColumn(ids_col, encode_udf(F.col(text_col).cast("string")))


def decode_ids(
    docs: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``text_col`` with the text decoded from each row's token IDs.

    A null array decodes to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec_bc = share(docs.sparkSession.sparkContext, codec)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec_bc.value.decode_all(Ragged.from_lists(ids))

    return docs.withColumn(text_col, decode(ids_col))


def encode_and_decode(
    docs: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    result_col: str = "tokens",
) -> DataFrame:
    """Add or replace ``result_col`` with a struct of the encoded ``ids`` and their decoded ``text``.

    Unlike chaining ``encode_texts`` and ``decode_ids``, this needs only one Python worker per task.
    """
    codec_bc = share(docs.sparkSession.sparkContext, codec)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec_bc.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids.to_lists(), codec_bc.value.decode_all(ids)], ["ids", "text"]
        )

    @F.arrow_udf("ids array<int>, text string")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [round_trip(texts[chunk]) for chunk in chunk_bounds(texts)]
        )

    return docs.withColumn(result_col, encode(F.col(text_col).cast("string")))


def _build_ascii_class_table() -> str:
    """Map code points in the Unicode planes with letters to an ASCII letter, digit, whitespace or symbol by class."""
    codes = np.arange(0x80, 0x40000, dtype="<u4")
    characters = pa.array(
        np.where((codes >= 0xD800) & (codes < 0xE000), 0xFFFD, codes)
        .astype("<u4")
        .view("<U1")
    )
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    class_masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    return (
        bytes(range(0x80))
        + np.select(class_masks, list(b"x0\t"), ord("!")).astype(np.uint8).tobytes()
    ).decode()


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character; no word spans such a boundary.

    Returns the segments and the offset of each text's first segment.
    """
    utf8 = Ragged.from_strings(texts)
    is_visible = np.pad((utf8.values > 0x20) & (utf8.values < 0x7F), 1)
    is_boundary = np.append(
        (utf8.values == 0x20) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[utf8.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(utf8.values)
    )
    return segments, np.searchsorted(bounds, utf8.offsets)


def _select_merges(
    ranks: np.ndarray, word_ids: np.ndarray, max_token_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to merge in this round and a mask of the symbols in fully merged words.

    A merge cannot affect pairs more than ``max_token_length`` away. Long words are therefore split into blocks of
    that length, and each block merges its lowest-ranked pair unless an adjacent block has a lower-ranked one.
    """
    word_starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
    word_lengths = np.diff(word_starts, append=len(word_ids))
    n_blocks = -(-word_lengths // max_token_length)
    block_indices = concat_ranges(np.zeros_like(word_starts), n_blocks)
    block_starts = np.repeat(word_starts, n_blocks) + block_indices * max_token_length
    block_min = np.minimum.reduceat(ranks, block_starts)
    window_min = np.minimum(block_min, NO_MERGE - 1)
    non_first_blocks = np.flatnonzero(block_indices)
    window_min[non_first_blocks] = np.minimum(
        window_min[non_first_blocks], block_min[non_first_blocks - 1]
    )
    window_min[non_first_blocks - 1] = np.minimum(
        window_min[non_first_blocks - 1], block_min[non_first_blocks]
    )
    merge_pos = np.flatnonzero(
        ranks == np.repeat(window_min, np.diff(block_starts, append=len(word_ids)))
    )
    # Identical pairs overlap in runs like "aaaa". Merge alternate pairs from the first, which must itself be selected.
    run_pos = positions_in_run(
        (np.diff(merge_pos, prepend=-2) > 1)
        | (np.diff(ranks[merge_pos], prepend=-1) != 0)
    )
    merge_pos = merge_pos[
        (run_pos % 2 == 0) & (ranks[merge_pos - run_pos - 1] != ranks[merge_pos])
    ]
    return merge_pos, np.repeat(
        np.minimum.reduceat(block_min, lengths_to_offsets(n_blocks)[:-1]) == NO_MERGE,
        word_lengths,
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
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
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        *(" " in token["content"] for token in spec["added_tokens"]),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is read: no normalizer, affixes or spaces in added tokens"
        )
