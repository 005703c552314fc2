"""Byte-level byte-pair encoding (BPE) and decoding, producing the same ids as the ``tokenizers`` library.

Each task processes its partition in batches of a few megabytes. It pre-tokenizes the texts into pieces and
concatenates the distinct pieces into one linked list of symbols. An index maps every mergeable pair to all of its
positions. Merges are applied in ascending rank order, each at all its positions at once, and only the pairs adjacent
to a merge are reindexed. The vocabulary is broadcast and no shuffle is needed.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from sparkrisk.llm.tasks import prefetch_batches, releasing_memory, broadcast_value
from sparkrisk.llm.texts import (
    to_binary_array,
    batch_by_size,
    concatenate_lists,
    map_texts,
    named,
    lengths_to_offsets,
    to_utf8_bytes,
)

_BATCH_BYTES = 3 << 20
_PART_CHARS = 1 << 16
_BATCH_TOKENS = 1 << 20

# Pre-tokenization: a piece is a run of one character class, and English contraction suffixes are separate pieces.
_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CHAR_CLASS_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _BLANK: r"\s+"}
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
_PIECE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \n]")

# Unicode has no letters, numbers or whitespace among the surrogates or beyond its first four planes.
_ASSIGNED_RANGES = (range(0xD800), range(0xE000, 0x40000))


def encode_texts(
    documents: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Tokenize the full text into a ``token_ids`` column, replacing any existing column of that name.

    Null or empty text produces an empty list. Special tokens in the text are recognized, but none are inserted.
    """
    get_tokenizer = broadcast_value(documents.sparkSession, tokenizer)

    def encode(texts: list[bytes]) -> pa.Array:
        return get_tokenizer().encode([text.decode(errors="replace") for text in texts])

    return documents.withColumn(
        "token_ids",
        map_texts(encode, to_utf8_bytes(text_column), "array<int>", _BATCH_BYTES),
    )


def decode_ids(
    documents: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, replacing any existing column of that name.

    A null list is treated as empty. Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_tokenizer = broadcast_value(documents.sparkSession, tokenizer)

    @releasing_memory
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in prefetch_batches(columns):
            for batch in batch_by_size(
                column.value_lengths().fill_null(0).to_numpy(), _BATCH_TOKENS
            ):
                yield pa.array(get_tokenizer().decode(column[batch]), pa.string())

    return documents.withColumn(
        "decoded", arrow_udf(decode, "string")(named(ids_column))
    )


def round_trip(
    documents: DataFrame, tokenizer: ByteBpe, text_column: str = "text"
) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one Python worker per task, for auditing an encoding."""
    get_tokenizer = broadcast_value(documents.sparkSession, tokenizer)

    def encode_and_decode(texts: list[bytes]) -> pa.Array:
        ids = get_tokenizer().encode([text.decode(errors="replace") for text in texts])
        return pa.StructArray.from_arrays(
            [ids, pa.array(get_tokenizer().decode(ids))], ["ids", "text"]
        )

    result = map_texts(
        encode_and_decode,
        to_utf8_bytes(text_column),
        "struct<ids: array<int>, text: string>",
        _BATCH_BYTES,
    )
    return documents.withColumns(
        {"token_ids": result["ids"], "decoded": result["text"]}
    )


class ByteBpe:
    """Byte-level BPE tokenizer that loads its vocabulary and merges from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_byte_alphabet()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._id_of_byte = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._kinds = _build_char_class_table()

        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        tokens |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        # The last entry is an empty sentinel that all unknown ids map to.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        parts_by_text = [list(self._parts(text)) for text in texts]
        flat_parts = [part for parts in parts_by_text for part in parts]
        batches = batch_by_size(
            np.array([len(part) for part in flat_parts]), 2 * _BATCH_BYTES
        )
        ids = pa.concat_arrays(
            [self._encode_parts(flat_parts[batch]) for batch in batches]
        )
        return concatenate_lists(
            ids, lengths_to_offsets([len(parts) for parts in parts_by_text])
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        _, offsets, data = tokens.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        return [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in zip(bounds, bounds[1:])
        ]

    def _parts(self, text: str) -> Iterator[str]:
        """Yield the special tokens and the spans between them, splitting long spans at guaranteed piece boundaries."""
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        for part in (
            re.split(f"({special_pattern})", text) if special_pattern else [text]
        ):
            start = 0
            while boundary := _PIECE_BOUNDARY_PATTERN.search(part, start + _PART_CHARS):
                yield part[start : boundary.start()]
                start = boundary.start()
            yield part[start:]

    def _encode_parts(self, parts: Sequence[str]) -> pa.ListArray:
        pieces, part_offsets = self._split(parts)
        pieces = pieces.dictionary_encode()
        distinct_pieces = pieces.dictionary
        offsets = np.frombuffer(
            distinct_pieces.buffers()[1], np.int64, len(distinct_pieces) + 1
        )
        symbols = self._id_of_byte[
            np.frombuffer(distinct_pieces.buffers()[2], np.uint8, offsets[-1])
        ]
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        ids = pa.concat_arrays([self._merges.apply(symbols, offsets), special_ids])

        rows = np.arange(len(distinct_pieces))
        for special_index, token in enumerate(self._special):
            if (row := distinct_pieces.index(token.encode()).as_py()) >= 0:
                rows[row] = len(distinct_pieces) + special_index
        return concatenate_lists(
            ids.take(rows[pieces.indices.to_numpy()]), part_offsets
        )

    def _split(self, parts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the parts, returning the pieces and the offset of each part's first piece.

        A piece is a run of one character class. If text follows a whitespace run, the run's last character is split
        off: a space is attached to the next piece, and any other whitespace character becomes its own piece.
        """
        text = "".join(parts)
        part_bounds = lengths_to_offsets([len(part) for part in parts])
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_classes = self._kinds[code_points]
        is_part_boundary = np.zeros(len(code_points) + 1, bool)
        is_part_boundary[part_bounds] = True
        is_split = is_part_boundary.copy()
        is_split[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_last_whitespace = (
            (char_classes == _BLANK) & is_split[1:] & ~is_part_boundary[1:]
        )
        is_split[:-1] |= is_last_whitespace
        is_split[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))
        for start, stop in map(re.Match.span, _CONTRACTION_PATTERN.finditer(text)):
            if is_split[start] and not is_part_boundary[start + 1 : stop].any():
                is_split[start + 1], is_split[stop] = False, True
        for start, part in zip(part_bounds.tolist(), parts):
            if part in self._special:
                is_split[start + 1 : start + len(part)] = False

        data = np.frombuffer(f"{text} ".encode(), np.uint8)
        split_points = np.flatnonzero(is_split)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        return to_binary_array(data, char_starts[split_points]), np.searchsorted(
            split_points, part_bounds
        )


class MergeRules:
    """BPE merge rules (left id, right id, merged id) in rank order. No rule may use the output of a later one."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        producer_ranks = np.full(self.rules.max(initial=0) + 1, -1)
        np.maximum.at(producer_ranks, self.rules[:, 2], np.arange(len(self.rules)))
        if (
            producer_ranks[self.rules[:, :2]].max(axis=1) >= np.arange(len(self.rules))
        ).any():
            raise ValueError("A merge uses a token that a later merge makes")
        keys = self.rules[:, 0] << 32 | self.rules[:, 1]
        self._ranks = np.argsort(keys)
        self._keys = np.append(keys[self._ranks], np.iinfo(np.int64).max)

    def ranks_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up pairs packed as ``left << 32 | right``, returning the indices and ranks of those with a rule."""
        positions = np.searchsorted(self._keys, keys)
        matched = np.flatnonzero(self._keys[positions] == keys)
        return matched, self._ranks[positions[matched]]

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Apply the merges within the non-empty pieces delimited by ``offsets`` and return each piece's token ids."""
        index = _PairIndex(self, symbols, offsets)
        while index.active_ranks:
            index.merge_lowest_rank()
        token_positions = np.flatnonzero(index.symbols >= 0)
        bounds = np.searchsorted(token_positions, offsets)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), index.symbols[token_positions].astype(np.int32)
        )


class _PairIndex:
    """Doubly linked list of symbols, with an index from each merge rank to the recorded start positions of its pair.

    The symbol -1 is a tombstone for a position that was merged into its left neighbour. It is also the value of one
    extra sentinel node, to which the ends of all pieces are linked.
    """

    def __init__(self, merges: MergeRules, symbols: np.ndarray, offsets: np.ndarray):
        self._merges, sentinel = merges, len(symbols)
        self.symbols = np.append(symbols, -1).astype(np.int64)
        self._next = np.arange(1, sentinel + 2)
        self._previous = np.arange(-1, sentinel)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        self._positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._enter(np.arange(sentinel))

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self._merges.rules[rank].tolist()
        # An entry is stale if an earlier merge consumed one of its symbols.
        starts = np.concatenate(self._positions.pop(rank))
        starts = starts[
            (self.symbols[starts] == left) & (self.symbols[self._next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self._next[starts]
        successors = self._next[right_positions]
        self.symbols[starts], self.symbols[right_positions] = merged, -1
        self._next[starts], self._previous[successors] = successors, starts
        self._enter(np.concatenate([self._previous[starts], starts]))

    def _enter(self, starts: np.ndarray) -> None:
        """Index the pairs that start at these positions by merge rank."""
        keys = self.symbols[starts] << 32 | self.symbols[self._next[starts]]
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        bounds = np.flatnonzero(is_boundary)
        matched, ranks = self._merges.ranks_of(keys[bounds[:-1]])
        for rank, group_start, group_end in zip(
            ranks.tolist(), bounds[matched].tolist(), bounds[matched + 1].tolist()
        ):
            if rank not in self._positions:
                heapq.heappush(self.active_ranks, rank)
            self._positions.setdefault(rank, []).append(starts[group_start:group_end])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self._next[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _check_supported(config: dict) -> None:
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_model = model["type"] == "BPE" and not any(
        map(model.get, unsupported_options)
    )
    is_plain_split = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not splitter["add_prefix_space"]
    )
    has_flags = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if config["normalizer"] or has_flags or not (is_plain_model and is_plain_split):
        raise ValueError(
            "Only plain byte-level BPE is supported, without a normalizer, prefixes or suffixes"
        )


def _build_byte_alphabet() -> dict[str, int]:
    """Map each character of the tokenizer file's alphabet to the byte it represents.

    Visible Latin-1 characters represent their own byte. All other bytes are assigned code points from U+0100 up.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the ``tokenizers`` regex engine, since Python may ship a different Unicode version.
    """
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for code_points in _ASSIGNED_RANGES:
        characters = "".join(map(chr, code_points))
        for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
            for _, (start, stop) in Split(
                Regex(pattern), "removed", invert=True
            ).pre_tokenize_str(characters):
                char_classes[code_points.start + start : code_points.start + stop] = (
                    char_class
                )
    return char_classes
