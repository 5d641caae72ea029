"""Random-access storage for a tokenized corpus, using Re-Pair compressed shards of token ids.

A store is a directory of Parquet files with one row per shard, so it uses Spark's commit protocol
and works on any Hadoop file system. Each shard holds the token ids of consecutive documents:

    part, offset, n_tokens   partition id, token offset within the partition, and shard token count
    doc_ids, doc_lengths     id and token count of each document
    symbol_bytes             symbol width in `rules` and `sequence` (2 or 4 bytes)
    terminals ... marks      the `Grammar` arrays, as little-endian unsigned integers
"""

from __future__ import annotations

import json
import string
from array import array
from collections.abc import Iterator
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from feedmill.llm.arrays import (
    lengths_to_offsets,
    build_byte_lookup,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    translate,
)
from feedmill.llm.corpus import whole_text
from feedmill.llm.grammar import MAX_RULES, Grammar, compress
from feedmill.llm.subwords import WordCache
from feedmill.llm.tasks import (
    map_batches,
    broadcast_singleton,
    rebatch,
    write_large_rows,
)

SHARD_TEXT_BYTES = 4 * 1024**2
WORDS_PER_CALL = 256
SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<int>,"
    " symbol_bytes int, terminals binary, rules binary, lengths binary, sequence binary,"
    " marks binary"
)

# Pipeline configuration of tokenizers that drop whitespace and split letters from punctuation.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLITS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
IS_LETTER = build_byte_lookup(string.ascii_letters.encode())


class TextEncoder:
    """Encodes text with the tokenizers library, per distinct word when safe, otherwise per text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache()
        config = json.loads(tokenizer_json)
        normalizers = (config["normalizer"] or {}).get("normalizers")
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers")
        special_tokens = [token["content"] for token in config["added_tokens"]]
        is_known_pipeline = (
            normalizers == WORD_NORMALIZERS and pre_tokenizers == WORD_SPLITS
        )
        self._by_word = is_known_pipeline and not any(
            token.strip().isalpha() for token in special_tokens
        )
        can_split = ~build_byte_lookup("".join(special_tokens).encode()) & self._by_word
        self._is_space = build_byte_lookup(string.whitespace.encode()) & can_split
        self._is_mark = build_byte_lookup(string.punctuation.encode()) & can_split

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        In per-word mode, words of ASCII letters need no preprocessing beyond lowercasing, so they
        are passed directly to the model.
        """
        normalized_words = [
            word.lstrip().lower() if self._by_word else b"" for word in words
        ]
        fallback_ids = self._encode_fully(
            [
                w
                for w, normalized in zip(words, normalized_words)
                if not normalized.isalpha()
            ]
        )
        tokenize = self._tokenizer.model.tokenize
        for normalized in normalized_words:
            if normalized.isalpha():
                yield array(
                    "i", [token.id for token in tokenize(normalized.decode())]
                ).tobytes()
            else:
                yield next(fallback_ids)

    def _encode_fully(self, words: list[bytes]) -> Iterator[bytes]:
        for batch in batched(map(bytes.decode, words), WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(batch) + 1)
            )
            yield from [
                ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
            ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_letter_before_punct = (
            translate(data, IS_LETTER)[:-1] & translate(data, self._is_mark)[1:]
        )
        is_boundary = is_letter_before_punct | translate(data, self._is_space)[1:]
        return self._words.encode(data, text_offsets, is_boundary, self._encode_words)


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str | Path,
    folder: str,
    eos_token_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    max_rules: int = MAX_RULES,
) -> TokenStore:
    """Tokenize each document, append `eos_token_id`, and write the token ids to a new `folder`.

    Documents are sorted by `doc_id` ascending, nulls first, with ties broken by a hash of the text.
    Each row is a separate document. Null or empty text encodes to just `eos_token_id`. Long texts
    are never truncated or split, so a shard may exceed its target size. Empty input produces an
    empty store. Other columns are ignored. Requires one shuffle to range-partition the texts.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_singleton(
        spark, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in rebatch(batches, shard_text_bytes):
            encoded = get_encoder().encode(batch["text"])
            doc_offsets = encoded.offsets.to_numpy()
            ids = np.insert(encoded.values.to_numpy(), doc_offsets[1:], eos_token_id)
            grammar = compress(ids, max_rules)
            yield [
                [partition_id],
                [offset],
                [len(ids)],
                to_list_array(batch["doc_id"], [0, len(batch)]),
                [np.diff(doc_offsets) + 1],
                [grammar.sequence.itemsize],
                *(
                    [values.astype(f"<u{values.itemsize}").tobytes()]
                    for values in grammar
                ),
            ]
            offset += len(ids)

    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs.select("doc_id", whole_text().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_large_rows(map_batches(sorted_df, build_shards, SHARD_SCHEMA), folder)
    return TokenStore(spark, folder)


def _open_shards(
    batches: Iterator[pa.RecordBatch], partition_starts: dict[int, int]
) -> Iterator[tuple]:
    """Yield each shard's row, global token offset and deserialized grammar."""
    for batch in batches:
        for shard in batch.to_struct_array():
            widths = dict.fromkeys(("rules", "sequence"), shard["symbol_bytes"].as_py())
            arrays = (
                np.frombuffer(shard[name].as_buffer(), f"<u{widths.get(name, 4)}")
                for name in Grammar._fields
            )
            shard_start = (
                partition_starts[shard["part"].as_py()] + shard["offset"].as_py()
            )
            yield shard, shard_start, Grammar(*arrays)


class TokenStore:
    """Reads a token store. Opening it collects one token count per write partition to the driver."""

    def __init__(self, spark: SparkSession, folder: str):
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(folder)
        self._sizes = dict(
            sorted(self._shards.groupBy("part").sum("n_tokens").collect())
        )
        self._starts = dict(
            zip(self._sizes, accumulate(self._sizes.values(), initial=0))
        )
        self.n_tokens = sum(self._sizes.values())

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` (global token offset), `n_tokens` and `ids` (packed 32-bit ints)."""
        partition_starts = self._starts

        def decompress_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, shard_start, grammar in _open_shards(batches, partition_starts):
                lengths = shard["doc_lengths"].values
                doc_offsets = lengths_to_offsets(lengths.to_numpy())
                ids = to_binary_array(grammar.expand(0, doc_offsets[-1]), doc_offsets)
                yield [
                    shard["doc_ids"].values,
                    shard_start + doc_offsets[:-1],
                    lengths,
                    ids,
                ]

        return map_batches(
            self._shards,
            decompress_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at positions `[start, stop)`, as one `(start, ids)` row per shard.

        Only overlapping shards are read, and only the requested range is decompressed.
        """
        partition_starts = self._starts
        predicates = [
            f"(part = {partition_id} AND offset < {stop - partition_start} AND offset + n_tokens > {start - partition_start})"
            for partition_id, partition_start in partition_starts.items()
            if max(start, partition_start)
            < min(stop, partition_start + self._sizes[partition_id])
        ]

        def decompress_window(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard, shard_start, grammar in _open_shards(batches, partition_starts):
                local_start = max(start - shard_start, 0)
                local_stop = min(stop - shard_start, shard["n_tokens"].as_py())
                yield [
                    [shard_start + local_start],
                    [grammar.expand(local_start, local_stop).astype(np.int32)],
                ]

        shards_df = self._shards.filter(" OR ".join(predicates) or "false")
        return map_batches(shards_df, decompress_window, "start long, ids array<int>")
