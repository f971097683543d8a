"""Byte-level BPE encoding and decoding using DuckDB queries within each Spark partition.

Text is pre-tokenized into words with a regex. Words missing from the task's cache are expanded to one row per token
position, and a recursive query applies the merge table until no merges remain. Decoding uses an ordered aggregation.
Token IDs are packed into a binary column as little-endian uint32 values, the format training data loaders expect.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import count, islice, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from cabledger.llm import corpus
from cabledger.llm.batches import split_batches_by_size
from cabledger.llm.corpus import text_or_empty

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the default ranks file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. Ranks files are applied with Unicode 16 character classes, in which
# these code points are neither letters nor numbers, but the `regex` package follows later Unicode versions.
AFTER_UNICODE_16 = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF3 16FF4-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168
1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

TOKEN_ID = np.dtype("<u4")

# The query applies one merge per word per iteration, so its cost is quadratic in word length. Longer words
# use a heap-based implementation that applies the same merges in the same order.
MAX_SQL_WORD_LENGTH = 128
MAX_CACHE_BYTES = 16 << 20
REMEMBERED_WORDS = 500_000
TOKENS_PER_DECODE = 1 << 17

# Each row is a token spanning bytes [start, stop) of a word. Each iteration merges the word's leftmost lowest-rank pair:
# the left row is dropped, the right row is extended to span the pair, and the preceding row's next_token is updated.
BPE_MERGE_SQL = """
WITH RECURSIVE contracted(word, start, stop, token, next_token, finished) AS (
    SELECT word, start, start + 1, token, next_token, false FROM positions
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS merged,
                   arg_min(start, rank::BIGINT << 32 | start) AS pair_start,
                   arg_min(stop, rank::BIGINT << 32 | start) AS seam
            FROM contracted JOIN merges ON token = left_token AND next_token = right_token
            GROUP BY word
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, merged, token),
               if(stop = pair_start, merged, next_token), merged IS NULL
        FROM contracted LEFT JOIN best USING (word)
        WHERE NOT finished AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM contracted WHERE finished ORDER BY start
"""

DECODE_TOKENS_SQL = """
SELECT document, unhex(string_agg(spelling, '' ORDER BY position)), count(*)
FROM stream JOIN tokens USING (token)
GROUP BY document
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ranks, which also serve as token IDs, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a file with one base64 token and rank per line. Defaults to `DEFAULT_RANKS` in ``$TOKENIZER_DIR``."""
        if not path and not os.environ.get("TOKENIZER_DIR"):
            raise ValueError("give the path of a ranks file, or set TOKENIZER_DIR")
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .splitlines()
        )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        return cls(ranks, pattern)

    def splitter(self) -> Callable[[str], list[str]]:
        """Build a pre-tokenizer that returns the pattern's matches, using Unicode 16 letter and number classes.

        The standard `re` module is much faster, but only when its classes are limited to the Basic Multilingual
        Plane (BMP). It is therefore used only for the default pattern, on text that is entirely within the BMP.
        """
        excluded_ranges = regex.sub(
            r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), AFTER_UNICODE_16
        )
        letter_class = rf"[A-Za-z[\p{{L}}--[{excluded_ranges}]]]"
        number_class = rf"[\p{{N}}--[{excluded_ranges}]]"
        unicode_regex = regex.compile(
            self.pattern.replace(r"\p{L}", letter_class).replace(
                r"\p{N}", number_class
            ),
            regex.VERSION1,
        )
        if self.pattern != SPLIT_PATTERN:
            return unicode_regex.findall
        letters, numbers, spaces = map(
            _basic_plane_ranges, (letter_class, number_class, r"\s")
        )
        bmp_classes = {
            r"[^\s\p{L}\p{N}]": f"[^{spaces}{letters}{numbers}]",
            r"\p{L}": f"[{letters}]",
            r"\p{N}": f"[{numbers}]",
            r"\s": f"[{spaces}]",
            r"\S": f"[^{spaces}]",
        }
        bmp_regex = re.compile(
            re.sub(
                "|".join(map(re.escape, bmp_classes)),
                lambda match: bmp_classes[match[0]],
                self.pattern,
            )
        )
        return lambda text: (
            bmp_regex
            if len(text.encode("utf-16-le")) == 2 * len(text)
            else unicode_regex
        ).findall(text)

    def merge_table(self) -> pa.Table:
        """Return every token pair whose concatenation is also a token, with the rank of the merged token."""
        ranks = self.ranks
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        return pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["left_token", "right_token", "rank"],
        )


def _basic_plane_ranges(character_class: str) -> str:
    """Expand a character class into explicit ranges up to U+FFFF, for use inside regex brackets."""
    runs = regex.findall(
        f"{character_class}+", "".join(map(chr, range(0x10000))), regex.VERSION1
    )
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, packed ``ids`` and optionally the ``decoded`` bytes.

    There are no special tokens. Null or empty text produces no IDs, and duplicate rows are encoded independently.
    Extra columns are ignored, and empty input produces no rows.
    """
    merges = vocabulary.merge_table()

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Tokenizer(vocabulary, merges)) as tokenizer:
            for batch in split_batches_by_size(batches, "text"):
                ids = tokenizer.encode(batch["text"].to_pylist())
                decoded = {"decoded": tokenizer.decode(ids)} if with_decoded else {}
                token_counts = [len(packed) // TOKEN_ID.itemsize for packed in ids]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": token_counts,
                        "ids": ids,
                        **decoded,
                    }
                )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if with_decoded else ""
    )
    return docs_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(encode_partition, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids``, returning ``doc_id`` and ``decoded`` bytes. Null is treated as empty; unknown IDs raise an error."""
    merges = vocabulary.merge_table()

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(_Tokenizer(vocabulary, merges)) as tokenizer:
            for batch in split_batches_by_size(batches, "ids"):
                decoded = tokenizer.decode(batch["ids"].fill_null(b"").to_pylist())
                yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids_df = encoded_df.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(decode_partition, "doc_id bigint, decoded binary")


class _Tokenizer:
    """Per-task tokenizer with an in-process DuckDB database and a bounded cache of encoded words."""

    def __init__(self, vocabulary: Vocabulary, merges: pa.Table):
        self._ranks = vocabulary.ranks
        self._split = vocabulary.splitter()
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._forget()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        hex_tokens = [token.hex() for token in self._ranks]
        tokens = pa.table(
            {
                "token": pa.array(self._ranks.values(), pa.uint32()),
                "spelling": hex_tokens,
            }
        )
        self._database.from_arrow(tokens).create("tokens")

    def close(self) -> None:
        self._database.close()

    def encode(self, texts: list[str]) -> list[bytes]:
        if (
            len(self._numbers) > REMEMBERED_WORDS
            or self._remembered_bytes > MAX_CACHE_BYTES
        ):
            self._forget()
        word_indices = [
            np.fromiter(map(self._numbers.__getitem__, self._split(text)), np.int32)
            for text in texts
        ]
        new_words = [
            word.encode() for word in islice(self._numbers, len(self._ids), None)
        ]
        self._remembered_bytes += sum(map(len, new_words))
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode_words(new_words), self._ids.type)]
        )
        return [
            self._ids.take(indices).buffers()[2].to_pybytes()
            for indices in word_indices
        ]

    def _forget(self) -> None:
        """Reset the cache. ``_numbers`` indexes words in first-seen order; ``_ids`` holds the packed IDs per index."""
        self._numbers: dict[str, int] = defaultdict(count().__next__)
        self._ids = pa.array([], pa.large_binary())
        self._remembered_bytes = 0

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        sql_words = [
            word
            for word in words
            if len(word) <= MAX_SQL_WORD_LENGTH and word not in self._ranks
        ]
        ids_by_word = (
            dict(zip(sql_words, self._contract(sql_words))) if sql_words else {}
        )
        return [ids_by_word.get(word) or self._encode_directly(word) for word in words]

    def _encode_directly(self, word: bytes) -> bytes:
        tokens = (
            [self._ranks[word]]
            if word in self._ranks
            else _bpe_merge_long_word(word, self._ranks)
        )
        return np.array(tokens, TOKEN_ID).tobytes()

    def _contract(self, words: list[bytes]) -> Iterator[bytes]:
        lengths = np.fromiter(map(len, words), np.int32, len(words))
        tokens = self._byte_tokens[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        positions = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "next_token": next_tokens,
        }
        result = (
            self._database.register("positions", pa.table(positions))
            .execute(BPE_MERGE_SQL)
            .fetchnumpy()
        )
        packed = result["token"].astype(TOKEN_ID).tobytes()
        end_offsets = np.cumsum(np.bincount(result["word"])) * TOKEN_ID.itemsize
        return (
            packed[start:stop] for start, stop in pairwise([0, *end_offsets.tolist()])
        )

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        ids = [np.frombuffer(packed, TOKEN_ID) for packed in encoded]
        tokens = np.concatenate(ids)
        doc_indices = np.repeat(
            np.arange(len(ids), dtype=np.int32), [len(token_ids) for token_ids in ids]
        )
        stream = pa.table(
            {
                "document": doc_indices,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        chunks_by_doc: list[list[bytes]] = [[] for _ in ids]
        total_matched = 0
        for start in range(0, len(tokens), TOKENS_PER_DECODE):
            self._database.register("stream", stream.slice(start, TOKENS_PER_DECODE))
            for doc_index, chunk, matched_count in self._database.execute(
                DECODE_TOKENS_SQL
            ).fetchall():
                chunks_by_doc[doc_index].append(chunk)
                total_matched += matched_count
        if total_matched != len(tokens):
            raise ValueError(
                f"{len(tokens) - total_matched} ids are not in the vocabulary"
            )
        return [b"".join(chunks) for chunks in chunks_by_doc]


def _bpe_merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as `BPE_MERGE_SQL` to one word, using a heap of candidate pairs and byte ranges for tokens."""
    stop_by_start = list(range(1, len(word) + 1))
    start_by_stop = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (
                rank := ranks.get(
                    word[start_by_stop[boundary] : stop_by_start[boundary]]
                )
            )
            is not None
        ):
            heapq.heappush(
                heap, (rank, start_by_stop[boundary], boundary, stop_by_start[boundary])
            )

    for boundary in range(1, len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, stop = heapq.heappop(heap)
        if stop_by_start[start] == boundary and stop_by_start[boundary] == stop:
            stop_by_start[start], start_by_stop[stop], stop_by_start[boundary] = (
                stop,
                start,
                0,
            )
            push_candidate(start)
            push_candidate(stop)
    return [ranks[word[start:stop]] for start, stop in enumerate(stop_by_start) if stop]


def with_digests(encoded_df: DataFrame) -> DataFrame:
    """Add SHA-256 digests of ``ids`` and ``decoded``, then drop the ``decoded`` column."""
    digests = {"ids_sha256": sha2("ids", 256), "decoded_sha256": sha2("decoded", 256)}
    return encoded_df.withColumns(digests).drop("decoded")


def token_digests(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token IDs and decoded text."""
    encoded_df = encode(
        corpus.documents(spark, data_dir),
        Vocabulary.load(ranks_path),
        with_decoded=True,
    )
    return with_digests(encoded_df).drop("ids")
