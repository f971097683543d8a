"""Order MinHash fingerprints (Marçais et al., 2019), whose similarity decreases with the edit distance of two texts.

A text is treated as a sequence of word k-mers. Each k-mer is tagged with its occurrence number, so repetition affects
the result. Each part of a fingerprint selects the smallest tagged k-mers under one hash ordering, sorts them back into
text order and hashes that tuple, so reordering passages affects the result as well.

The hash orderings are rotations of a single hash ring. Each is uniformly random, and they all share one sort.
Everything is a column expression, so it needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_size,
    concat,
    element_at,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    substr,
    transform,
    when,
    xxhash64,
)

from cabledger.llm.corpus import let, split_words, text_or_empty

# A word is a run of non-whitespace characters. In the Unicode blocks of scripts written without spaces
# (Thai to Myanmar, Khmer, and Chinese and Japanese), each character is a word.
UNSPACED_SCRIPT_PATTERN = r"[\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{2E80}-\x{9FFF}]"

PART_DIGITS = 8

# An entry packs a 32-bit hash (high bits) and a 1-based position (low bits), so entries sort by hash, then position.
_POSITION_BITS = 32


def fingerprint(
    text: Column | str, kmer_words: int = 3, tuple_size: int = 2, parts: int = 64
) -> Column:
    """Compute the fingerprint of a whole text as ``parts`` groups of eight hexadecimal digits.

    A text with fewer than ``kmer_words`` words is a single k-mer. If there are fewer than ``tuple_size`` k-mers, all
    are selected. Null, empty and blank texts have the same fingerprint.
    """
    if min(kmer_words, tuple_size, parts) < 1:
        raise ValueError("k-mers, tuples and fingerprints need a size of at least 1")

    def build_signature(kmers: Column) -> Column:
        def hash_tuple(positions: Column) -> Column:
            ordered_kmers = transform(
                sort_array(positions), lambda position: element_at(kmers, position)
            )
            return lpad(
                F.hex(shiftrightunsigned(xxhash64(ordered_kmers), 32)), PART_DIGITS, "0"
            )

        selected_positions = let(
            _build_hash_ring(kmers),
            lambda ring: _min_hash_positions(ring, tuple_size, parts),
        )
        return lower(array_join(transform(selected_positions, hash_tuple), ""))

    words = split_words(
        regexp_replace(text_or_empty(text), UNSPACED_SCRIPT_PATTERN, " $0 "), r"\s+"
    )
    return let(
        let(words, lambda tokens: _hash_kmers(tokens, kmer_words)), build_signature
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction (0 to 1) of matching parts in two fingerprints computed with the same parameters."""
    width = lit(PART_DIGITS)
    starts = sequence(lit(1), octet_length(left), width)

    def compute_match_ratio(pair: Column) -> Column:
        matches = F.filter(
            starts,
            lambda start: substr(pair[0], start, width)
            == substr(pair[1], start, width),
        )
        return array_size(matches) / array_size(starts)

    return let(array(left, right).cast("array<binary>"), compute_match_ratio)


def fingerprint_documents(
    docs: DataFrame, kmer_words: int = 3, tuple_size: int = 2, parts: int = 64
) -> DataFrame:
    """Add the `fingerprint` of ``text`` to every row, replacing any existing column with that name.

    No other column is read, so null ids and duplicate rows pass through. Empty input returns no rows.
    """
    return docs.withColumn(
        "fingerprint", fingerprint("text", kmer_words, tuple_size, parts)
    )


def _hash_kmers(words: Column, length: int) -> Column:
    starts = sequence(lit(0), greatest(size(words) - length, lit(0)))
    return transform(
        starts,
        lambda start: F.hash(*(get(words, start + offset) for offset in range(length))),
    )


def _pack_entry(hash_value: Column, position: Column) -> Column:
    return shiftleft(hash_value.cast("long"), _POSITION_BITS).bitwiseOR(position)


def _unpack_hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND(2**_POSITION_BITS - 1)


def _build_hash_ring(kmers: Column) -> Column:
    """Hash each k-mer together with its count of prior occurrences and return the sorted entries."""
    strides = lit([2**power for power in range(30, -1, -1)])

    def hash_occurrences(sorted_entries: Column) -> Column:
        def rehash_entry(entry: Column, index: Column) -> Column:
            def is_same_kmer(distance: Column | int) -> Column:
                return _unpack_hash(
                    get(sorted_entries, index - distance)
                ) == _unpack_hash(entry)

            # Equal k-mers are adjacent and in text order, so a binary search counts the prior occurrences.
            def search_step(acc: Column, stride: Column) -> Column:
                return when(is_same_kmer(acc + stride), acc + stride).otherwise(acc)

            count_if_repeated = when(
                is_same_kmer(2), aggregate(strides, lit(0), search_step)
            ).otherwise(1)
            prior_count = when(is_same_kmer(1), count_if_repeated).otherwise(0)
            return _pack_entry(
                F.hash(_unpack_hash(entry), prior_count), _unpack_position(entry)
            )

        return sort_array(transform(sorted_entries, rehash_entry))

    return let(
        sort_array(transform(kmers, lambda kmer, index: _pack_entry(kmer, index + 1))),
        hash_occurrences,
    )


def _min_hash_positions(ring: Column, count: int, rotations: int) -> Column:
    """For each evenly spaced pivot on the ring, return the text positions of the next ``count`` entries."""
    pivots = lit(
        [
            (rotation * 2**32 // rotations - 2**31) << _POSITION_BITS
            for rotation in range(rotations)
        ]
    )
    merged = sort_array(concat(ring, pivots))
    pivot_indexes = array_compact(
        transform(merged, lambda entry, i: when(_unpack_position(entry) == 0, i))
    )

    def get_next_positions(pivot_index: Column, prior_pivot_count: Column) -> Column:
        start = pivot_index - prior_pivot_count
        indexes = sequence(start, start + least(lit(count), size(ring)) - 1)
        return transform(
            indexes,
            lambda index: _unpack_position(ring[index % size(ring)]).cast("int"),
        )

    return transform(pivot_indexes, get_next_positions)
