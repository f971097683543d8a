"""License notice detection using fixed phrases and an exact set-similarity join against templates.

Each text is split into overlapping blocks of words, and a block matches a template if it contains enough of the
template's distinct words. Words are ordered by ascending frequency across the whole corpus. The prefix, length and
positional filters of Xiao et al. (2008) then prune only pairs that cannot match.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cabledger.llm import corpus
from cabledger.llm.corpus import let, lower_ascii, split_words, text_or_empty
from cabledger.llm.groups import checkpoint_rows

# Words are runs of digits, lowercase letters and non-ASCII characters; everything else is a separator.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (label, template) pairs, where a template is a public license's name or standard notice. Related licenses are
# distinguished by their names, which are short enough that every word must match.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    (
        "apache-2.0",
        "You may not use this file except in compliance with the License. You may obtain a copy",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nc", "under CC BY-NC"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-nd", "under CC BY-ND"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc-by-sa", "under CC BY-SA"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Label every row with the licenses that its text mentions.

    ``n_words`` is the word count and ``n_base`` the number of ``phrases`` matches. ``first_word`` and ``last_word``
    are the 0-based start offsets of the first and last phrase match, and ``base_labels`` holds the phrase labels.
    ``matches`` lists each block whose containment of a template is at least ``threshold``, and ``labels`` combines
    phrase and template labels. ``score`` is the highest containment, where a phrase match counts as 1.

    Blocks are twice as long as the longest template and overlap by half, so a notice always fits within one block
    regardless of line wrapping. A null or empty text has no words, empty labels and a score of 0. Duplicate rows
    are scanned and returned individually. Extra columns are not read, and empty input returns no rows.
    """
    patterns = [(label, _tokenize(text)) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not patterns
        or not all(_tokenize(text) for _, text in [*templates, *phrases])
    ):
        raise ValueError(
            "the threshold must lie in (0, 1], and there must be templates, all with words"
        )
    vocabulary = sorted({word for _, words in patterns for word in words})
    stride = max(len(words) for _, words in patterns)

    def scan_words(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_phrase_matches(words, phrases).alias("places"),
            _split_word_blocks(words, vocabulary, stride).alias("blocks"),
        )

    all_words = split_words(lower_ascii(text_or_empty()), SEPARATOR)
    indexed_docs = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    scanned = checkpoint_rows(
        indexed_docs.select("row", "doc_id", inline(array(let(all_words, scan_words))))
    )
    blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))
    match = struct(
        (col("block").cast("long") * stride).alias("start_word"), "label", "containment"
    )
    template_matches = (
        _match_templates(blocks, patterns, vocabulary, threshold)
        .groupBy("row")
        .agg(collect_set(match).alias("found"))
    )

    matches = sort_array(coalesce("found", array()))
    phrase_score = (size("places") > 0).cast("double")
    return scanned.join(template_matches, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        _format_labels(col("places.label")).alias("base_labels"),
        _format_labels(concat("places.label", matches["label"])).alias("labels"),
        greatest(array_max("found.containment"), phrase_score).alias("score"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATOR, text.encode().lower().decode()) if word
    ]


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _find_phrase_matches(words: Column, phrases: LabelledTexts) -> Column:
    no_matches = array().cast("array<struct<start: bigint, label: string>>")

    def match_phrase(label: str, phrase: list[str]) -> Column:
        offsets = sequence(lit(0).cast("long"), size(words) - 1)
        starts = F.filter(
            offsets, lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase)
        )
        matches = transform(
            starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )
        return when(array_contains(words, phrase[0]), matches).otherwise(no_matches)

    return concat(
        no_matches,
        *(match_phrase(label, _tokenize(phrase)) for label, phrase in phrases),
    )


def _split_word_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return each block's distinct words, dropping out-of-vocabulary words since they cannot add to an overlap."""

    def build_block(start: Column) -> Column:
        return array_distinct(
            F.filter(
                F.slice(words, start, 2 * stride), lambda word: word.isin(vocabulary)
            )
        )

    return transform(
        sequence(lit(1), greatest(size(words) - stride, lit(1)), lit(stride)),
        build_block,
    )


def _match_templates(
    blocks: DataFrame,
    patterns: list[tuple[str, list[str]]],
    vocabulary: list[str],
    threshold: float,
) -> DataFrame:
    """Join each block to the templates whose containment in it is at least ``threshold``.

    The collected and broadcast data has at most one row per template word, regardless of corpus size.
    """
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    words_by_frequency = sorted(vocabulary, key=lambda word: -counts.get(word, 0))
    # Negated ranks sort the rarest token first, while a linear search of the list reaches frequent words first.
    word_to_token = {word: -rank for rank, word in enumerate(words_by_frequency, 1)}
    entries = []
    for label, words in patterns:
        template = sorted({word_to_token[word] for word in words})
        required_overlap = math.ceil(Fraction(str(threshold)) * len(template))
        for offset, token in enumerate(
            template[: len(template) - required_overlap + 1]
        ):
            entries.append(
                {
                    "token": token,
                    "label": label,
                    "template": template,
                    "needed": required_overlap,
                    "skipped": offset,
                }
            )
    schema = "array<struct<token: bigint, label: string, template: array<bigint>, needed: int, skipped: int>>"
    prefixes = blocks.sparkSession.tvf.inline(
        from_json(lit(json.dumps(entries)), schema)
    )

    min_overlap = min(entry["needed"] for entry in entries)
    tokens = sort_array(
        transform("words", lambda word: -array_position(lit(words_by_frequency), word))
    )
    encoded = blocks.where(size("words") >= min_overlap).select(
        "row", "block", tokens.alias("tokens")
    )
    length = size("tokens")
    probes = encoded.select(
        "*",
        posexplode(F.slice("tokens", 1, length - min_overlap + 1)).alias(
            "position", "token"
        ),
    )
    length_filter = length >= col("needed")
    positional_filter = length - col("position") >= col("needed")
    is_first_match = ~arrays_overlap("tokens", F.slice("template", 1, col("skipped")))
    candidates = probes.join(broadcast(prefixes), "token").where(
        length_filter & positional_filter & is_first_match
    )
    overlap = size(array_intersect("tokens", "template"))
    verified = candidates.where(overlap >= col("needed"))
    return verified.select(
        "row", "block", "label", (overlap / size("template")).alias("containment")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and their positions."""
    return scan_licenses(corpus.documents(spark, data_dir))
