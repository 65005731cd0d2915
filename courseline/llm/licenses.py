"""Find license notices with an exact set-similarity join, using built-in functions only.

Each text is split into overlapping blocks of words. A block matches a template if it contains
enough of the template's distinct words. Words are ranked by ascending corpus frequency, and length,
prefix and positional filters prune candidate pairs before verification with no false negatives.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courseline.llm.texts import text_or_empty
from courseline.sources.scratch import stage

# Matches runs of digits, letters and non-ASCII characters. Assumes lowercased input.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates of up to this many words share the same blocks, which are about two sentences long.
MIN_STRIDE = 16

# Phrases that assign a label whenever their words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard license notice text, by label. Templates for license names are deliberately short enough
# that every word must match.
TEMPLATES = (
    ("agpl", "GNU Affero Public License"),
    ("apache", "Apache License 2.0"),
    ("apache", "under the Apache License"),
    (
        "apache",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    ("bsd", "BSD 3-Clause License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    (
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser Public License"),
    ("mit", "under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect license labels for each document.

    Returns `doc_id`, `n_words`, `phrase_hits` (label, word), `matches` (label, word, containment),
    the sorted `labels` from both, and a `score`: 1 for a phrase hit, otherwise the highest
    containment, or 0 if nothing matches. `word` is the zero-based word offset of the phrase or
    block. A block matches a (label, text) template if it contains at least a `threshold` fraction
    of the template's distinct words. Templates are bucketed by length, rounded up to a power of
    two. Each bucket uses blocks of twice that length with 50% overlap, so every notice fits in one
    block regardless of line breaks, and long templates do not widen the blocks for short ones.

    Each input row produces one output row, including duplicates and rows with a null id. A null
    text is treated as empty, with no words or labels. Texts are not truncated.
    """
    tokenized_templates = [(label, _tokenize(text)) for label, text in templates]
    if (
        not 0 < threshold <= 1
        or not tokenized_templates
        or not all(words for _, words in tokenized_templates)
    ):
        raise ValueError("threshold must lie in (0, 1], and every template needs words")
    templates_by_stride = defaultdict(list)
    for label, tokens in tokenized_templates:
        templates_by_stride[
            max(MIN_STRIDE, 1 << (len(tokens) - 1).bit_length())
        ].append((label, tokens))

    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    # Only template words can contribute to an overlap, so just a small part of the text is staged.
    doc_features = stage(
        docs.select("doc_id", words.alias("words")).select(
            F.monotonically_increasing_id().alias("row_id"),
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            _find_phrase_hits(F.col("words"), phrases).alias("phrase_hits"),
            *(
                _build_blocks(F.col("words"), n, group).alias(f"blocks_{n}")
                for n, group in templates_by_stride.items()
            ),
        )
    )

    def find_matches(stride: int) -> DataFrame:
        blocks = doc_features.select(
            "row_id", F.posexplode(f"blocks_{stride}").alias("block", "tokens")
        )
        word_offset = (F.col("block").cast("long") * stride).alias("word")
        return containment_join(blocks, templates_by_stride[stride], threshold).select(
            "row_id", F.struct("label", word_offset, "containment").alias("match")
        )

    matches = (
        reduce(DataFrame.unionByName, map(find_matches, templates_by_stride))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_set("match")).alias("matches"))
    )
    doc_matches = doc_features.join(matches, "row_id", "left").select(
        "doc_id",
        "n_words",
        "phrase_hits",
        F.coalesce("matches", F.array()).alias("matches"),
    )
    return doc_matches.selectExpr(
        "*",
        "array_sort(array_union(phrase_hits.label, matches.label)) AS labels",
        "if(size(phrase_hits) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, Sequence[str]]], threshold: float
) -> DataFrame:
    """Join blocks to (label, words) templates where containment is at least `threshold`.

    A block's `tokens` are its distinct words that occur in any template. Only the frequencies of
    those words are collected and only the templates are broadcast; neither grows with the corpus.
    """
    frequency = dict(
        blocks.select(F.explode("tokens")).groupBy("col").count().collect()
    )
    vocabulary = {word for _, words in templates for word in words}
    rarest_first = sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))
    rank = {word: i for i, word in enumerate(rarest_first)}

    entries, min_overlap = [], len(rank)
    for label, words in templates:
        template_ranks = sorted({rank[word] for word in words})
        required_overlap = max(1, math.ceil(threshold * len(template_ranks) - 1e-9))
        min_overlap = min(min_overlap, required_overlap)
        entries.append(
            F.struct(F.lit(label), F.lit(template_ranks), F.lit(required_overlap))
        )
    # Prefix filter: sorted sets with k words in common must share one outside their last k - 1.
    prefix_index = (
        blocks.sparkSession.range(1)
        .select(F.inline(F.array(*entries)).alias("label", "wanted", "needed"))
        .selectExpr(
            "*",
            "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (at, token)",
        )
    )
    # Lookups in a map literal are linear scans, so put the most frequent words first.
    rank_map = F.map_from_arrays(
        F.lit(rarest_first[::-1]), F.lit(list(range(len(rank)))[::-1])
    )
    prefix = f"slice(held, 1, size(held) - {min_overlap} + 1)"
    probes = (
        blocks.filter(F.size("tokens") >= min_overlap)
        .withColumn(
            "held", F.sort_array(F.transform("tokens", lambda word: rank_map[word]))
        )
        .selectExpr("*", f"posexplode({prefix}) AS (held_at, token)")
    )
    length_filter = "size(held) >= needed"
    positional_filter = "least(size(held) - held_at, size(wanted) - at) >= needed"
    # The join emits a pair once per shared prefix word; deduplicate by keeping only the rarest.
    verification_filter = "size(shared) >= needed AND token = array_min(shared)"
    return (
        probes.join(F.broadcast(prefix_index), "token")
        .filter(f"{length_filter} AND {positional_filter}")
        .withColumn("shared", F.array_intersect("held", "wanted"))
        .filter(verification_filter)
        .selectExpr(
            *blocks.columns, "label", "size(shared) / size(wanted) AS containment"
        )
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


def _build_blocks(
    words: Column, stride: int, templates: Sequence[tuple[str, Sequence[str]]]
) -> Column:
    vocabulary = sorted({word for _, tokens in templates for word in tokens})

    def build_block(start: Column) -> Column:
        block_words = F.slice(words, start, 2 * stride)
        return F.array_distinct(
            F.filter(block_words, lambda word: word.isin(vocabulary))
        )

    last_start = F.greatest(F.size(words) - stride, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last_start, F.lit(stride)), build_block)


def _find_phrase_hits(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_hits = F.array().cast("array<struct<label: string, word: long>>")

    def find_hits(phrase_tokens: list[str], label: str) -> Column:
        def is_phrase_start(offset: Column) -> Column:
            return reduce(
                and_,
                (
                    F.get(words, offset + i) == token
                    for i, token in enumerate(phrase_tokens)
                ),
            )

        def build_hit(offset: Column) -> Column:
            return F.struct(
                F.lit(label).alias("label"), offset.cast("long").alias("word")
            )

        starts = F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_phrase_start)
        has_first_token = F.array_contains(words, phrase_tokens[0])
        return F.when(has_first_token, F.transform(starts, build_hit)).otherwise(
            empty_hits
        )

    return F.concat(
        empty_hits,
        *(find_hits(_tokenize(text), label) for text, label in phrases.items()),
    )
