"""License detection using a positional inverted index of rare words, built from native Spark expressions.

Template words are weighted by their inverse document frequency (IDF) in the corpus. Only the rarest words of each
template are indexed, along with their offsets. When a document contains an indexed word, each of its postings votes
for the position where that template would start. Candidates with enough votes are checked for the template's required
key phrases and scored by the IDF-weighted fraction of template words found at their expected positions. Common words
are never looked up, and the index is no larger than the templates, so the documents are not shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from modelyard.functions.arrays import literal_array, total
from modelyard.llm.frames import ascii_lower, null_to_empty, unwrap_rows, wrap_rows
from modelyard.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words are never empty, so the empty string is a safe sentinel key for the total document count.
DOC_COUNT_KEY = ""

WORDS_PER_POSTING = 3
MIN_VOTES = 2
# Maximum number of words a key phrase may shift from its expected position due to insertions or deletions.
MAX_OFFSET_DRIFT = 4
MIN_SCORE = 0.7
MAX_TEMPLATE_WORDS = 100_000

INDEX_TYPE = "map<string, array<struct<template: int, offset: int, quorum: int>>>"
POSITIONED_WORDS_TYPE = "array<struct<word: string, offset: int, weight: double>>"
PATTERN_TYPE = f"struct<label: string, drifts: array<int>, words: {POSITIONED_WORDS_TYPE}, phrases: array<{POSITIONED_WORDS_TYPE}>>"


def _words(text: Column | str) -> Column:
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def _tokenize_template(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def inverse_document_frequencies(
    docs: DataFrame, text: str, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word over all documents. Values are always positive."""
    doc_terms = array_append(
        array_intersect(_words(text), literal_array(vocabulary, "string")),
        DOC_COUNT_KEY,
    )
    doc_counts = defaultdict(
        int,
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect(),
    )
    return {
        word: math.log((doc_counts[DOC_COUNT_KEY] + 2) / (doc_counts[word] + 1))
        for word in vocabulary
    }


def compute_template_idf(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
) -> dict[str, float]:
    """Compute the IDF of every template word. The result is small and can be saved as JSON for later scans."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_template(template.text)}
    )
    return inverse_document_frequencies(docs, text, vocabulary)


def build_rare_word_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> dict[str, list[dict]]:
    """Build an inverted index from word to postings, covering the rarest third of each template's words."""
    index = defaultdict(list)
    for template_idx, template in enumerate(templates):
        words = _tokenize_template(template.text)
        by_rarity = sorted(enumerate(words), key=lambda item: -idf[item[1]])
        rarest = by_rarity[: math.ceil(len(words) / WORDS_PER_POSTING)]
        for offset, word in rarest:
            index[word].append(
                {
                    "template": template_idx,
                    "offset": offset,
                    "quorum": min(MIN_VOTES, len(rarest)),
                }
            )
    return index


def _compile_template(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    """Convert a template to a dict matching the ``PATTERN_TYPE`` schema."""
    words = _tokenize_template(template.text)
    positioned_words = [
        {"word": word, "offset": offset, "weight": idf[word]}
        for offset, word in enumerate(words)
    ]

    def locate_phrase(phrase: list[str]) -> list[dict]:
        for start in range(len(words)):
            if phrase and words[start : start + len(phrase)] == phrase:
                return positioned_words[start : start + len(phrase)]
        raise ValueError(
            f"a key phrase of the template {template.label!r} is empty or not part of its text"
        )

    max_drift = MAX_OFFSET_DRIFT if template.key_phrases else 0
    phrases = [
        locate_phrase(_tokenize_template(phrase))
        for phrase in template.key_phrases or [template.text]
    ]
    return {
        "label": template.label,
        "drifts": list(range(-max_drift, max_drift + 1)),
        "words": positioned_words,
        "phrases": phrases,
    }


def _collect_votes(words: Column, rare_words: list[str], postings: Column) -> Column:
    """Return a sorted array of votes for a template and start position, one per posting of each rare word occurrence."""
    positions = array_compact(
        transform(words, lambda word, position: when(word.isin(rare_words), position))
    )

    def get_votes_at(position: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            start = position - posting.offset
            return struct(
                posting.template.alias("template"),
                start.alias("start"),
                posting.quorum.alias("quorum"),
            )

        return transform(postings[words[position]], to_vote)

    return sort_array(flatten(transform(positions, get_votes_at)))


def _find_candidates(votes: Column) -> Column:
    """Intersect the postings by keeping the first vote of each run of at least ``quorum`` identical votes."""
    return F.filter(
        votes,
        lambda vote, i: ~vote.eqNullSafe(get(votes, i - 1))
        & (vote == get(votes, i + vote.quorum - 1)),
    )


def _verify_candidates(
    candidates: Column, words: Column, patterns: Column, min_score: float
) -> Column:
    """Return scored matches for the candidates that contain all key phrases and reach ``min_score``."""

    def word_matches(expected: Column, start: Column) -> Column:
        return get(words, start + expected.offset).eqNullSafe(expected.word)

    def has_key_phrases(candidate: Column) -> Column:
        pattern = patterns[candidate.template]
        start = candidate.start

        def has_phrase(phrase: Column) -> Column:
            return exists(
                pattern.drifts,
                lambda drift: forall(
                    phrase, lambda word: word_matches(word, start + drift)
                ),
            )

        return forall(pattern.phrases, has_phrase)

    def score_candidate(candidate: Column) -> Column:
        pattern = patterns[candidate.template]
        start = candidate.start
        matched_words = F.filter(
            pattern.words,
            lambda word: exists(
                pattern.drifts, lambda drift: word_matches(word, start + drift)
            ),
        )
        return struct(
            candidate.template.alias("template"),
            pattern.label.alias("label"),
            greatest(start, lit(0)).cast("long").alias("start"),
            (total(matched_words.weight) / total(pattern.words.weight)).alias("score"),
        )

    return F.filter(
        transform(F.filter(candidates, has_key_phrases), score_candidate),
        lambda match: match.score >= min_score,
    )


def _deduplicate_matches(matches: Column, patterns: Column) -> Column:
    """Keep the first of any nearby matches of the same template, since an edited notice can match at several starts."""

    def is_distinct(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        tolerance = size(patterns[match.template].drifts)
        return ~match.template.eqNullSafe(previous.template) | (
            match.start - previous.start >= tolerance
        )

    return F.filter(matches, is_distinct)


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_score: float = MIN_SCORE,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Scan each full text, adding ``n_words``, ``matches``, their sorted distinct ``labels`` and the highest ``score``.

    Each match contains the ``template`` index, the ``label``, the 0-based word position of its ``start``, and a
    ``score`` of at most 1. All occurrences are reported, including overlapping ones, sorted by template and start.
    Texts with no match, including null and empty texts, score 0. Duplicate rows are preserved and each counts towards
    the IDF. Empty input produces empty output.

    Pass a precomputed ``idf`` from :func:`compute_template_idf` to skip the first of the two passes over the texts.
    Templates are embedded in the query plan, so ``ValueError`` is raised if they exceed :data:`MAX_TEMPLATE_WORDS`
    words in total.
    """
    if (
        sum(len(_tokenize_template(template.text)) for template in templates)
        > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_WORDS} words; scan with some at a time"
        )
    idf = idf or compute_template_idf(docs, text, templates)
    index = build_rare_word_index(templates, idf)
    words = col("words")
    patterns = col("patterns")
    matches = col("matches")
    rows = (
        wrap_rows(
            docs,
            words=_words(text),
            postings=from_json(lit(json.dumps(index)), INDEX_TYPE),
            patterns=literal_array(
                [_compile_template(template, idf) for template in templates],
                PATTERN_TYPE,
            ),
        )
        .withColumn("votes", _collect_votes(words, list(index), col("postings")))
        .withColumn(
            "matches",
            _verify_candidates(
                _find_candidates(col("votes")), words, patterns, min_score
            ),
        )
        .withColumn("matches", _deduplicate_matches(matches, patterns))
    )
    return unwrap_rows(
        rows,
        n_words=size(words).cast("long"),
        matches=matches,
        labels=sort_array(array_distinct(matches.label)),
        score=coalesce(array_max(matches.score), lit(0.0)),
    )
