"""Detection of lexicon term mentions, with context features for each mention."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Collection, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, SparkSession

from wellspark.llm.arrays import sizes_to_offsets
from wellspark.llm.documents import text_bytes
from wellspark.llm.levenshtein import LexiconMatcher
from wellspark.llm.workers import make_batched_udf

# Number of context characters on each side of a mention, limited to the same line.
CONTEXT_WINDOW = 80

OPEN_QUOTE = re.compile(
    r"""(?:«|(?<!\w)["'“‘„](?!\s))(?:[^"'“”‘’„«»]|(?<=\w)['’](?=\w))*$"""
)
CLOSE_QUOTE = re.compile(r"""»|(?<!\s)["'”’“](?!\w)""")
QUOTED_LINE = re.compile(r"\n *>[^\n]*$")
CLAUSE_BREAK = re.compile(r"""[.!?]["'”’»]?\s""")

# English cue words for reported or discussed speech, and for addressing the reader directly.
REPORTED_SPEECH_PATTERN = re.compile(
    r"(?i)\b(?:said|says|called|calls|calling|wrote|writes|told|shouted|quoted?|word|term|insult)\b"
)
SECOND_PERSON_PATTERN = re.compile(r"(?i)\b(?:you|your|yours|yourself|yourselves)\b")

# How strongly quotation marks and reported speech indicate that a term is cited rather than used.
QUOTED_SCORE = 0.7
REPORTED_SPEECH_SCORE = 0.5

MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "word": pa.string(),
            "term": pa.string(),
            "edits": pa.int32(),
            "weight": pa.float64(),
            "quotation": pa.float64(),
            "addressed": pa.bool_(),
        }
    )
)


def analyze_context(text: str, start: int, end: int) -> tuple[float, bool]:
    """Return a span's quotation score (0 to 1) and whether its context addresses the reader."""
    prefix = (
        text[start - CONTEXT_WINDOW : start]
        if start >= CONTEXT_WINDOW
        else f"\n{text[:start]}"
    )
    before = prefix.rpartition("\n")[2]
    after = text[end : end + CONTEXT_WINDOW].partition("\n")[0]
    in_quote_marks = CLOSE_QUOTE.search(after) and OPEN_QUOTE.search(before)
    is_quoted = in_quote_marks or QUOTED_LINE.search(prefix)
    before = CLAUSE_BREAK.split(before)[-1]
    after = CLAUSE_BREAK.split(after)[0]
    score = QUOTED_SCORE * bool(is_quoted) + REPORTED_SPEECH_SCORE * bool(
        REPORTED_SPEECH_PATTERN.search(before)
    )
    return min(score, 1.0), bool(SECOND_PERSON_PATTERN.search(f"{before} {after}"))


@lru_cache(maxsize=1)
def _get_matcher(terms: tuple[str, ...]) -> LexiconMatcher:
    """Return a matcher, cached per process so that its automaton is reused across tasks."""
    return LexiconMatcher(terms)


def find_mentions(
    spark: SparkSession,
    lexicon: Mapping[str, float],
    allowlist: Collection[str] = frozenset(),
) -> Column:
    """Return the exact and fuzzy matches in ``text`` for a ``{term: weight}`` lexicon, in order.

    Each mention has its ``start`` in code points, the lowercased ``word``, its ``term``, ``edits``
    and ``weight``, and the two results of ``analyze_context``. A term such as ``fool*`` matches any
    suffix. Words in ``allowlist`` never match as a misspelling or another form of a term.
    """
    terms = tuple(sorted(lexicon, key=lambda term: (-lexicon[term], term)))

    def extract_mentions(batch: pa.Array) -> list[list[tuple]]:
        texts = [text.decode(errors="replace") for text in batch.to_pylist()]
        joined = "\n".join(texts)
        offsets = sizes_to_offsets([len(text) + 1 for text in texts]).tolist()
        mentions: list[list[tuple]] = [[] for _ in texts]
        for match in _get_matcher(terms).find(joined):
            word = joined[match.start : match.end].lower()
            if word != match.term and word in allowlist:
                continue
            row = bisect_right(offsets, match.start) - 1
            start = match.start - offsets[row]
            end = match.end - offsets[row]
            context = analyze_context(texts[row], start, end)
            mentions[row].append(
                (start, word, match.term, match.edits, lexicon[match.term], *context)
            )
        return mentions

    return make_batched_udf(spark, extract_mentions, MENTIONS_TYPE)(text_bytes())
