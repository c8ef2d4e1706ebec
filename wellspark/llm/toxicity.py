"""Toxicity scoring based on fuzzy matching against a lexicon of abusive terms.

The lexicon is learnt from labelled documents. It contains whole words, plus stems that pool words
too rare to score individually. A document's mentions are aggregated into four kinds of features:
exact, misspelt, quoted and loose matches. Logistic regression maps these features to a score. Its
coefficients are regularized towards a prior that gives misspellings full weight and quotations
very little.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    exp,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    left,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from wellspark.llm.levenshtein import SUFFIX_WILDCARD, WORD_PATTERN
from wellspark.llm.mentions import find_mentions
from wellspark.operators.joins import broadcast_if_small
from wellspark.sources.workspace import materialize

TOXICITY_THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
MAX_TERMS = 5_000

# Priors: the expected fraction of abusive words, a cap on their expected count for large
# vocabularies, and the probability that a text containing one is toxic.
ABUSIVE_WORD_PRIOR = 0.001
EXPECTED_ABUSIVE_WORDS = 100
TOXIC_GIVEN_ABUSIVE = 0.9
MIN_TERM_WEIGHT = 0.03
MAX_TERM_LENGTH = 40
STEM_LENGTHS = [8, 7, 6, 5, 4, 3]

# A toxic text gives full support to at most this many terms. A higher count usually means that the
# text has near-duplicates, not that it contains more insults.
TERMS_PER_TEXT = 8

EDIT_DISCOUNT = 0.7
SECOND_PERSON_BOOST = 1.5
REFERENCE_TEXT_LENGTH = 1500

# In order: intercept; exact, misspelt and quoted matches; interaction with text length; and
# loose matches.
PRIOR_COEFFICIENTS = (-4.0, 6.0, 6.0, 1.0, 0.0, 6.0)
PRIOR_PRECISION = 0.25
MAX_NEWTON_STEPS = 50

# Maps a word's document frequencies in toxic and clean texts to its weight.
TermWeightFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with weights up to 1, an allowlist of similar words, and regression coefficients.

    A curated lexicon can be used on its own, without training.
    """

    lexicon: Mapping[str, float]
    harmless: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS


def _build_features(mentions: Column, text_length: Column) -> list[Column]:
    """Build the regression features. Totals are log-scaled, and each kind is a marginal increment.

    Ordinary words often resemble a misspelt stem or a term with a different first letter, especially
    in long texts. Unless they contain a digit, these count towards a separate loose-match feature,
    so that false positives do not drive down the coefficient for real misspellings.
    """

    def add_mention(acc: Column, mention: Column) -> Column:
        strength = mention.weight * F.pow(lit(EDIT_DISCOUNT), mention.edits)
        boost = when(mention.addressed, SECOND_PERSON_BOOST).otherwise(1.0)
        unquoted = strength * (1 - mention.quotation) * boost
        exact = when(mention.edits == 0, unquoted).otherwise(0.0)
        quoted = strength * mention.quotation
        same_first_letter = mention.word.startswith(lower(mention.term.substr(1, 1)))
        is_ambiguous = mention.term.endswith(SUFFIX_WILDCARD) | ~same_first_letter
        is_loose = (mention.edits > 0) & is_ambiguous & ~mention.word.rlike(r"\p{N}")
        return when(
            is_loose, array(acc[0], acc[1], acc[2], acc[3] + unquoted)
        ).otherwise(
            array(acc[0] + exact, acc[1] + unquoted, acc[2] + unquoted + quoted, acc[3])
        )

    totals = aggregate(mentions, lit([0.0] * 4), add_mention)
    log_exact, log_unquoted, log_total = (log1p(totals[i]) for i in range(3))
    log_length = log1p(coalesce(text_length, lit(0)) / REFERENCE_TEXT_LENGTH)
    log_loose = log1p(totals[3] / exp(log_unquoted + log_length))
    return [
        lit(1.0),
        log_exact,
        log_unquoted - log_exact,
        log_total - log_unquoted,
        log_unquoted * log_length,
        log_loose,
    ]


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``example`` id, ``toxic`` and ``text`` of labelled documents, deduplicated by text."""
    sampled_labels_df = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", "text").fillna({"text": ""})
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    deduped_df = labelled_df.groupBy(xxhash64("text").alias("example")).agg(
        F.round(avg("toxic")).cast("int").alias("toxic"), first("text").alias("text")
    )
    return materialize(deduped_df, "examples")


def _term_weight(
    toxic_share: float, vocabulary: int, toxic_texts: Column, clean_texts: Column
) -> Column:
    """Return the posterior probability that a word is abusive, times its smoothed precision."""
    toxic_rate_if_abusive = toxic_share + TOXIC_GIVEN_ABUSIVE * (1 - toxic_share)
    log_odds = (
        toxic_texts * math.log(toxic_rate_if_abusive / toxic_share)
        + clean_texts * math.log1p(-TOXIC_GIVEN_ABUSIVE)
        + math.log(min(ABUSIVE_WORD_PRIOR, EXPECTED_ABUSIVE_WORDS / vocabulary))
    )
    return toxic_texts / (toxic_texts + clean_texts + 1) / (1 + exp(-log_odds))


def _candidate_terms(word: Column) -> Column:
    """Return an array of the word followed by its stems, longest first."""
    lengths = F.filter(lit(STEM_LENGTHS), lambda length: length <= F.length(word))
    stems = transform(
        lengths, lambda length: concat(left(word, length), lit(SUFFIX_WILDCARD))
    )
    return concat(array(word), stems)


def _build_lexicon(
    words_df: DataFrame, counts_df: DataFrame, weight_fn: TermWeightFn, max_terms: int
) -> DataFrame:
    """Return the highest-weighted terms with their counts, mean per-text ``support`` and weight.

    A stem pools the counts of its words, and is included only if it is the best candidate for at
    least one of them. The word with the highest toxic count contributes only once, so that a single
    insult does not flag every word with the same prefix.
    """
    weight = weight_fn(col("toxic_texts"), col("clean_texts"))
    pooled_count_sql = (
        "sum(toxic_texts) - max(IF(term = word, 0, greatest(toxic_texts - 1, 0)))"
    )
    candidates_df = (
        counts_df.withColumn("term", explode(_candidate_terms(col("word"))))
        .groupBy("term")
        .agg(
            expr(pooled_count_sql).alias("toxic_texts"),
            F.sum("clean_texts").alias("clean_texts"),
        )
        .withColumn("weight", weight)
        .filter(col("weight") >= MIN_TERM_WEIGHT)
    )
    rank_window = Window.partitionBy("example", "word").orderBy(
        desc("weight"), "breadth"
    )
    total_weight = F.sum(when(col("best"), col("weight"))).over(
        Window.partitionBy("example")
    )
    return (
        words_df.filter("toxic = 1")
        .select("*", posexplode(_candidate_terms(col("word"))).alias("breadth", "term"))
        .join(broadcast_if_small(candidates_df), "term")
        .withColumn("best", row_number().over(rank_window) == 1)
        .filter("best OR term = word")
        .withColumn("support", least(TERMS_PER_TEXT / total_weight, lit(1.0)) ** 2)
        .groupBy("term", "toxic_texts", "clean_texts")
        .agg(F.round(avg("support"), 6).alias("support"))
        .withColumn("weight", weight * col("support"))
        .filter(col("weight") >= MIN_TERM_WEIGHT)
        .orderBy(desc("weight"), "term")
        .limit(max_terms)
    )


def _build_leave_one_out_features(
    mentions_df: DataFrame,
    terms_df: DataFrame,
    counts_df: DataFrame,
    weight_fn: TermWeightFn,
) -> DataFrame:
    """Return each example's label and features, excluding its own contribution to the term counts."""
    label = col("toxic")
    own_count = size(
        F.filter(
            "spelt", lambda word: array_contains(_candidate_terms(word), col("term"))
        )
    )
    other_counts = col("toxic_texts") - own_count * label, col(
        "clean_texts"
    ) - own_count * (1 - label)
    weight = col("support") * weight_fn(
        *(greatest(count, lit(0)) for count in other_counts)
    )
    is_harmless = (col("word") != col("term")) & (col("clean_lead") + 2 * label - 1 > 0)
    mention = struct("word", "term", "weight", "edits", "quotation", "addressed")
    reweighted_df = (
        mentions_df.withColumn("spelt", array_distinct("mentions.word"))
        .select("example", "toxic", "spelt", inline("mentions"))
        .drop("weight")
        .join(broadcast(terms_df.drop("weight")), "term")
        .join(
            counts_df.selectExpr("word", "clean_texts - toxic_texts AS clean_lead"),
            "word",
            "left",
        )
        .withColumn("weight", when(is_harmless, 0.0).otherwise(weight))
        .groupBy("example")
        .agg(collect_list(mention).alias("mentions"))
    )
    features = _build_features(coalesce("mentions", array()), col("length"))
    joined_df = mentions_df.drop("mentions").join(reweighted_df, "example", "left")
    feature_cols = (feature.alias(f"x{i}") for i, feature in enumerate(features))
    return joined_df.select("example", "toxic", *feature_cols)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized towards ``PRIOR_COEFFICIENTS``, by damped Newton steps."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + PRIOR_PRECISION * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.solve(
            hessian + PRIOR_PRECISION * np.eye(len(PRIOR_COEFFICIENTS)), gradient
        )
        coefficients -= step / max(np.abs(step).max(), 1.0)
    return tuple(coefficients.round(6).tolist())


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a model from ``labels``, which has the columns ``doc_id`` and ``toxic`` (0 or 1).

    Up to ``max_examples`` labelled ids are sampled by hash, and the regression is fitted on at most
    that many texts. The model has up to ``max_terms`` terms, and allowlists every harmless word in
    the training texts that fuzzy-matches a term. Label rows containing nulls are ignored, and an id
    with conflicting labels is treated as toxic. The lexicon is empty if there are no toxic examples.
    """
    spark = docs.sparkSession
    examples_df = _build_training_examples(docs, labels, max_examples)
    words = array_distinct(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0))
    words_df = examples_df.select("example", "toxic", explode(words).alias("word"))
    counts_df = materialize(
        words_df.filter(F.length("word") <= MAX_TERM_LENGTH)
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("toxic_texts"), expr("sum(1 - toxic) AS clean_texts")
        ),
        "words",
    )
    totals_df = counts_df.selectExpr("sum(toxic_texts)", "sum(clean_texts)", "count(*)")
    toxic_count, clean_count, vocabulary_size = totals_df.first()
    if not toxic_count:
        return ToxicityModel({})
    weight_fn = partial(
        _term_weight, toxic_count / (toxic_count + clean_count), vocabulary_size
    )

    terms_df = materialize(
        _build_lexicon(words_df, counts_df, weight_fn, max_terms), "terms"
    )
    lexicon = dict(terms_df.select("term", "weight").collect())
    mentions = find_mentions(spark, lexicon).alias("mentions")
    text_length = F.length("text").alias("length")
    mentions_df = materialize(
        examples_df.select("example", "toxic", text_length, mentions), "mentions"
    )
    variants_df = (
        mentions_df.select(inline("mentions"))
        .filter("word <> term")
        .select("word")
        .distinct()
    )
    variant_counts_df = materialize(counts_df.join(variants_df, "word"), "lookalikes")
    harmless_df = variant_counts_df.filter("clean_texts > toxic_texts").select("word")
    # A labelled id can match any number of texts, so apply the limit again before collecting.
    features_df = _build_leave_one_out_features(
        mentions_df, terms_df, variant_counts_df, weight_fn
    )
    table = features_df.orderBy("example").limit(max_examples).drop("example").toArrow()
    training_data = np.column_stack([column.to_numpy() for column in table.columns])
    return ToxicityModel(
        lexicon,
        frozenset(row.word for row in harmless_df.collect()),
        _fit_logistic_regression(training_data[:, 1:], training_data[:, 0]),
    )


def _toxicity_score(mentions: Column, text: Column, model: ToxicityModel) -> Column:
    features = _build_features(mentions, F.length(text))
    return 1 / (
        1 + exp(-sum(x * beta for x, beta in zip(features, model.coefficients)))
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``mentions`` and a ``toxicity`` score from 0 to 1, in a single pass without a shuffle.

    The score depends only on ``text``. Null or empty text scores the same as any text with no
    mentions. All rows are preserved, including duplicates. Existing ``mentions`` and ``toxicity``
    columns are overwritten.
    """
    mentions = find_mentions(docs.sparkSession, model.lexicon, model.harmless)
    mentions_df = docs.withColumn("mentions", mentions)
    return mentions_df.withColumn(
        "toxicity", _toxicity_score(col("mentions"), col("text"), model)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below the threshold, with columns unchanged."""
    scored_df = score_toxicity(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(col("toxicity") < threshold).select("document.*")
