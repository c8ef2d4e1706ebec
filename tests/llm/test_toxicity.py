"""Tests for toxicity scoring. All insults are synthetic test data and target no one."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_counts,
    documents,
    get_executed_plan,
    generate_text,
    table,
)
from wellspark.llm import levenshtein, queries
from wellspark.llm.levenshtein import LexiconMatcher, allowed_edits
from wellspark.llm.mentions import analyze_context
from wellspark.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_model,
)
from wellspark.sources.reader import load_tables

CURATED_MODEL = ToxicityModel(
    {"nitwit": 1.0, "blockhead": 1.0, "dolt": 1.0}, frozenset({"blocked"})
)


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def labels(spark, rows):
    labels_df = table(spark, rows, doc_id=pa.int64(), label=pa.int32())
    return labels_df.selectExpr("doc_id", "label AS toxic")


def predict_toxic(spark, model: ToxicityModel, texts: list[str]) -> list[bool]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model).select(
        "doc_id", "toxicity"
    )
    return [score >= TOXICITY_THRESHOLD for _, score in sorted(scored_df.collect())]


@settings(max_examples=150, deadline=None)
@given(*[st.lists(st.text("abé", min_size=1, max_size=11), max_size=12)] * 2, st.data())
def test_automaton_matches_reference_edit_distance(terms, words, data):
    for term in terms:
        offset = data.draw(st.integers(0, len(term)))
        words.append(
            term[:offset] + data.draw(st.text("abx", max_size=2)) + term[offset + 1 :]
            or "x"
        )
    expected = []
    for word in words:
        candidates = [(distance(word, term), term) for term in terms]
        candidates = [
            (term, edits) for edits, term in candidates if edits <= allowed_edits(term)
        ]
        expected += (
            [(word, *min(candidates, key=lambda candidate: candidate[1]))]
            if candidates
            else []
        )
    text = ", ".join(words)
    matches = LexiconMatcher(terms).find(text.upper())
    assert [
        (text[start:end], term, edits) for start, end, term, edits in matches
    ] == expected


def test_short_stem_matches_any_suffix_and_obfuscated_spelling():
    matches = LexiconMatcher(["dolt*", "dolthead", "nitwit"]).find(
        "Dolt dol dolts d0lts dalthead"
    )
    stem_matches = [(0, 4, "dolt*", 0), (9, 14, "dolt*", 0), (15, 20, "dolt*", 1)]
    assert list(matches) == [*stem_matches, (21, 29, "dolthead", 1)]


@settings(max_examples=150, deadline=None)
@given(st.text("ab", min_size=3, max_size=10), st.text("ab", min_size=1, max_size=13))
def test_stem_edit_distance_is_minimum_over_word_prefixes(stem, word):
    edits = min(distance(word[:end], stem) for end in range(len(word) + 1))
    expected = [edits] if edits <= allowed_edits(stem) else []
    assert [
        match.edits for match in LexiconMatcher([f"{stem}*"]).find(word)
    ] == expected


def test_detects_misspellings_in_short_terms_first_letters_and_stems(spark):
    model = ToxicityModel(
        {"scum": 1.0, "idiot": 1.0, "plonk*": 1.0}, frozenset({"planks"})
    )
    # These misspellings are synthetic test data.
    abusive = [
        "You scvm",
        "You 1diot",
        "You ydiot",
        "You diot",
        "You pl0nkers",
        "You plunkwit",
    ]
    clean = ["Your scam", "Your planks"]
    assert predict_toxic(spark, model, abusive + clean) == [True] * 6 + [False] * 2


def test_training_allowlists_all_benign_lookalikes_and_still_detects_misspellings(
    spark,
):
    lookalikes = [f"{chr(0x4E00 + i)}robnar" for i in range(300)]
    texts = [f"{generate_text(n, 5)}grobnar" for n in range(30)]
    texts += [generate_text(n, 5) + word for n, word in enumerate(lookalikes, 100)]
    labels_df = labels(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(len(texts))]
    )
    model = train_model(documents(spark, enumerate(texts)), labels_df, max_terms=10)
    assert model.harmless >= set(lookalikes)
    assert predict_toxic(spark, model, ["grubnar and grobnor", "frobnar"]) == [
        True,
        False,
    ]


def test_rebuilding_automaton_preserves_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "MOST_TRANSITIONS", 3)
    matcher = LexiconMatcher(["nitwit"])
    assert [list(matcher.find("😀 n1twit")) for _ in range(2)] == [
        [(2, 8, "nitwit", 1)]
    ] * 2


@pytest.mark.parametrize(
    "text, quotation, addressed",
    [
        ("What a dolt", 0, False),
        ("You're a dolt, aren't you", 0, True),
        ('She said "no." You dolt! "Yes," he said', 0, True),
        ("The sign read 'he's a dolt' in red", 0.7, False),
        ("Il crie « quel dolt » encore", 0.7, False),
        ("Reply:\n> what a dolt", 0.7, False),
        ("> fine\nwhat a dolt", 0, False),
        ("He called her a dolt", 0.5, False),
        ("The word “dolt” is old", 1, False),
    ],
)
def test_context_distinguishes_quotation_from_direct_use(text, quotation, addressed):
    start = text.index("dolt")
    assert analyze_context(text, start, start + 4) == (quotation, addressed)


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "What a nitwit.",
        "You n1twit!",
        "NITWITT and blokhead",
        'He said "hi". You dolt.',
    ]
    clean = [
        'He called her a "nitwit".',
        "> what a blockhead",
        "The road is blocked",
        "A doll",
        "",
    ]
    assert (
        predict_toxic(spark, CURATED_MODEL, abusive + clean) == [True] * 4 + [False] * 5
    )


def test_scores_and_filters_edge_case_rows_in_single_pass(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, *[(None, "you nitwit")] * 2]).checkpoint()
    scores = [row.toxicity for row in score_toxicity(docs, CURATED_MODEL).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 < score < 1 for score in scores
    )
    filtered_df = drop_toxic(docs, CURATED_MODEL)
    assert filtered_df.dtypes == docs.dtypes and row_counts(
        filtered_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert drop_toxic(docs.limit(0), CURATED_MODEL).collect() == []


def test_training_learns_toxic_terms_but_not_lookalikes_or_duplicated_text(spark):
    rng = random.Random(0)
    insults = ["grobnar", "snivvet", "plonkwit"]
    toxic = [
        f"{generate_text(n, 5)}{' '.join(rng.sample(insults, 2))}" for n in range(30)
    ]
    duplicated_text = " ".join(f"rare{i}" for i in range(400))
    toxic += [f"{duplicated_text} grobnar snivvet {i}" for i in range(8)]
    clean = [generate_text(n, 5) + "grobner " * (n % 20 == 0) for n in range(100, 400)]
    docs = documents(spark, [*enumerate(toxic + clean), *EDGE_CASE_ROWS[:10]])
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    label_rows += [*label_rows[:3], (None, 1), (1004, None), (1001, 0)]
    model = train_model(docs, labels(spark, label_rows))
    assert {term for term, weight in model.lexicon.items() if weight > 0.5} == set(
        insults
    )
    assert "grobner" in model.harmless
    texts = ["plonkwit and snivvet", "plonkwitt snivet gr0bnar"]
    texts += ["grobner grobner", "rare1 rare2 rare3"]
    assert predict_toxic(spark, model, texts) == [True, True, False, False]


def test_training_learns_stem_from_rare_variants_but_not_from_single_frequent_term(
    spark,
):
    toxic = [
        f"{generate_text(n, 5)}grob{first}{last}"
        for n, (first, last) in enumerate(["ab", "cd"] * 2)
    ]
    toxic += [
        f"{generate_text(n, 5)}grob{letter}y grob{letter}a"
        for n, letter in enumerate("efghij", 10)
    ]
    toxic += [f"{generate_text(n, 5)}plonkwit" for n in range(20, 40)] + [
        "plonkwit plover"
    ]
    clean = [generate_text(n, 5) for n in range(100, 400)]
    label_rows = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = train_model(
        documents(spark, enumerate(toxic + clean)), labels(spark, label_rows)
    )
    texts = ["grobzu and grobqi", "plonkwit, plonkwit", "a plough and a plot"]
    assert predict_toxic(spark, model, texts) == [True, True, False]


@pytest.mark.parametrize("known", [[], [(1004, 0)], [(1001, 1)], [(1004, 1)]])
def test_insufficient_labels_produce_model_that_flags_nothing(spark, known):
    model = train_model(documents(spark, EDGE_CASE_ROWS[:10]), labels(spark, known))
    assert not model.lexicon and predict_toxic(
        spark, model, [generate_text(3, 40), ""]
    ) == [False, False]


def test_held_out_precision_and_recall(spark, medium_source):
    ground_truth = pq.read_table(f"{medium_source}/labels.parquet").to_pandas()
    scores = queries.toxicity_scores(spark, medium_source).toPandas()
    assert (
        len(scores) == pq.read_metadata(f"{medium_source}/documents.parquet").num_rows
    )
    holdout = scores[scores.held_out].merge(ground_truth)
    true_positives = (holdout.predicted & holdout.toxic).sum()
    assert (
        true_positives / holdout.predicted.sum() >= 0.9
        and true_positives / holdout.toxic.sum() >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_source, tmp_path):
    docs, labels_df = load_tables(spark, small_source, "documents", "labels")
    docs.write.parquet(str(tmp_path / "documents"))
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.held_out().cast("int"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels"))
    model = queries.toxicity_model(spark, str(tmp_path))
    assert model == queries.toxicity_model(spark, small_source)
