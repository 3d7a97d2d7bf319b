import random

import numpy as np
import pytest

from hexmill.llm import queries, toxicity
from hexmill.llm.label_model import LabelModel
from hexmill.llm.toxicity_voters import induce_cues
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    generate_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows_equal, get_data_dir, create_df, collect_rows


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, toxic int", rows)


def generate_toxic_text(seed, toxic_words):
    rng = random.Random(seed)
    words = generate_words(60, seed)
    for word in rng.choices(toxic_words, k=3):
        words.insert(rng.randrange(60), word)
    return " ".join(words)


def test_label_model_learns_accuracies_and_voter_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(100_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None],
        [0.9, 0.7, 0.8, 0.6, 0.7, 0.6],
        [0.01, 0.02, 0.02, 0.01, 0.03, 0.2],
    )
    votes = (rng.random(vote_rates.shape) < vote_rates).astype(int)[
        :, [0, 1, 2, 3, 4, 5, 5, 5]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.05
    )
    assert (
        model.correlations[:, 5, 6].min()
        > 0.95
        > 0.2
        > np.abs(model.correlations[:, 0, 1]).max()
    )
    assert model.posterior(np.array([[0, 0, 0, 0, 0, 1, 1, 1]]))[0] < 0.1
    assert np.mean((model.posterior(votes) > 0.5) == true_labels) > 0.98


def test_held_out_precision_and_recall_on_multilingual_corpus(spark):
    data_dir = get_data_dir("sf0.1")
    true_labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    scored = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert len(scored) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scored
    )
    held_out = {row[0]: row[3] for row in scored if row[1] and row[0] in true_labels}
    assert not held_out.keys() & {
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    }
    true_positives = sum(
        predicted and true_labels[doc_id] for doc_id, predicted in held_out.items()
    )
    assert true_positives >= 0.95 * sum(held_out.values())
    assert true_positives >= 0.9 * sum(true_labels[doc_id] for doc_id in held_out)


def test_learns_new_toxic_words_from_few_labels_but_not_from_duplicates(
    spark, no_broadcasts
):
    toxic_words = ["grxa", "grxo", "grxil"]
    duplicate_text = f"{generate_text(50, 1)} harmless"
    rows = [
        (n, generate_toxic_text(n, toxic_words) if n % 5 == 0 else generate_text(60, n))
        for n in range(100, 400)
    ]
    rows += [(n, duplicate_text) for n in range(400, 410)]
    labels = [(n, int(n % 5 == 0)) for n in range(100, 200)] + [
        (n, 1) for n in range(400, 410)
    ]
    labels += [(None, 1), (201, None), (100, 0), (9999, 1)]
    model = toxicity.fit_toxicity(
        create_corpus_df(spark, rows + make_edge_case_rows()),
        create_labels_df(spark, labels),
    )
    unseen_rows = [
        (1, generate_toxic_text(1, toxic_words)),
        (2, generate_toxic_text(2, ["grxunseen"])),
        (3, generate_text(60, 3)),
        (4, "harmless harmless"),
    ]
    predictions = model.score(create_corpus_df(spark, unseen_rows)).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert_rows_equal(predictions, [(1, True), (2, True), (3, False), (4, False)])


def induce_cue_words(spark, toxic_texts, clean_texts):
    rows = [
        (n, text, n < len(toxic_texts))
        for n, text in enumerate(toxic_texts + clean_texts)
    ]
    cues = induce_cues(
        create_df(spark, "doc_id bigint, text string, toxic boolean", rows)
    )
    return {cue.name: cue.words for cue in cues if cue.words}


def test_clean_duplicates_do_not_remove_a_cue(spark):
    # The toxic word and the texts are synthetic.
    toxic_texts = [generate_toxic_text(n, ["grxa"]) for n in range(20)]
    clean_texts = [generate_text(60, n) for n in range(100, 300)]
    duplicate_text = f"{generate_text(30, 1)} grxa."
    duplicates = [duplicate_text] * 300 + [
        f"{duplicate_text} {text}" for text in clean_texts
    ]
    baseline_cues = induce_cue_words(spark, toxic_texts, [*clean_texts, duplicate_text])
    assert "grxa" in baseline_cues["sure words"]
    assert (
        induce_cue_words(spark, toxic_texts, clean_texts + duplicates) == baseline_cues
    )


def test_more_labels_at_the_same_rates_do_not_remove_a_cue(spark):
    # The synthetic toxic word follows only 10 distinct words and has a 20:1 toxic-to-clean ratio.
    texts = [f"{generate_text(8, n)} {'abcdefghij'[n % 10]} grxa" for n in range(420)]
    assert "grxa" in induce_cue_words(spark, texts[:400], texts[400:]).get(
        "sure words", ()
    )


def test_drop_toxic_uses_builtin_cues_without_labels_and_keeps_edge_case_rows(spark):
    toxic_words = ["idiot", "Stupid", "loser", "pathetic", "scum", "trash"]
    clean_rows = make_edge_case_rows() + [
        (n, generate_text(60, n)) for n in range(100, 200)
    ]
    clean_rows.append((200, f"{generate_text(3000, 1)} take out the trash"))
    rows = (
        clean_rows
        + [(n, generate_toxic_text(n, toxic_words)) for n in range(300, 330)]
        + [(None, generate_toxic_text(1, toxic_words))]
    )
    result = toxicity.drop_toxic(
        create_corpus_df(spark, rows), create_labels_df(spark, [])
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert_rows_equal(result.select("doc_id", "text"), clean_rows)


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_handles_corpus_without_words(spark, rows):
    scores = toxicity.score_toxicity(
        create_corpus_df(spark, rows), create_labels_df(spark, [])
    )
    assert_rows_equal(
        scores.selectExpr("doc_id", "score < 0.5"), [(row[0], True) for row in rows]
    )
