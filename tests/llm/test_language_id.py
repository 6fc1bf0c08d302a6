import math
import re
import zlib
from collections import Counter
from random import Random
from string import ascii_lowercase

import pytest

from forgepulse.llm import language_id
from forgepulse.llm.language_id import (
    NgramHasher,
    identify_language,
    train_language_model,
)
from forgepulse.llm.queries import document_languages
from tests.llm.support import create_documents_df, read_table, with_conflicting_columns
from tests.support import collect_tuples

ENGLISH = "the weather was good and they walked through the hills"
RUSSIAN = "погода была хорошей и они гуляли по холмам"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_held_out_accuracy(spark, data_root):
    labels = {row["doc_id"]: row["lang"] for row in read_table(data_root, "documents")}
    predictions = document_languages(spark, f"{data_root}/sf0.01").collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 < row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, RUSSIAN, "ru") if is_held_out(n) else (n, ENGLISH, "en") for n in range(20)
    ]
    create_documents_df(spark, [*rows, (None, RUSSIAN, "ru")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = document_languages(spark, str(tmp_path))
    assert set(collect_tuples(predictions_df, "held_out", "lang_pred")) == {
        (True, "en"),
        (False, "en"),
    }


def test_identify_language_handles_edge_cases(spark):
    train_rows = [
        (1, ENGLISH, "en"),
        (2, RUSSIAN, "ru"),
        (3, "123", "xx"),
        (4, None, "xx"),
        (5, "oui"),
    ]
    model = train_language_model(create_documents_df(spark, train_rows))
    assert model.languages == ["en", "ru"]
    mostly_russian = f"{ENGLISH} " * 4000 + f"{RUSSIAN} " * 20_000
    texts = [None, "", "12 + 3 ½ \u0301", "WEATHER!", "WEATHER!", "и", mostly_russian]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "fields score"
    )
    predictions = identify_language(docs_df, model).orderBy("doc_id").collect()
    assert [row.lang_pred for row in predictions] == ["und"] * 3 + ["en"] * 2 + [
        "ru"
    ] * 2
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        3
    ].score == predictions[4].score
    assert {row["fields"] for row in predictions} == {"mine"}


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = create_documents_df(spark, [(1, ENGLISH, "b"), (2, ENGLISH, "a")])
    tied_df = identify_language(docs_df, train_language_model(docs_df))
    assert collect_tuples(tied_df, "lang_pred", "score") == [("a", 0.5)] * 2
    empty_model = train_language_model(create_documents_df(spark, []))
    assert (
        collect_tuples(identify_language(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert (
        identify_language(create_documents_df(spark, []), empty_model).collect() == []
    )


def test_model_learns_many_labels_within_size_limit(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MODEL_BYTES", 8 << 20)
    rng = Random(1)
    rows = [
        (n, "".join(rng.choices(ascii_lowercase, k=20)) * 9, f"l{n}")
        for n in range(600)
    ]
    docs_df = create_documents_df(spark, rows)
    model = train_language_model(docs_df)
    assert len(model.languages) == 600 and model.log_probabilities.nbytes <= 8 << 20
    assert identify_language(docs_df, model).filter("lang_pred <> lang").isEmpty()


def test_scores_match_naive_bayes_on_unhashed_ngrams(spark):
    def extract_ngrams(text):
        padded = f" {' '.join(re.findall(r'[a-zа-я]+', text.lower()))} "
        return [
            f"{padded}  "[start : start + n]
            for start in range(len(padded))
            for n in (1, 2, 3)
        ]

    train_rows = [
        (1, ENGLISH, "en"),
        (2, "they were", "en"),
        (3, "the wetter war gut", "de"),
    ]
    train_rows += [(4, RUSSIAN, "ru")]
    texts = ["War, 1 the", "wet", "и he"]
    model = train_language_model(create_documents_df(spark, train_rows), bits=20)
    for row in identify_language(
        create_documents_df(spark, enumerate(texts)), model
    ).collect():
        joint_scores = {}
        for lang, n_texts in Counter(lang for _, _, lang in train_rows).items():
            counts = Counter(
                ngram
                for _, text, label in train_rows
                if label == lang
                for ngram in extract_ngrams(text)
            )
            total = counts.total() + 0.1 * 2**20
            likelihood = math.prod(
                (counts[ngram] + 0.1) / total for ngram in extract_ngrams(row.text)
            )
            joint_scores[lang] = n_texts * likelihood ** (1 / 3)
        assert row.lang_pred == max(joint_scores, key=joint_scores.get)
        assert row.score == pytest.approx(
            max(joint_scores.values()) / sum(joint_scores.values()), rel=1e-4
        )


def test_chunking_preserves_ngram_counts(monkeypatch):
    def count_ngrams():
        batches = NgramHasher(3, 17).rows([ENGLISH.encode(), b"1", RUSSIAN.encode()])
        return Counter(
            b for batch in batches for b in batch.buckets.ravel().tolist() if b < 2**17
        )

    unchunked_counts = count_ngrams()
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 7)
    assert count_ngrams() == unchunked_counts
