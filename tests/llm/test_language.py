"""Tests for language identification: held-out accuracy and edge-case texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import language
from landfall.llm.classifier import sample_labelled_texts
from landfall.llm.language import identify_languages, fit_language_model
from landfall.llm.queries import document_languages, table
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.building import (
    SYLLABLES,
    create_corpus_df,
    generate_text,
    add_dirty_data,
)

LANGUAGES = list(SYLLABLES)


def create_labelled_docs(spark, seeds, num_words):
    rows = [
        (seed, generate_text(seed, num_words, LANGUAGES[seed % 3]), LANGUAGES[seed % 3])
        for seed in seeds
    ]
    return make_df(spark, rows, "doc_id bigint, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(-1, None, "west"), (-2, "kavik", None), (-3, "", "west")]
    docs_df = create_labelled_docs(spark, range(150), 40)
    docs_df = docs_df.union(make_df(spark, invalid_rows, docs_df.schema.toDDL()))
    return fit_language_model(add_dirty_data(docs_df, "label", "rank"))


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.labels == sorted(LANGUAGES)
    predictions_df = identify_languages(
        create_labelled_docs(spark, range(1_000, 1_090), 12), model
    )
    confident_correct_df = predictions_df.filter(
        "lang = lang_pred AND score BETWEEN 0.9 AND 1 AND NOT rejected"
    )
    assert confident_correct_df.count() == 90


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    texts = [None, "", " 12 ½ ?! 😀", "Съешь же ещё этих мягких булок", "語" * 50]
    predictions_df = identify_languages(create_corpus_df(spark, texts), model)
    assert predictions_df.filter("rejected").count() == len(texts)
    assert_rows_equal(
        predictions_df.filter("doc_id < 3").select("lang_pred", "score"),
        [("und", 0.0)] * 3,
    )
    assert predictions_df.filter(F.col("lang_pred").isin(LANGUAGES)).count() == 2


def test_accepts_text_mixing_known_languages(spark, model):
    texts = [
        f"{generate_text(1, 100, 'north')} {generate_text(2, num_words, 'east')}"
        for num_words in range(20, 400)
    ]
    predictions = identify_languages(create_corpus_df(spark, texts), model).collect()
    assert {row.lang_pred for row in predictions} == {"north", "east"}
    assert min(row.score for row in predictions) < 0.6 and not any(
        row.rejected for row in predictions
    )


@pytest.mark.parametrize("unlearned", ["de", "fr"])
def test_rejects_unknown_language_in_same_script(spark, data_root, unlearned):
    docs_df = table(spark, str(data_root / "sf0.01"), "documents")
    is_known_language = F.col("lang") != unlearned
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.filter(is_known_language))
    )
    rejection_rates = dict(
        predictions_df.groupBy(is_known_language)
        .agg(F.avg(F.expr("int(rejected)")))
        .collect()
    )
    assert rejection_rates[False] > 0.9 and rejection_rates[True] < 0.005


def test_single_language_model_predicts_with_full_confidence(spark):
    docs_df = create_labelled_docs(spark, range(0, 30, 3), 40)
    predictions_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert_rows_equal(
        predictions_df.select("lang_pred", "score", "rejected"),
        [("north", 1.0, False)] * 10,
    )


def test_classifies_long_text_without_truncation(spark, model):
    text = (
        f"{generate_text(1, 1_000, 'north')} " * 200
        + f"{generate_text(2, 1_000, 'east')} " * 900
    )
    predictions_df = identify_languages(create_corpus_df(spark, [text]), model)
    assert_rows_equal(predictions_df.select("lang_pred"), [("east",)])


def test_subword_features_are_independent_of_chunk_size(monkeypatch):
    text = f"A. {generate_text(3, 50, 'south')}!"
    unchunked_features = language._extract_subword_features(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert all(
        map(
            np.array_equal, language._extract_subword_features(text), unchunked_features
        )
    )


def test_predicts_every_row_and_replaces_conflicting_columns(spark, model):
    dirty_df = add_dirty_data(
        create_corpus_df(spark, [generate_text(5, 30, "east")]),
        "score",
        "lang_pred",
        "other",
    )
    predictions_df = identify_languages(dirty_df, model)
    assert "other" in predictions_df.columns
    assert_rows_equal(
        predictions_df.select("doc_id", "lang_pred"),
        [(0, "east"), (0, "east"), (None, "east")],
    )


def test_filtering_rejected_rows_evaluates_udf_once(spark, model, capsys):
    identify_languages(create_corpus_df(spark, ["kavik"]), model).filter(
        "NOT rejected"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_untrained_model_rejects_only_texts_without_letters(spark):
    empty_df = create_labelled_docs(spark, [], 0)
    untrained_model = fit_language_model(empty_df)
    predictions_df = identify_languages(
        create_corpus_df(spark, ["word", "1"]), untrained_model
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "rejected"), [("und", False), ("und", True)]
    )
    assert identify_languages(empty_df, untrained_model).isEmpty()


def test_sample_respects_row_and_size_limits_and_includes_rare_label(spark):
    text = F.format_string("%010d", "id")
    label = F.when(F.col("id") < 2, "rare").otherwise("hot")
    docs_df = (
        spark.range(5_000).select("id", text, label).toDF("doc_id", "text", "label")
    )
    for max_rows, max_size, expected in ((40, 10_000, 20), (40, 100, 5)):
        sample = sample_labelled_texts(docs_df, docs_df, max_rows, max_size)
        assert [len(texts) for texts in sample.texts.values()] == [expected, 2]
        assert sample.totals == {"hot": 4_998, "rare": 2}


def test_held_out_accuracy_and_calibration_on_dataset(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        table(spark, data_dir, "documents"), "doc_id"
    )
    mean_exprs = map(
        F.avg, [F.expr("int(lang = lang_pred)"), "score", F.expr("int(rejected)")]
    )
    accuracy, confidence, rejection_rate = (
        predictions_df.filter("held_out").agg(*mean_exprs).first()
    )
    assert (
        accuracy > 0.98 and abs(confidence - accuracy) < 0.02 and rejection_rate < 0.01
    )
