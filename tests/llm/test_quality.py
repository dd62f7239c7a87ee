"""Tests for the quality classifier. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from galley.llm import quality
from galley.llm.jobs import read_table, run_quality_classifier
from galley.llm.quality import SubwordHasher, TrainingConfig, train_quality_model
from tests.llm.corpora import (
    evaluate_on_texts,
    write_data_folder,
    make_document,
    documents,
    generate_text,
    rows,
    table,
)

SMALL_SUBWORDS = SubwordHasher(buckets=2**12)


def example(number: int) -> tuple[str, int]:
    """Return prose with label 1 for even numbers, or one of three kinds of low-quality text with label 0 for odd ones."""
    words = generate_text(number, 30).split()
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:4] for _ in range(8)),
    ]
    return (low_quality_texts[number % 3], 0) if number % 2 else (" ".join(words), 1)


def labelled(spark, count: int):
    texts, labels = zip(*map(example, range(count)))
    return documents(spark, texts), table(
        spark, "labels", [(doc_id, label, 0) for doc_id, label in enumerate(labels)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(*labelled(spark, 120), SMALL_SUBWORDS)


def test_word_features_include_whole_word_and_character_ngrams():
    features, offsets = SubwordHasher(shortest=2, longest=3).of_words(
        pa.array(["aé", "😀aé"])
    )
    first, second = np.split(features, offsets[1:-1])
    assert (len(first), len(second)) == (1 + 3 + 2, 1 + 4 + 3)
    assert len(set(first) & set(second)) == len(["aé", "é>", "aé>"])


def test_score_is_softmax_of_mean_embedding(spark, model):
    texts = [example(number)[0] for number in range(500, 506)] + ["", "one\nmore line"]
    *_, bias, negative_weights, positive_weights = model.parameters
    means = [
        frequencies @ model.parameters[buckets] + bias
        for buckets, frequencies in SMALL_SUBWORDS.of_texts(pa.array(texts))
    ]
    expected = [
        1 / (1 + np.exp((negative_weights - positive_weights) @ mean)) for mean in means
    ]
    assert evaluate_on_texts(spark, texts, model.score) == pytest.approx(
        expected, abs=1e-5
    )


def test_long_text_is_scored_without_truncation(spark, model):
    clean_text = generate_text(1, 2000)
    mixed_text = generate_text(1, 2000) + " | kari" * 300_000
    clean_score, mixed_score = evaluate_on_texts(
        spark, [clean_text, mixed_text], model.score
    )
    assert clean_score > 0.7 > mixed_score


def test_null_and_blank_texts_have_equal_scores(spark, model):
    assert len(set(evaluate_on_texts(spark, [None, "", " \t"], model.score))) == 1


def test_parameter_averaging_is_accurate_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 40)
    docs_df, labels_df = labelled(spark, 300)
    config = TrainingConfig(max_examples=150)
    averaged_model = train_quality_model(docs_df, labels_df, SMALL_SUBWORDS, config)
    texts, expected_labels = zip(*map(example, range(1000, 1060)))
    assert [
        int(score >= 0.7)
        for score in evaluate_on_texts(spark, texts, averaged_model.score)
    ] == list(expected_labels)
    retrained_model = train_quality_model(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df),
        SMALL_SUBWORDS,
        config,
    )
    assert np.allclose(retrained_model.parameters, averaged_model.parameters, atol=1e-5)


def test_score_is_one_half_without_valid_labels(spark):
    labels_df = table(
        spark, "labels", [(0, None, 0), (0, 7, 0), (None, 1, 0), (99, 1, 0)]
    )
    assert (
        evaluate_on_texts(
            spark,
            ["kari", None],
            train_quality_model(documents(spark, ["kari"]), labels_df).score,
        )
        == [0.5] * 2
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip_held_out: bool) -> list[tuple]:
        docs = [make_document(doc_id, example(doc_id)[0]) for doc_id in range(40)]
        flip_mask = [
            flip_held_out and zlib.crc32(str(doc_id).encode()) % 4 == 2
            for doc_id in range(40)
        ]
        labels = [
            (doc_id, example(doc_id)[1] ^ flip_mask[doc_id], 0) for doc_id in range(40)
        ]
        input_dir = write_data_folder(
            tmp_path_factory.mktemp("labelled"), documents=docs, labels=labels
        )
        return rows(run_quality_classifier(spark, input_dir))

    assert compute_scores(True) == compute_scores(False)


def test_held_out_recall_for_both_classes(spark, data_dir):
    predictions_df = run_quality_classifier(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    recall_df = (
        predictions_df.filter("held_out")
        .selectExpr("quality", "int(quality = predicted)")
        .groupBy("quality")
        .avg()
    )
    assert [row[-1] > 0.9 for row in recall_df.collect()] == [True, True]
