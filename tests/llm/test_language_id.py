import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from galley.llm import language_id
from galley.llm.jobs import read_table, run_language_id
from galley.llm.language_id import filter_identified_languages, train_language_model
from tests.llm.corpora import (
    SYLLABLES,
    evaluate_on_texts,
    make_document,
    documents,
    generate_text,
    rows,
    table,
)

TRAINING_TEXTS = {
    language: [generate_text(seed, 40, language) for seed in range(12)]
    for language in SYLLABLES
}
TEST_TEXTS = [
    "",
    "k",
    "kari mosu",
    generate_text(99, 30, "gr"),
    "never seen: 漢字\0",
    generate_text(98, 9, "ël") + generate_text(97, 9),
]


def reference_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM escape method C with exclusions."""

    def iter_context_byte_pairs(sample: str):
        data = b"\xff" * order + sample.encode()
        return ((data[pos - order : pos], data[pos]) for pos in range(order, len(data)))

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in iter_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in iter_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            counts = {
                symbol: n
                for symbol, n in counts_by_context[context[start:]].items()
                if symbol not in excluded
            }
            if counts:
                bits -= math.log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training_docs(spark):
    valid_examples = [
        (text, language) for language, texts in TRAINING_TEXTS.items() for text in texts
    ]
    invalid_examples = [(generate_text(1), None), (None, "ka"), ("", "xx")]
    docs = [
        make_document(doc_id, *example)
        for doc_id, example in enumerate(valid_examples + invalid_examples)
    ]
    return table(spark, "documents", docs + docs[:5])


@pytest.fixture(scope="module")
def model(training_docs):
    return train_language_model(training_docs)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_block_boundaries(
    training_docs, order, monkeypatch
):
    trained_model = train_language_model(training_docs, order)
    monkeypatch.setattr(language_id, "RUN_BYTES", 50)
    assert list(trained_model.trees) == sorted(TRAINING_TEXTS)
    for text, bits in zip(TEST_TEXTS, trained_model.code_lengths(pa.array(TEST_TEXTS))):
        assert list(bits) == pytest.approx(
            [
                reference_code_length(TRAINING_TEXTS[language], text, order)
                for language in trained_model.trees
            ]
        )


def test_pruned_model_respects_max_grams_and_identifies_languages(spark, training_docs):
    pruned_model = train_language_model(training_docs, max_grams=150)
    assert sum(map(len, pruned_model.trees.values())) == 150
    predictions = evaluate_on_texts(
        spark,
        [generate_text(50, 20, language) for language in SYLLABLES],
        pruned_model.identify,
    )
    assert [prediction["language"] for prediction in predictions] == list(SYLLABLES)


def test_identify_uses_full_text_and_returns_undetermined_without_letters(spark, model):
    mixed_text = generate_text(1, 2000, "gr") + " " + generate_text(2, 300_000, "ka")
    mixed_prediction, *other_predictions = evaluate_on_texts(
        spark, [mixed_text, None, "", "12 + 3 😀"], model.identify
    )
    assert (mixed_prediction["language"], mixed_prediction["score"]) == ("ka", 1)
    assert (
        other_predictions
        == [{"language": "und", "score": 0, "bits_per_byte": None}] * 3
    )


def test_ties_are_broken_alphabetically_by_language(spark):
    tied_model = train_language_model(
        table(
            spark,
            "documents",
            [make_document(1, "same", "b"), make_document(2, "same", "a")],
        )
    )
    [prediction] = evaluate_on_texts(spark, ["same"], tied_model.identify)
    assert (prediction["language"], prediction["score"]) == ("a", 0.5)


def test_unknown_scripts_and_texts_without_letters_are_rejected(spark, model):
    docs_df = documents(spark, [generate_text(7), "совсем другой язык", "404", None])
    assert rows(filter_identified_languages(docs_df, model).select("doc_id")) == [(0,)]
    untrained_model = train_language_model(documents(spark, []))
    assert rows(
        filter_identified_languages(docs_df, untrained_model).select("doc_id")
    ) == [(0,), (1,)]
    assert (
        evaluate_on_texts(spark, ["kari"], untrained_model.identify)[0]["language"]
        == "und"
    )


def test_held_out_accuracy(spark, data_dir):
    predictions_df = run_language_id(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
