"""Toxicity scores on rows that the model has not seen. The insults are made up for the tests."""

import math
import re
import zlib

import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from doorknock.llm.jobs import predict_toxicity
from doorknock.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    sample_examples,
    score_toxicity,
)
from doorknock.workspace import create_settings_table
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, read_table_records, rows

LABELED_EXAMPLES = [
    (
        (generate_toxic_text(seed, 100), 1)
        if seed % 5 == 0
        else (generate_text(seed, 100), 0)
    )
    for seed in range(300)
]


def fit(spark, examples: list[tuple[str, int]], **config_kwargs):
    labels_df = create_settings_table(
        spark, enumerate(label for _, label in examples), "doc_id bigint, toxic int"
    )
    docs_df = with_conflicting_columns(documents(spark, (text for text, _ in examples)))
    return fit_toxicity(docs_df, labels_df, TrainingConfig(**config_kwargs))


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, LABELED_EXAMPLES)


def test_classifies_held_out_documents(spark, corpus_dir):
    scored = rows(predict_toxicity(spark, corpus_dir))
    doc_ids = [doc["doc_id"] for doc in read_table_records(corpus_dir, "documents")]
    expected = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 3 == 1) for i in doc_ids
    ]
    assert_same_rows([row[:2] for row in scored], expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in scored
    )
    labels = {
        label["doc_id"]: label["toxic"]
        for label in read_table_records(corpus_dir, "labels")
    }
    non_toxic_preds, toxic_preds = (
        [p for i, held_out, _, p in scored if held_out and labels.get(i) == label]
        for label in (0, 1)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        non_toxic_preds
    ) <= 0.02 * len(non_toxic_preds)


def test_held_out_labels_and_other_columns_do_not_change_scores(spark, folder):
    def compute_scores(name: str, flip: bool) -> list[tuple]:
        labels = [
            (i, label ^ (flip and zlib.crc32(b"%d" % i) % 3 == 1))
            for i, (_, label) in enumerate(LABELED_EXAMPLES)
        ]
        docs = [
            (i, text, name, f"{name}{label * flip}")
            for i, (text, label) in enumerate(LABELED_EXAMPLES)
        ]
        return rows(
            predict_toxicity(
                spark, write_corpus(folder / name, documents=docs, labels=labels)
            )
        )

    assert compute_scores("plain", flip=False) == compute_scores("flipped", flip=True)


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    texts = [
        None,
        "",
        generate_text(900, 20_000),
        f"{generate_text(900, 20_000)} {generate_toxic_text(901, 100)}",
        generate_toxic_text(902, 60).upper(),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    assert rows(score_toxicity(docs_df, model), "doc_id predicted") == [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
    assert rows(drop_toxic(docs_df, model), "doc_id") == [(0,), (1,), (2,)]
    assert_conflicting_columns_unchanged(drop_toxic(docs_df, model))


def normalize_and_pad(text: str) -> bytes:
    return b"  %b  " % b"  ".join(
        re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    )


def test_dictionaries_are_balanced_and_class_specific(model):
    assert len(model.dictionaries.ordinary) == len(model.dictionaries.toxic) > 0
    for label, content in enumerate(model.dictionaries):
        class_texts = [
            normalize_and_pad(text)
            for text, toxic in LABELED_EXAMPLES
            if toxic == label
        ]
        assert all(
            len(passage) == 13 and any(passage in text for text in class_texts)
            for passage in content.split(b"\n")
        )


def test_scores_match_windowed_compression_reference(spark, model):
    def compressed_length(window: bytes, content: bytes) -> int:
        params = zstandard.ZstdCompressionParameters(
            strategy=1, min_match=7, target_length=1, hash_log=18
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return len(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            ).compress(window)
        )

    def compute_expected_score(text: bytes) -> float:
        windows = dict.fromkeys(
            text[start : start + 38] + bytes(32) for start in range(0, len(text), 32)
        )
        dictionaries = [*model.dictionaries, b"\n" * 8]
        lengths = [
            [compressed_length(window, content) for content in dictionaries]
            for window in windows
        ]
        max_gain = len(model.log_ratios) - 1
        ratios = [
            model.log_ratios[min(max(min(non_toxic, baseline) - toxic, 0), max_gain)]
            for non_toxic, toxic, baseline in lengths
        ]
        max_subarray_sum = max(
            sum(ratios[start:end])
            for end in range(len(ratios) + 1)
            for start in range(end)
        )
        raw_score = max(sum(ratios), max_subarray_sum - 2 * math.log(len(ratios)))
        return 1 / (
            1 + math.exp(-model.intercept - model.slope * math.asinh(raw_score))
        )

    texts = [
        "?!",
        "Oaf. " * 99,
        generate_text(700, 300),
        generate_toxic_text(701, 90),
        f"{generate_text(702, 900)} {generate_toxic_text(703, 120)}",
    ]
    expected = [
        (i, pytest.approx(compute_expected_score(normalize_and_pad(text))))
        for i, text in enumerate(texts)
    ]
    assert (
        rows(score_toxicity(documents(spark, texts), model), "doc_id score") == expected
    )


def test_duplicate_examples_do_not_change_model(spark, model):
    assert fit(spark, LABELED_EXAMPLES + LABELED_EXAMPLES[:1] * 150) == model


def test_overlapping_texts_keep_full_weight_and_near_duplicates_are_downweighted(spark):
    overlapping_texts = [
        f"{generate_text(seed, 100)} {generate_text(500, 80)}" for seed in range(40)
    ]
    near_duplicates = [f"{generate_text(501, 200)} edition{i}" for i in range(40)]
    labels_df = create_settings_table(
        spark,
        [(i, int(i < 10 or i == 79)) for i in range(80)],
        "doc_id bigint, toxic int",
    )
    examples_df = sample_examples(
        documents(spark, overlapping_texts + near_duplicates), labels_df
    )
    expected = [(text, i < 10, 1) for i, text in enumerate(overlapping_texts)]
    expected += [
        (text, text == near_duplicates[-1], 1 / 40) for text in near_duplicates
    ]
    assert_same_rows(
        rows(examples_df.selectExpr("string(text)", "toxic", "weight")), expected
    )
    assert len(set(rows(examples_df.filter("weight < 1"), "fold"))) == 1


def test_sample_bytes_limits_sample_size_per_class(spark):
    labels_df = spark.range(300).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    examples_df = sample_examples(
        documents(spark, dict(LABELED_EXAMPLES)),
        labels_df,
        TrainingConfig(sample_bytes=10_000),
    )
    for toxic, n_labelled, n_bytes in rows(
        examples_df.groupBy("toxic", "n_labelled").agg(F.sum(length("text")))
    ):
        assert n_labelled == (60 if toxic else 240) and 10_000 <= n_bytes < 10_800


def test_sampling_selects_texts_with_lowest_hashes(spark):
    def signed_hash(text: str) -> int:
        return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)

    texts = [f"text{i} " * (1 + i % 30) for i in range(30_000)]
    expected = []
    for toxic in (False, True):
        cumulative_bytes = 0
        for text in sorted(texts[toxic::2], key=signed_hash):
            if cumulative_bytes < 20_000:
                expected.append((text, toxic, 15_000))
            cumulative_bytes += max(len(text), 100)
    labels_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "int(id % 2) AS toxic"
    )
    examples_df = sample_examples(
        documents(spark, texts), labels_df, TrainingConfig(sample_bytes=20_000)
    )
    assert_same_rows(
        rows(examples_df.selectExpr("string(text)", "toxic", "n_labelled")), expected
    )


@pytest.mark.parametrize("labels", [[], [0] * 9, [1], [1] * 9])
def test_predicts_non_toxic_when_a_training_class_is_missing(spark, caplog, labels):
    fallback_model = fit(
        spark, [(generate_toxic_text(i, 50), label) for i, label in enumerate(labels)]
    )
    scored_df = score_toxicity(
        documents(spark, [generate_toxic_text(0, 50), "", None]), fallback_model
    )
    assert rows(scored_df, "doc_id score predicted") == [
        (0, 0.5, 0),
        (1, 0, 0),
        (2, 0, 0),
    ]
    assert "lack toxic or ordinary examples" in caplog.text
