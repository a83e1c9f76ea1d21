"""Classify toxicity by comparing how well a text compresses with dictionaries trained on toxic and non-toxic text.

Each window of a text is compressed with both dictionaries. Cross-validation estimates the likelihood ratio (toxic to
non-toxic) of each number of bytes saved. The log ratios are summed over the windows, and logistic regression maps the
result to a score.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from doorknock.functions.text import words
from doorknock.functions.values import nested_literal
from doorknock.llm.compression import (
    CoverConfig,
    CompressionDictionaries,
    WindowComparer,
    train_dictionaries,
)
from doorknock.llm.copies import sketch, weight_near_duplicates
from doorknock.llm.text_batches import compute_text_metrics, text_bytes
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

log = logging.getLogger("doorknock")

# Per-window savings are clipped to between 0 and this many bytes.
_MAX_SAVING_BYTES = 12
# Each text counts as at least this many bytes of the sample budget, which also bounds the row count.
_MIN_EXAMPLE_BYTES = 100
_HASH_BUCKET_BITS = 12
_L2_PENALTY = 0.1
_NEWTON_STEPS = 50
_FOLD_RESULT_SCHEMA = (
    "left_out int, ordinary binary, toxic binary, "
    "unseen array<struct<label: boolean, votes: double, savings: array<bigint>>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for dictionary training and calibration.

    ``sample_bytes`` is the only limit on the labelled data: for each class, whole distinct texts are sampled in hash
    order until this budget is filled, skipping any text that exceeds it on its own. ``window_bytes`` is the window
    stride, and ``n_folds`` is the number of cross-validation folds used for calibration.
    """

    sample_bytes: int = 4 << 20
    cover: CoverConfig = CoverConfig()
    window_bytes: int = 32
    n_folds: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: two compression dictionaries, ``log_ratios`` indexed by bytes saved, and logistic coefficients."""

    dictionaries: CompressionDictionaries
    window_bytes: int
    log_ratios: tuple[float, ...]
    intercept: float
    slope: float

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. No other column is used."""

        def score_batch(texts: list[bytes]) -> dict:
            comparer = WindowComparer(self.dictionaries, self.window_bytes)
            log_ratios = np.array(self.log_ratios)
            text_llrs = np.array(
                [
                    compute_log_likelihood_ratio(comparer.savings(text), log_ratios)
                    for text in texts
                ]
            )
            return {
                "score": _sigmoid(self.intercept + self.slope * np.arcsinh(text_llrs))
                * list(map(bool, texts))
            }

        return compute_text_metrics(score_batch, "score double")["score"]


def held_out() -> Column:
    """Return whether a row is in the holdout set, a deterministic third of all ids. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the documents listed in ``labels``, which has ``doc_id`` and ``toxic`` (0 or 1).

    Near-duplicates share one unit of weight to avoid overfitting to heavily duplicated text. Null ids and null labels
    are ignored, and conflicting labels resolve to toxic. Classes are weighted by their share of all labels, with the
    toxic class capped at half. If either class has no examples, a warning is logged and every non-empty text scores 0.5.
    """
    examples = sample_examples(docs, labels, config)
    replicated = examples.withColumn(
        "left_out", explode(sequence(lit(0), lit(config.n_folds)))
    )
    by_fold = replicated.repartitionByRange(config.n_folds + 1, "left_out").groupBy(
        "left_out"
    )
    trained = by_fold.applyInArrow(
        lambda group: _train_without_fold(group, config), _FOLD_RESULT_SCHEMA
    )
    results = trained.toArrow().sort_by("left_out").to_pylist()
    out_of_fold = [example for result in results for example in result["unseen"]]
    if len({example["label"] for example in out_of_fold}) < 2:
        log.warning(
            "the labels lack toxic or ordinary examples, so no text is predicted to be toxic"
        )
        return ToxicityModel(
            CompressionDictionaries(b"", b""), config.window_bytes, (0.0,), 0.0, 0.0
        )
    dictionaries = CompressionDictionaries(
        results[-1]["ordinary"], results[-1]["toxic"]
    )
    return ToxicityModel(
        dictionaries,
        config.window_bytes,
        *_calibrate(*zip(*map(dict.values, out_of_fold))),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``), using every window of the text and no shuffle.

    Null or empty texts score 0, and identical texts get the same score regardless of id. Input columns are kept unless
    an output column of the same name replaces them. Empty input gives empty output.
    """
    return docs.withColumn("score", model.score()).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, leaving all columns unchanged."""
    return docs.filter(model.score() < threshold)


def compute_log_likelihood_ratio(
    savings: Sequence[int], log_ratios: np.ndarray
) -> float:
    """Return the log-likelihood ratio of the whole text or of its most toxic run of windows, whichever is higher.

    The run's ratio is penalised for the number of candidate runs, so length alone does not raise the result.
    """
    prefix_sums = np.append(0, log_ratios.take(savings, mode="clip")).cumsum()
    return max(
        prefix_sums[-1],
        (prefix_sums[1:] - np.minimum.accumulate(prefix_sums[:-1])).max()
        - 2 * math.log(len(savings)),
    )


def sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the training sample, with ``text``, ``toxic``, ``weight``, ``fold`` and the class size ``n_labelled``."""
    text_hash = xxhash64(text_bytes()).alias("text_hash")
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(boolean(toxic)) AS toxic"))
    )
    doc_sizes = docs.select(
        "doc_id",
        text_hash,
        expr(f"greatest(octet_length(text), {_MIN_EXAMPLE_BYTES}) AS size"),
    )
    labelled = join_lookup(
        doc_sizes.filter(col("size") <= config.sample_bytes),
        doc_labels,
        "doc_id",
        "inner",
    )
    deduplicated = materialize(
        labelled.groupBy("text_hash", "size").agg(F.max("toxic").alias("toxic"))
    )
    sampled = _sample_to_byte_budget(deduplicated, config.sample_bytes)
    texts = (
        docs.select(text_hash, "text")
        .join(broadcast(sampled), "text_hash")
        .dropDuplicates(["text_hash"])
    )
    texts = materialize(
        texts.withColumns({"sketch": sketch(words("text")), "text": text_bytes()})
    )
    weighted = texts.drop("sketch").join(weight_near_duplicates(texts), "text_hash")
    return materialize(
        weighted.withColumn("fold", pmod(F.hash("family"), lit(config.n_folds)))
    )


def _sample_to_byte_budget(candidates: DataFrame, sample_bytes: int) -> DataFrame:
    """Select rows of each class in ``text_hash`` order until their total ``size`` fills ``sample_bytes``.

    To avoid sending a whole class to one task, each class is bucketed evenly by the top bits of the hash. Per-bucket
    totals are collected to compute each bucket's start offset, and only the buckets that start within the budget are
    sorted, each independently.
    """
    bucket_expr = f"shiftright(text_hash, {64 - _HASH_BUCKET_BITS}) + {1 << _HASH_BUCKET_BITS - 1}"
    bucketed = candidates.withColumn(
        "stretch",
        expr(f"int(shiftleft(int(toxic), {_HASH_BUCKET_BITS}) + {bucket_expr})"),
    )
    sizes, counts = np.zeros((2, 2, 1 << _HASH_BUCKET_BITS), np.int64)
    for bucket, size, count in (
        bucketed.groupBy("stretch").agg(F.sum("size"), F.count("*")).collect()
    ):
        sizes.flat[bucket], counts.flat[bucket] = size, count
    bucket_offset = get(
        nested_literal(
            (sizes.cumsum(axis=1) - sizes).ravel().tolist(), "array<bigint>"
        ),
        "stretch",
    )
    eligible = bucketed.withColumn("start", bucket_offset).filter(
        col("start") < sample_bytes
    )
    row_offset = (
        col("start")
        + F.sum("size").over(Window.partitionBy("stretch").orderBy("text_hash"))
        - col("size")
    )
    n_labelled = get(
        nested_literal(counts.sum(axis=1).tolist(), "array<bigint>"),
        col("toxic").cast("int"),
    )
    sampled = eligible.withColumn("filled", row_offset).filter(
        col("filled") < sample_bytes
    )
    return sampled.select("text_hash", "toxic", n_labelled.alias("n_labelled"))


def _train_without_fold(examples: pa.Table, config: TrainingConfig) -> pa.Table:
    """Train on all folds except ``left_out`` and return one row with the dictionaries and the out-of-fold savings.

    If ``left_out`` matches no fold, all examples are used for training and ``unseen`` is empty.
    """
    examples = examples.sort_by("text_hash")
    columns = ("text", "toxic", "weight", "fold", "n_labelled")
    texts, is_toxic, weights, folds, n_labelled = (
        examples[name].to_numpy() for name in columns
    )
    is_train = folds != examples["left_out"][0].as_py()
    dictionaries = train_dictionaries(
        texts[is_train], is_toxic[is_train], weights[is_train], config.cover
    )
    comparer = WindowComparer(dictionaries, config.window_bytes)
    sample_weights = (
        weights * n_labelled / np.where(is_toxic, is_toxic.sum(), (~is_toxic).sum())
    )
    savings = pa.array(map(comparer.savings, texts[~is_train]), pa.list_(pa.int64()))
    out_of_fold = pa.StructArray.from_arrays(
        [is_toxic[~is_train], sample_weights[~is_train], savings],
        ["label", "votes", "savings"],
    )
    row = {name: [content] for name, content in dictionaries._asdict().items()}
    row |= {
        "left_out": examples["left_out"][:1],
        "unseen": pa.ListArray.from_arrays([0, len(out_of_fold)], out_of_fold),
    }
    return pa.table(row)


def _calibrate(
    labels: Sequence[bool], weights: Sequence[float], savings: Sequence[list[int]]
) -> tuple:
    """Fit the log ratios and the logistic regression intercept and slope on out-of-fold savings."""
    is_toxic, weights, n_windows = (
        np.array(labels),
        np.array(weights),
        list(map(len, savings)),
    )
    weights[is_toxic] *= min(weights[~is_toxic].sum() / weights[is_toxic].sum(), 1)
    weights /= weights.mean()
    bins = np.concatenate(savings).clip(0, _MAX_SAVING_BYTES)
    histograms = [
        np.bincount(bins, np.repeat(weights * mask, n_windows))
        for mask in (~is_toxic, is_toxic)
    ]
    p_non_toxic, p_toxic = (
        counts / counts.sum() + 1 / len(bins) for counts in histograms
    )
    log_ratios = np.maximum.accumulate(np.log(p_toxic / p_non_toxic))

    x = np.vander(
        np.arcsinh(
            [
                compute_log_likelihood_ratio(text_savings, log_ratios)
                for text_savings in savings
            ]
        ),
        2,
        increasing=True,
    )
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(x @ coefficients)
        hessian = x.T * (weights * probs * (1 - probs)) @ x + _L2_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, x.T @ (weights * (is_toxic - probs)) - _L2_PENALTY * coefficients
        )
        coefficients += step / max(np.abs(step).max(), 1)
    return tuple(log_ratios.tolist()), *coefficients.tolist()


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
