"""Toxicity scoring with a linear classifier on character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio and passed to a logistic regression, as in
Wang and Manning, "Baselines and Bigrams" (2012). Character n-grams need no language-specific
tokenizer and match a stem across its inflections.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.llm.arrays import update_hashes, is_run_start, text_chunk_slices
from tillbook.llm.frames import alias_columns, materialise, text_or_empty
from tillbook.llm.spans import to_list_array
from tillbook.sources import files

_NGRAM_SIZES = (3, 4, 5)
_FEATURE_BITS = 22
# Counts are normalised to a typical text length. Padding avoids extreme rates for very short texts.
_TYPICAL_CHARS, _PADDING_CHARS = 2000, 500
# Critical value of the likelihood-ratio statistic (G-test) at p = 0.0001.
_MIN_EVIDENCE = 15.1
_SMOOTHING = 2.0
_L2_PENALTY = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes, in ascending order, with their log-count ratios and weights."""

    features: list[int]
    ratios: list[float]
    weights: list[float]
    intercept: float


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Write the model to a new JSON file."""
    files.write_text_atomically(spark, path, json.dumps(asdict(model)))


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    """Read a model written by :func:`save_model`."""
    return ToxicityModel(**json.loads(files.read_text(spark, path)))


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and feature hash of every n-gram, and each text's normalised length."""
    normalised = [f" {' '.join(text.lower().split())} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in normalised])
    code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
    text_idx = np.repeat(np.arange(len(normalised)), lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    text_indices = []
    features = []
    for offset in range(max(_NGRAM_SIZES)):
        hashes = hashes[: len(code_points[offset:])]
        update_hashes(hashes, code_points[offset:])
        if offset + 1 in _NGRAM_SIZES:
            in_same_text = text_idx[: len(hashes)] == text_idx[offset:]
            text_indices.append(text_idx[offset:][in_same_text])
            features.append(hashes[in_same_text] >> (64 - _FEATURE_BITS))
    return (
        np.concatenate(text_indices),
        np.concatenate(features).view(np.int64),
        lengths,
    )


def _count_text_features(
    text_idx: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, feature) pairs and their counts."""
    pairs = np.sort(text_idx << _FEATURE_BITS | features)
    run_starts = np.flatnonzero(is_run_start(pairs))
    return *np.divmod(pairs[run_starts], 1 << _FEATURE_BITS), np.diff(
        run_starts, append=len(pairs)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in a partition that contain each feature."""
    counts = np.zeros((2, 1 << _FEATURE_BITS), np.int64)
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            text_idx, features, _ = _count_text_features(
                *_hash_ngrams(batch["text"][chunk])[:2]
            )
            labels = batch["label"][chunk].to_numpy()[text_idx]
            np.add.at(counts.reshape(-1), labels << _FEATURE_BITS | features, 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        dict(feature=seen, clean=counts[0, seen], toxic=counts[1, seen])
    )


def _select_features(examples: DataFrame, max_features: int) -> dict[int, float]:
    """Select the most significant features by G-test and return their log-count ratios."""
    counts = materialise(
        examples.mapInArrow(
            _count_document_frequencies, "feature bigint, clean bigint, toxic bigint"
        )
        .groupBy("feature")
        .agg(*alias_columns(clean=F.sum("clean"), toxic=F.sum("toxic")))
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return {}
    toxic_share = total_toxic / (total_toxic + total_clean)
    classes = [(F.col("toxic"), toxic_share), (F.col("clean"), 1 - toxic_share)]
    doc_freq = F.col("toxic") + F.col("clean")
    g_statistic = sum(
        2 * n * F.log(F.greatest(n, F.lit(1)) / (doc_freq * share))
        for n, share in classes
    )
    log_toxic, log_clean = (F.log(n / share + _SMOOTHING) for n, share in classes)
    significant = counts.where(g_statistic >= _MIN_EVIDENCE).orderBy(
        g_statistic.desc(), "feature"
    )
    return dict(
        sorted(
            significant.limit(max_features)
            .select("feature", log_toxic - log_clean)
            .collect()
        )
    )


def _iter_scaled_features(
    texts: pa.Array, model: ToxicityModel
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sparse model inputs per chunk as (row slice, text indices, column indices, values)."""
    feature_to_column = np.full(1 << _FEATURE_BITS, -1, np.int32)
    feature_to_column[model.features] = range(len(model.features))
    ratios = np.array(model.ratios)
    for chunk in text_chunk_slices(texts):
        text_idx, features, lengths = _hash_ngrams(texts[chunk])
        col_idx = feature_to_column[features]
        text_idx, col_idx, counts = _count_text_features(
            text_idx[col_idx >= 0], col_idx[col_idx >= 0]
        )
        rates = counts * _TYPICAL_CHARS / (lengths[text_idx] + _PADDING_CHARS)
        yield chunk, text_idx, col_idx, np.sqrt(rates) * ratios[col_idx]


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch], model: ToxicityModel, layout: pa.StructType
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, text_idx, col_idx, values in _iter_scaled_features(
            batch["text"], model
        ):
            num_rows = chunk.stop - chunk.start
            sparse_fields = dict(
                type=np.zeros(num_rows, np.int8),
                size=np.full(num_rows, len(model.features)),
                indices=to_list_array(col_idx, text_idx, num_rows),
                values=to_list_array(values, text_idx, num_rows),
            )
            vectors = pa.record_batch(sparse_fields).to_struct_array().cast(layout)
            yield pa.record_batch(dict(label=batch["label"][chunk], features=vectors))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labels: int = 200_000,
    max_features: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Train a model on the full text of the documents with a ``toxic`` value (1 or 0) in ``labels``.

    At most ``max_labels`` labels are sampled by a hash of their ``key``. This bounds the broadcast
    size, so unlabelled documents are never shuffled. The model keeps at most ``max_features``
    n-grams.

    Labels with a null key or value are ignored, and a key with conflicting labels counts as toxic.
    Examples are deduplicated by text and label, and null text is treated as empty. If a class is
    missing, the model predicts roughly the fraction of toxic examples, or 0.1 with no examples.
    """
    labels_by_key = labels.dropna(subset=[key, "toxic"]).groupBy(
        F.col(key).alias("key")
    )
    resolved_labels = labels_by_key.agg(
        F.max(F.col("toxic").cast("boolean")).cast("bigint").alias("label")
    )
    sampled_labels = resolved_labels.orderBy(F.xxhash64("key"), "key").limit(max_labels)
    texts = docs.select(*alias_columns(key=F.col(key), text=text_or_empty(text)))
    examples = materialise(
        texts.join(F.broadcast(sampled_labels), "key")
        .select("label", "text")
        .distinct()
    )

    num_examples, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    ratios = _select_features(examples, max_features)
    prior_log_odds = math.log((num_toxic + 0.1) / (num_examples - num_toxic + 0.9))
    model = ToxicityModel(list(ratios), list(ratios.values()), [], prior_log_odds)
    if not ratios:
        return model

    vectorise = partial(
        _build_feature_vectors, model=model, layout=to_arrow_type(VectorUDT.sqlType())
    )
    schema = StructType().add("label", "long").add("features", VectorUDT())
    regression = LogisticRegression(
        regParam=_L2_PENALTY / num_examples, standardization=False, tol=1e-5
    )
    fitted = regression.fit(materialise(examples.mapInArrow(vectorise, schema)))
    return replace(
        model,
        weights=fitted.coefficients.toArray().tolist(),
        intercept=fitted.intercept,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, rounded to six decimal places.

    The score depends only on the text, and null text is treated as empty. An existing ``score``
    column is overwritten and other columns pass through. Empty input produces empty output.
    """

    @F.arrow_udf("double")
    def predict_log_odds(texts: pa.Array) -> pa.Array:
        log_odds = np.full(len(texts), model.intercept)
        weights = np.array(model.weights)
        for chunk, text_idx, col_idx, values in _iter_scaled_features(texts, model):
            np.add.at(log_odds[chunk], text_idx, values * weights[col_idx])
        return pa.array(log_odds)

    score = 1 / (1 + F.exp(-predict_log_odds(text_or_empty(text))))
    return docs.withColumn("score", F.round(score, 6))
