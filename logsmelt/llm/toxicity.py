"""Train a toxicity classifier on labelled documents and score texts, using the model in `subwords`.

Toxic texts differ from clean ones by only a word or two per hundred, so a model with access to every n-gram would
overfit. Spark therefore first counts n-grams by class, and only clearly discriminative ones get an embedding. This
feature selection also makes the training data small enough to fit in memory, and the model to ship with each task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    least,
    log,
    xxhash64,
    zeroifnull,
)

from logsmelt.llm.batches import slice_batches
from logsmelt.llm.rows import bounded_sample, sanitize_utf8_text, make_arrow_udf
from logsmelt.llm.subwords import (
    BUCKET_BITS,
    Bags,
    SubwordModel,
    Subwords,
    TrainingConfig,
    build_bucket_index,
)
from logsmelt.sources.scratch import ScratchSpace

THRESHOLD = 0.3
MAX_DOCS_PER_CLASS = 20_000

# An n-gram is discriminative if it is this many times as frequent in one class and passes a G-test at p < 0.001.
_MIN_LIFT, _MIN_G_STATISTIC = 5, 10.83


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_class: int = MAX_DOCS_PER_CLASS,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`), using the full text as the only input.

    At most `max_docs_per_class` ids per class are sampled by hash, then reweighted to the original class proportions.
    Texts are deduplicated per label. Null labels and null ids are ignored. With no labels, every score is 0.5.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    class_totals = valid_labels.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    clean_sample, toxic_sample = (
        bounded_sample(
            valid_labels.filter(col("toxic") == label), total, max_docs_per_class
        )
        for label, total in enumerate(class_totals)
    )
    with ScratchSpace() as scratch:
        sampled_docs = docs.select("doc_id", sanitize_utf8_text()).join(
            broadcast(clean_sample.union(toxic_sample)), "doc_id"
        )
        examples = scratch.store(sampled_docs.select("text", "toxic").distinct())
        counts = examples.mapInArrow(
            _count_ngrams, "bucket long, clean long, toxic long"
        )
        counts = scratch.store(
            counts.groupBy("bucket").agg(
                *[F.sum(name).alias(name) for name in ("clean", "toxic")]
            )
        )
        buckets = _select_discriminative_buckets(counts)
        keyed = examples.withColumn("key", xxhash64("text", "toxic"))
        table = keyed.mapInArrow(
            partial(_build_ngram_bags, buckets),
            "key long, toxic int, rows array<int>, weights array<float>",
        )
        table = table.toArrow().sort_by("key")
    entries = [
        pc.list_parent_indices(table["rows"]),
        pc.list_flatten(table["rows"]),
        pc.list_flatten(table["weights"]),
    ]
    bags = Bags(len(table), *(column.to_numpy() for column in entries))
    class_weights = np.maximum(np.array(class_totals) / max_docs_per_class, 1)
    return SubwordModel.train(
        buckets,
        bags,
        table["toxic"].to_numpy(),
        class_weights / class_weights.min(),
        config,
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (the probability that the full text is toxic) and `predicted` (1 if `score` >= `threshold`).

    Rows are scored independently, without a shuffle. Null and empty texts get the same score as a text with no known
    n-grams.
    """
    scored = docs.withColumn(
        "score", make_arrow_udf("double", _score_texts, model)(sanitize_utf8_text())
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by bucket and class. Each word counts once per text, so no single text dominates."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in slice_batches(batches):
        subwords = Subwords(batch["text"])
        labels = batch["toxic"].to_numpy()[subwords.texts]
        for label, bucket_counts in enumerate(counts):
            doc_frequencies = np.bincount(
                subwords.words[labels == label], minlength=subwords.n_words
            )
            np.add.at(bucket_counts, subwords.buckets, doc_frequencies[subwords.owners])
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "clean": counts[0, seen_buckets],
            "toxic": counts[1, seen_buckets],
        }
    )


def _select_discriminative_buckets(counts: DataFrame) -> np.ndarray:
    """Return the buckets that pass the lift and G-test thresholds: at most 2^`BUCKET_BITS` for any vocabulary size."""
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not (total_clean and total_toxic):
        return np.zeros(0, np.int64)
    priors = {
        "clean": total_clean / (total_clean + total_toxic),
        "toxic": total_toxic / (total_clean + total_toxic),
    }

    def compute_g_term(name: str) -> Column:
        return zeroifnull(
            2
            * col(name)
            * log(col(name) / ((col("clean") + col("toxic")) * priors[name]))
        )

    g_statistic = compute_g_term("clean") + compute_g_term("toxic")
    rates = [col(name) / prior + 2 for name, prior in priors.items()]
    selected = counts.filter(
        (g_statistic > _MIN_G_STATISTIC)
        & (greatest(*rates) >= _MIN_LIFT * least(*rates))
    )
    return np.sort(selected.select("bucket").toArrow()["bucket"].to_numpy())


def _build_ngram_bags(
    buckets: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bucket_index = build_bucket_index(buckets)
    for batch in slice_batches(batches):
        bags = Subwords(batch["text"]).bags(bucket_index)
        offsets = np.searchsorted(bags.texts, np.arange(len(batch) + 1))
        columns = {
            "rows": bags.rows.astype(np.int32),
            "weights": bags.weights.astype(np.float32),
        }
        columns = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in columns.items()
        }
        yield pa.record_batch({"key": batch["key"], "toxic": batch["toxic"], **columns})


def _score_texts(model: SubwordModel, texts: pa.Array) -> pa.Array:
    bucket_index = build_bucket_index(model.buckets)
    batches = slice_batches([pa.record_batch({"text": texts})])
    return pa.array(
        np.concatenate(
            [
                model.probabilities(Subwords(batch["text"]).bags(bucket_index))
                for batch in batches
            ]
        )
    )
