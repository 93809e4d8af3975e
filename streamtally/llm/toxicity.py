"""Train a toxicity classifier on labelled documents and score a corpus with it."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import doc_id_as_long, select_texts
from streamtally.llm.tasks import (
    Batches,
    map_batches,
    map_batches_with_passthrough,
    rebatch_by_size,
    with_columns,
)
from streamtally.llm.toxicity_model import ToxicityModel, TrainingConfig
from streamtally.workspace import cached

SAMPLE_DOCUMENTS = 3000
SAMPLE_BYTES = 10 * 1024 * 1024
TOXICITY_THRESHOLD = 0.5


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model to the documents that have a ``toxic`` label of 0 or 1 in ``labels``.

    Whole texts are sampled by id hash, up to ``sample_documents`` and ``sample_bytes`` per class.
    A single task fits the model, weighting the sample to match the original class sizes. Training
    is deterministic and uses only the text as input.

    Each id counts once and is toxic if any of its labels is. Rows with a null id or label are
    excluded, as are ids that map to multiple distinct texts. Without examples of both classes the
    model predicts a constant score, which is near 0 unless all examples were toxic.
    """

    def fit(batches: Batches) -> Batches:
        table = pa.Table.from_batches(batches).sort_by("doc_id")
        is_toxic = table["is_toxic"].to_numpy()
        weights = table["share"].to_numpy()
        model = ToxicityModel.fit(
            table["text"].combine_chunks(), is_toxic, weights, config
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    sample = sample_labelled_documents(docs, labels, sample_documents, sample_bytes)
    if sample is None:
        return ToxicityModel.fit(pa.array([]), np.zeros(0, bool), np.zeros(0), config)
    ((pickled_model,),) = map_batches(
        sample.repartition(1), fit, "model binary"
    ).collect()
    return pickle.loads(pickled_model)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_documents: int, sample_bytes: int
) -> DataFrame | None:
    """Return a stratified sample of ``(doc_id, text, is_toxic, share)``, or None if it is empty.

    ``share`` is the sample weight: the number of documents the row represents.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy(doc_id_as_long().alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
    )
    texts = select_texts(docs)
    doc_stats = texts.groupBy("doc_id").agg(
        F.max(F.octet_length("text")).alias("size"),
        (F.min(F.xxhash64("text")) == F.max(F.xxhash64("text"))).alias("is_one_text"),
    )
    eligible_df = doc_stats.where(
        F.col("is_one_text") & (F.col("size") <= sample_bytes)
    )
    sampled_rows = []
    with cached(eligible_df.join(doc_labels, "doc_id")) as labelled_df:
        for is_toxic, class_size in labelled_df.groupBy("is_toxic").count().collect():
            class_df = labelled_df.where(F.col("is_toxic") == is_toxic)
            rows = class_df.orderBy(F.xxhash64("doc_id")).take(sample_documents)
            n_sampled = int(
                np.searchsorted(
                    np.cumsum([r.size for r in rows]), sample_bytes, "right"
                )
            )
            sampled_rows += [
                (row.doc_id, is_toxic, class_size / n_sampled)
                for row in rows[:n_sampled]
            ]

    if not sampled_rows:
        return None
    table = pa.table(
        list(map(list, zip(*sampled_rows))), names=["doc_id", "is_toxic", "share"]
    )
    return texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(table)), "doc_id"
    ).distinct()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and ``worst_word``, the start of the most toxic window.

    Every window is scored regardless of text length, and null text is treated as empty. Rows are
    processed independently, regardless of id, without a shuffle. The two columns overwrite input
    columns of the same names, and empty input produces empty output.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            scores, window_starts = model.score(batch["text"])
            yield with_columns(batch, score=scores, worst_word=window_starts)

    input_df = docs.drop("score", "worst_word")
    return map_batches_with_passthrough(
        input_df, score_batches, score="double", worst_word="bigint"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""

    def filter_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            yield batch.filter(model.score(batch["text"])[0] < threshold)

    return map_batches_with_passthrough(docs, filter_batches)
