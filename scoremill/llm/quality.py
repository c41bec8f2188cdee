"""Score text quality with a weighted k-nearest-neighbour classifier in a latent semantic space."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, expr, xxhash64

from scoremill.llm.text_terms import NUM_TERMS, term_frequencies
from scoremill.llm.texts import iter_text_chunks, column, map_texts, text_or_empty
from scoremill.sources.scratch import removing_staged, stage_as_parquet

_TEXTS_PER_BLOCK = 256
# Weights are cosine similarity to this power, so a few close neighbours outweigh many distant ones.
_WEIGHT_SHARPNESS = 4


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN model holding the PCA mean and components and the labelled texts' unit embeddings."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    @removing_staged()
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 8192,
        dimensions: int = 48,
        neighbours: int = 15,
    ) -> "QualityClassifier":
        """Fit on a hash-based sample of at most ``max_examples`` documents labelled 0 or 1.

        Null ids, other label values and labels with no matching document are ignored. An id with
        multiple labels uses their mean, and one with multiple texts uses the lexicographic maximum.
        The components are the leading singular vectors of the sample's centred term matrix.
        """
        doc_id = column(id_column).alias("doc_id")
        targets = labels.select(
            doc_id, column(label_column).cast("double").alias("label")
        )
        targets = (
            targets.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("label").alias("label"))
        )
        matched = targets.join(documents.select(doc_id).distinct(), "doc_id")
        sample = matched.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        texts = documents.select(doc_id, text_or_empty(text_column).alias("text"))
        texts = texts.join(broadcast(sample), "doc_id").groupBy("doc_id", "label")
        examples = map_texts(
            texts.agg(F.max("text").alias("text")),
            lambda texts: {"terms": _to_list_array(term_frequencies(texts))},
            "terms array<float>",
            keep=["doc_id", "label"],
        )
        examples = stage_as_parquet(examples, "labelled-terms")
        mean, components = _fit_pca(examples.select("terms"), dimensions)

        def embed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = _project_and_normalize(
                    _to_matrix(batch["terms"], NUM_TERMS), mean, components
                )
                yield batch.set_column(
                    2, "terms", _to_list_array(vectors.astype(np.float32))
                )

        rows = examples.mapInArrow(embed, examples.schema).toArrow().sort_by("doc_id")
        vectors = _to_matrix(rows["terms"].combine_chunks(), components.shape[1])
        return cls(
            mean,
            components,
            vectors.astype(np.float64),
            rows["label"].to_numpy(),
            neighbours,
        )

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        keep: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return each row's ``score``: the similarity-weighted mean label of its nearest examples.

        The search is exhaustive and includes all ties with the k-th neighbour. Null is treated as
        empty text. A text with no similar examples gets the mean of all labels, or 0.5 if there are
        no labels. Texts are never truncated, duplicate rows get identical scores, and empty input
        gives empty output. Columns in ``keep`` are passed through unless a result column has the
        same name.
        """
        scorer = self._scoring(documents.sparkSession)

        def score_batch(texts: pa.Array) -> dict:
            return {"score": scorer(texts)}

        return map_texts(documents, score_batch, "score double", text_column, keep)

    def passing(
        self, documents: DataFrame, min_score: float, text_column: str = "text"
    ) -> DataFrame:
        """Return rows scoring at least ``min_score``, unchanged. Only the text leaves the JVM."""
        scorer = self._scoring(documents.sparkSession)

        @arrow_udf("double")
        def score_udf(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            return pa.array(np.concatenate([scorer(chunk["text"]) for chunk in chunks]))

        return documents.filter(score_udf(text_or_empty(text_column)) >= min_score)

    def _scoring(self, spark: SparkSession) -> Callable[[pa.Array], np.ndarray]:
        model_params = (
            self.centre,
            self.axes,
            self.vectors,
            self.labels,
            self.neighbours,
        )
        broadcast_model = spark.sparkContext.broadcast(model_params)

        def score_texts(texts: pa.Array) -> np.ndarray:
            mean, components, *knn_args = broadcast_model.value
            vectors = _project_and_normalize(term_frequencies(texts), mean, components)
            blocks = np.split(
                vectors, range(_TEXTS_PER_BLOCK, len(vectors), _TEXTS_PER_BLOCK)
            )
            return np.concatenate([predict_knn(block, *knn_args) for block in blocks])

        return score_texts


def predict_knn(
    queries: np.ndarray, examples: np.ndarray, labels: np.ndarray, k: int
) -> np.ndarray:
    """Return the weighted mean label of the ``k`` nearest examples for each unit query vector."""
    if not len(labels):
        return np.full(len(queries), 0.5)
    cosines = queries @ examples.T
    k = min(k, len(labels))
    kth_cosine = np.partition(cosines, -k, axis=1)[:, [-k]]
    query_idx, example_idx = np.divmod(
        np.flatnonzero(cosines >= kth_cosine - 1e-9), len(labels)
    )
    weights = cosines[query_idx, example_idx].clip(min=0) ** _WEIGHT_SHARPNESS
    total = np.bincount(query_idx, weights, len(queries))
    weighted_sum = np.bincount(query_idx, weights * labels[example_idx], len(queries))
    scores = np.divide(
        weighted_sum, total, out=np.full(len(queries), labels.mean()), where=total > 0
    )
    return scores.round(9)


def _fit_pca(terms: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the term means and top principal components, from a Gram matrix summed in Spark."""

    def compute_gram_matrices(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _to_matrix(batch["terms"], NUM_TERMS)
            # Append a column of ones so the same product also gives the column sums and row count.
            matrix = np.hstack([matrix, np.ones((len(matrix), 1))])
            rows = _to_list_array(matrix.T @ matrix)
            yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "row": rows})

    zeros = f"array_repeat(0D, {NUM_TERMS + 1})"
    add_arrays = "(a, b) -> zip_with(a, b, (x, y) -> x + y)"
    by_term = terms.mapInArrow(
        compute_gram_matrices, "term long, row array<double>"
    ).groupBy("term")
    rows = by_term.agg(
        expr(f"aggregate(collect_list(row), {zeros}, {add_arrays}) AS row")
    ).toArrow()
    if not len(rows):
        return np.zeros(NUM_TERMS), np.zeros((NUM_TERMS, dimensions))
    gram = _to_matrix(rows.sort_by("term")["row"].combine_chunks(), NUM_TERMS + 1)
    mean = gram[-1, :-1] / gram[-1, -1]
    eigenvalues, components = np.linalg.eigh(
        gram[:-1, :-1] / gram[-1, -1] - np.outer(mean, mean)
    )
    return mean, (components * (eigenvalues > 1e-9))[:, -dimensions:].copy()


def _project_and_normalize(
    terms: np.ndarray, mean: np.ndarray, components: np.ndarray
) -> np.ndarray:
    vectors = (terms - mean) @ components
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)
