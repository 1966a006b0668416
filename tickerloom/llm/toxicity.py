"""Toxicity classification with weak supervision.

1. Labelling functions (word lists and patterns) vote on every text. Some are supplied; others are induced from any
   available labels.
2. A generative label model estimates their accuracies and correlations from the votes across the whole corpus.
3. Its posterior labels train a logistic classifier on words and stems, which generalizes beyond the word lists.

Only the texts in two bounded samples are shuffled, and scoring takes a single pass.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    when,
)

from tickerloom.llm.batches import SparseMatrix, split_batches
from tickerloom.llm.cues import cue_densities, select_discriminative_cues
from tickerloom.llm.expressions import document_id, valid_utf8
from tickerloom.llm.label_model import LabelModel, fit_label_model
from tickerloom.llm.training import fit_logistic, stratified_sample, with_features
from tickerloom.llm.voters import (
    DEFAULT_LABELLING_FUNCTIONS,
    LabellingFunction,
    induce_labelling_functions,
    tune_thresholds,
    compute_match_densities,
)
from tickerloom.runtime import Workspace, get_parallelism

EXAMPLES_PER_CLASS = 3000
EXAMPLES_PER_TASK = 20_000
MAX_DENSITY = 3.0
L1_PENALTY = 1e-5
# The label model is fitted on every distinct vote pattern, and n labelling functions can produce up to 2**n of them.
MAX_LABELLING_FUNCTIONS = 20
TOXICITY_THRESHOLD = 0.5


def _extract_features(
    texts: pa.Array, cues: Sequence[str], max_density: float
) -> SparseMatrix:
    densities = cue_densities(texts, cues)
    return replace(densities, values=np.minimum(densities.values, max_density))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``cues``, with the labelling functions and label model used to train it."""

    cues: list[str]
    coefficients: np.ndarray
    intercept: float
    voters: list[LabellingFunction]
    label_model: LabelModel
    max_density: float = MAX_DENSITY

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts score the same as texts with no cues."""
        cues = self.cues
        coefficients = self.coefficients
        intercept = self.intercept
        max_density = self.max_density

        def score_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in split_batches(
                pa.record_batch({"text": texts}) for texts in arrays
            ):
                margins = (
                    _extract_features(batch["text"], cues, max_density) @ coefficients
                    + intercept
                )
                yield pa.array(np.exp(-np.logaddexp(0, -margins)))

        return arrow_udf(score_batches, "double")(make_valid_utf8(text.cast("string")))


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, examples_per_class: int, workspace: Workspace
) -> DataFrame:
    """Materialize the texts for a bounded stratified sample of ``labels``, whose ``toxic`` column is a probability.

    ``sign`` is a text's weighted evidence for toxicity minus the evidence against, normalized by the weight of one
    sampled toxic text.
    """
    is_toxic = col("toxic") >= TOXICITY_THRESHOLD
    sampled = workspace.materialize(
        stratified_sample(labels, is_toxic, examples_per_class)[0].distinct(),
        "drawn-labels",
    )
    toxic_weight = sampled.filter(is_toxic).select(F.max("weight")).first()[0] or 1.0
    signed_weight = (2 * col("toxic") - 1) * col("weight") / toxic_weight
    examples = (
        texts.join(broadcast(sampled), "doc_id")
        .distinct()
        .withColumn("sign", signed_weight)
    )
    return workspace.materialize(
        examples.repartition(get_parallelism(texts.sparkSession)), "toxicity-sample"
    )


def _apply_labelling_functions(
    texts: DataFrame, functions: Sequence[LabellingFunction]
) -> DataFrame:
    """Return each text's vote ``pattern``, a bitmask with one bit per labelling function."""
    thresholds = np.array([function.threshold for function in functions])

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            patterns = (
                compute_match_densities(batch["text"], functions) >= thresholds
            ) @ (1 << np.arange(len(functions)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "pattern": patterns})

    return texts.mapInArrow(compute_votes, "doc_id long, pattern long")


def _infer_posterior_labels(
    votes: DataFrame, labels: DataFrame, n_functions: int
) -> tuple[LabelModel, DataFrame]:
    label_sums = [
        F.sum(prob).alias(name)
        for name, prob in (("clean", 1 - col("toxic")), ("toxic", col("toxic")))
    ]
    stats = (
        votes.join(labels, "doc_id", "left")
        .groupBy("pattern")
        .agg(count("*").alias("count"), *label_sums)
    )
    patterns, counts, *label_counts = (
        column.to_numpy() for column in stats.fillna(0).toArrow().sort_by("pattern")
    )
    vote_matrix = patterns[:, None] >> np.arange(n_functions) & 1
    model = fit_label_model(vote_matrix, counts, np.stack(label_counts))
    posteriors = votes.sparkSession.createDataFrame(
        pa.table({"pattern": patterns, "toxic": model.posterior(vote_matrix)})
    )
    return (
        model,
        votes.join(broadcast(posteriors), "pattern").select("doc_id", "toxic").dropna(),
    )


def _fit_classifier(
    sample: DataFrame, max_density: float, reg_param: float, workspace: Workspace
) -> tuple[list[str], np.ndarray, float] | None:
    """Fit a logistic regression on soft labels, including each text once per class, weighted by its posterior.

    L1 regularization zeroes out uninformative cues, which are dropped from the result.
    """
    cues = select_discriminative_cues(sample)
    if not cues:
        return None
    examples = with_features(
        sample, lambda texts: _extract_features(texts, cues, max_density)
    )
    examples = workspace.materialize(examples, "toxicity-examples")
    class_prob = when(col("class") == 1, col("toxic")).otherwise(1 - col("toxic"))
    weighted_examples = (
        examples.coalesce(examples.count() // EXAMPLES_PER_TASK + 1)
        .withColumn("class", explode(lit([0, 1])))
        .withColumn("weight", col("weight") * class_prob)
    )
    params = {
        "regParam": reg_param,
        "elasticNetParam": 0.5,
        "standardization": False,
        "maxIter": 100,
        "tol": 1e-4,
    }
    coefficients, intercept = fit_logistic(
        weighted_examples, col("class"), weightCol="weight", **params
    )
    nonzero = np.flatnonzero(coefficients)
    return [cues[index] for index in nonzero], coefficients[nonzero], intercept


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labelling_functions: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    max_density: float = MAX_DENSITY,
    reg_param: float = L1_PENALTY,
) -> ToxicityModel:
    """Fit a toxicity model on ``documents``, with optional ``labels`` (``doc_id``, ``toxic``) for any subset of them.

    The word lists and the classifier are each fitted on a random sample of about ``examples_per_class`` full texts per
    class; the votes and the label model cover every text. Label rows containing a null are ignored, and multiple labels
    for one id are averaged. With no evidence of toxicity, as with empty input, the model scores every text 0.

    Every cue with enough support in the samples is a candidate feature. Densities are clipped at ``max_density`` to
    limit the influence of a single repeated word, and ``reg_param`` is the elastic net regularization strength.
    """
    texts = documents.select(document_id(), valid_utf8())
    labels = texts.limit(0).withColumn("toxic", lit(0)) if labels is None else labels
    labels = (
        labels.groupBy(document_id())
        .agg(avg(col("toxic").cast("double")).alias("toxic"))
        .dropna()
    )
    with Workspace(documents.sparkSession) as workspace:
        labels = workspace.materialize(
            labels.join(texts, "doc_id", "left_semi"), "toxicity-labels"
        )
        labelled_sample = _sample_labelled_texts(
            texts, labels, examples_per_class, workspace
        )
        labelling_functions = [
            *labelling_functions,
            *induce_labelling_functions(labelled_sample),
        ]
        if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
            raise ValueError(
                f"There must be 1 to {MAX_LABELLING_FUNCTIONS} voters, the induced ones included."
            )
        labelling_functions = tune_thresholds(labelled_sample, labelling_functions)

        votes = workspace.materialize(
            _apply_labelling_functions(texts, labelling_functions), "votes"
        )
        label_model, posteriors = _infer_posterior_labels(
            votes, labels, len(labelling_functions)
        )
        training_sample = _sample_labelled_texts(
            texts, posteriors, examples_per_class, workspace
        )
        classifier = _fit_classifier(training_sample, max_density, reg_param, workspace)
    return ToxicityModel(
        *(classifier or ([], np.zeros(0), -np.inf)),
        labelling_functions,
        label_model,
        max_density,
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) for every row.

    Each score depends only on that row's full text. Null and empty texts, duplicate rows and rows with a null id are
    all scored. Empty input returns no rows.
    """
    scored = documents.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, preserving all columns."""
    return documents.filter(model.score(col("text")) < TOXICITY_THRESHOLD)
