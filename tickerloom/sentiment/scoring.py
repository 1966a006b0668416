"""Incremental, idempotent sentiment scoring of new articles."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.functions.scores import CLASSES, format_score
from tickerloom.runtime import Workspace, materialize, ensure_parallelism
from tickerloom.sentiment.model import PROBABILITY_COLUMNS, SentimentModel
from tickerloom.sources.score_table import append_scores, open_for_append, unscored


def score_articles(
    articles_df: DataFrame, model: SentimentModel, run_time: datetime
) -> DataFrame:
    """Return score table rows for the articles. New articles have no trading day yet, so volatility defaults to low."""
    probabilities = dict(zip(CLASSES, map(col, PROBABILITY_COLUMNS)))
    return model.predict(articles_df.select("article_id", "title", "summary")).select(
        "article_id",
        col("predicted").alias("sentiment_label"),
        format_score(probabilities).alias("sentiment_score"),
        timestamp_ntz_literal(run_time).alias("calculated_at"),
    )


def append_new_scores(
    articles_df: DataFrame,
    model: SentimentModel,
    score_table: str,
    run_time: datetime,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Score the staged articles missing from ``score_table``, append the new rows and return them.

    Existing rows are never updated. Appends are atomic, so a rerun does not create duplicates.
    If ``workspace`` is given, the returned DataFrame is only valid until the workspace exits.
    """
    unscored_df = unscored(
        articles_df, open_for_append(articles_df.sparkSession, score_table)
    )
    materializer = workspace.materialize if workspace else materialize
    new_scores_df = materializer(
        score_articles(ensure_parallelism(unscored_df), model, run_time), "scores"
    )
    if not new_scores_df.isEmpty():
        append_scores(new_scores_df, score_table)
    return new_scores_df


def run_scoring(
    articles_df: DataFrame, model_path: str, score_table: str, run_time: datetime
) -> DataFrame:
    """Run ``append_new_scores`` with the model saved at ``model_path``. Nothing is written if the model is missing."""
    return append_new_scores(
        articles_df,
        SentimentModel.load(articles_df.sparkSession, model_path),
        score_table,
        run_time,
    )
