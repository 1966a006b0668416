"""Streaming queries that apply an incremental batch job to each micro-batch."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.runtime import Workspace
from tickerloom.sentiment.model import SentimentModel
from tickerloom.sentiment.scoring import append_new_scores
from tickerloom.sources.keyed import KeyedTable
from tickerloom.streaming.arrivals import start_foreach_batch
from tickerloom.warehouse.ingest import ingest_replies
from tickerloom.warehouse.staging import stage_news


def start_upserts(
    updates_df: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming rows into ``table``. Corrections apply to rows of any age; late stale versions are ignored."""
    return start_foreach_batch(updates_df, table.upsert, checkpoint, trigger_interval)


def start_ingest(
    replies_df: DataFrame,
    warehouse: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest incoming provider responses into the feed tables of ``warehouse``."""
    return start_foreach_batch(
        replies_df,
        lambda batch_df: ingest_replies(batch_df, warehouse),
        checkpoint,
        trigger_interval,
    )


def start_scoring(
    news_df: DataFrame,
    model_path: str,
    score_table: str,
    checkpoint: str,
    run_time: datetime | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score each article in the first micro-batch of raw news that contains it; later edits aren't rescored.

    Scores are timestamped with ``run_time``, which defaults to the processing time of their batch.
    """
    model = SentimentModel.load(news_df.sparkSession, model_path)

    def score_batch(batch_df: DataFrame) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            append_new_scores(
                stage_news(batch_df),
                model,
                score_table,
                run_time or datetime.now(),
                workspace,
            )

    return start_foreach_batch(news_df, score_batch, checkpoint, trigger_interval)
