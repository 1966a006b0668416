"""End-to-end daily warehouse refresh."""

from datetime import datetime

from pyspark.sql import DataFrame

from tickerloom.sentiment.model import SentimentModel
from tickerloom.sentiment.scoring import append_new_scores
from tickerloom.sources.releases import Release
from tickerloom.sources.score_table import read_scores, score_table_in
from tickerloom.warehouse.ingest import ingest_replies
from tickerloom.warehouse.marts import NEWS_MART, build_facts, build_wide_mart


def refresh_warehouse(
    responses: DataFrame, warehouse_path: str, model_path: str, run_time: datetime
) -> DataFrame:
    """Ingest ``responses``, rebuild the fact tables, score new articles and publish the wide table.

    Scoring runs before the wide table is built and all four marts are published together, so readers see new articles
    and their scores at the same time. If interrupted, rerun the whole job. Returns the wide table as read from storage.
    """
    spark = responses.sparkSession
    model = SentimentModel.load(spark, model_path)
    score_table = score_table_in(warehouse_path)

    ingest_replies(responses, warehouse_path)
    release = Release(spark, warehouse_path)
    facts = build_facts(spark, warehouse_path, release)
    append_new_scores(facts[NEWS_MART], model, score_table, run_time)
    wide = build_wide_mart(facts, read_scores(spark, score_table), release)
    release.commit()
    return wide
