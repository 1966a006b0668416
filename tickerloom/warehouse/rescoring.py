"""Retrain the sentiment model, backfill scores for all articles and archive the previous model's scores."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when

from tickerloom.runtime import Workspace, ensure_parallelism
from tickerloom.sentiment.augment import RECIPES
from tickerloom.sentiment.labels import filter_valid_labels
from tickerloom.sentiment.model import Preparation, SentimentModel, fit_model
from tickerloom.sentiment.scoring import score_articles
from tickerloom.sources.releases import Release
from tickerloom.sources.schemas import NEWS, PRICES
from tickerloom.sources.score_table import (
    RETIRED_SCORES,
    open_for_append,
    replace_scores,
    score_table_in,
)
from tickerloom.sources.tables import read_raw_table
from tickerloom.sources.versions import publish_table
from tickerloom.warehouse.marts import (
    NEWS_MART,
    PRICES_MART,
    build_wide_mart,
    build_price_fact,
)
from tickerloom.warehouse.staging import stage_news, stage_prices


def compare_scores(
    scores: DataFrame, previous_scores: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return each current score with its ``action``, previous label and whether rescoring ``changed`` the label."""
    previous_labels = previous_scores.select(
        "article_id",
        col("sentiment_label").alias("previous_label"),
        lit(True).alias("stored"),
    )
    article_ids = articles.select("article_id", lit(True).alias("present"))
    action = (
        when(col("present") & col("stored"), "rescored")
        .when(col("present"), "added")
        .otherwise("kept")
    )
    label_changed = (action == "rescored") & ~lower("previous_label").eqNullSafe(
        col("sentiment_label")
    )
    joined = scores.join(previous_labels, "article_id", "left").join(
        article_ids, "article_id", "left"
    )
    return joined.select(
        "article_id",
        action.alias("action"),
        "previous_label",
        *scores.columns[1:],
        label_changed.alias("changed"),
    )


def retrain_and_rescore(
    labelled_articles: DataFrame,
    augmentation_ratios: Mapping[str, int],
    model_path: str,
    warehouse_path: str,
    run_time: datetime,
    source_path: str | None = None,
) -> DataFrame:
    """Train and save a model, rescore all articles, republish the wide table and return the ``compare_scores`` result.

    ``augmentation_ratios`` maps each class to the number of variants per labelled article. Raw tables are read from
    ``source_path``, which defaults to ``warehouse_path``. No table is modified until the model is saved. The previous
    scores are archived as a version of ``RETIRED_SCORES``, scores with no matching article are carried over unchanged,
    and the score table is replaced atomically.
    """
    spark = labelled_articles.sparkSession
    score_table = score_table_in(warehouse_path)
    articles = stage_news(read_raw_table(spark, source_path or warehouse_path, NEWS))
    prices = build_price_fact(
        stage_prices(read_raw_table(spark, source_path or warehouse_path, PRICES))
    )
    recipes = {
        label: RECIPES[label]._replace(copies=copies)
        for label, copies in augmentation_ratios.items()
    }
    fit_model(
        filter_valid_labels(labelled_articles), preparation=Preparation(recipes=recipes)
    ).save(spark, model_path)
    model = SentimentModel.load(spark, model_path)

    previous_scores = publish_table(
        open_for_append(spark, score_table), f"{warehouse_path}/{RETIRED_SCORES}"
    )
    with Workspace(spark) as workspace:
        articles = workspace.materialize(articles, "articles")
        # Materialize the scores: a sorted write evaluates its input twice, first to sample range partition bounds.
        new_scores = score_articles(
            ensure_parallelism(articles.filter(col("article_id").isNotNull())),
            model,
            run_time,
        )
        new_scores = workspace.materialize(new_scores, "scores")
        scores = replace_scores(
            new_scores.unionByName(
                previous_scores.join(articles, "article_id", "left_anti")
            ),
            score_table,
        )
        release = Release(spark, warehouse_path)
        wide = build_wide_mart(
            {NEWS_MART: articles, PRICES_MART: prices}, scores, release
        )
    release.commit()
    return compare_scores(scores, previous_scores, wide)
