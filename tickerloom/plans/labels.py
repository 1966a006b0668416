"""Generate, export, import and evaluate sentiment labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from tickerloom.functions.scores import CLASSES, normalize_label
from tickerloom.learning.folds import assign_folds
from tickerloom.learning.metrics import score_report
from tickerloom.operators.calls import UNTHROTTLED, Pace
from tickerloom.plans.marts import analytics_wide, scored_news, stg_market_news
from tickerloom.runtime import materialize, new_scratch_path
from tickerloom.sentiment import labelling, labels
from tickerloom.sentiment.labelling import LanguageModel
from tickerloom.sources.labels_csv import read_labels, write_labels
from tickerloom.sources.schemas import LABELS_TABLE, PRICES, SCORES_TABLE
from tickerloom.sources.tables import read_raw_table
from tickerloom.warehouse.marts import (
    WIDE_COLUMNS,
    build_price_fact,
    with_market_reaction,
)
from tickerloom.warehouse.staging import stage_prices


def _resolve_rate_limit(model: LanguageModel | None, rate_limit: Pace | None) -> Pace:
    """Return ``rate_limit`` if given. Otherwise throttle caller-supplied models; offline models need no limit."""
    return rate_limit or (Pace() if model else UNTHROTTLED)


def labelling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 wide-table rows for labelling, drawn from all articles.

    Articles are sampled first, so prices only need to be staged for at most 200 tickers.
    """
    sample_df = materialize(
        labelling.sample_for_labelling(scored_news(spark, data_dir)), "sample"
    )
    prices_df = read_raw_table(spark, data_dir, PRICES).join(
        broadcast(sample_df.select("ticker")), "ticker", "left_semi"
    )
    return with_market_reaction(
        sample_df, build_price_fact(stage_prices(prices_df))
    ).select("position", *WIDE_COLUMNS)


def label_articles(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | None = None,
    csv_path: str | None = None,
    rate_limit: Pace | None = None,
    journal_path: str | None = None,
) -> DataFrame:
    """Label every article with ``model`` (an offline model by default) and write the training CSV."""
    labelled_df = labelling.label_with_model(
        analytics_wide(spark, data_dir),
        model or labelling.offline_labeller,
        csv_path or new_scratch_path(spark, "labels"),
        _resolve_rate_limit(model, rate_limit),
        journal=journal_path,
    )
    return labelled_df.select("article_id", "prompt", "label", "failed")


def backfill_summaries(
    spark: SparkSession,
    data_dir: str,
    model: LanguageModel | None = None,
    rate_limit: Pace | None = None,
    journal_path: str | None = None,
) -> DataFrame:
    """Backfill blank article summaries with ``model`` (an offline model by default)."""
    articles_df = stg_market_news(spark, data_dir).select(
        "article_id", "title", "summary"
    )
    return labelling.fill_summaries(
        articles_df,
        model or labelling.offline_summarizer,
        _resolve_rate_limit(model, rate_limit),
        journal_path,
    )


def export_labels(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> str:
    """Write the labelled articles as CSV and return its path."""
    csv_path = csv_path or new_scratch_path(spark, "labels")
    write_labels(read_raw_table(spark, data_dir, LABELS_TABLE), csv_path)
    return csv_path


def labels_csv_roundtrip(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Export the labelled articles to CSV and read them back."""
    return read_labels(spark, export_labels(spark, data_dir, csv_path))


def training_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that have a valid label."""
    return labels.filter_valid_labels(read_raw_table(spark, data_dir, LABELS_TABLE))


def clean_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles with a valid label, adding a class index and a balanced class weight."""
    training_df = training_articles(spark, data_dir).drop("ticker")
    return labels.with_class_weights(training_df, labels.count_by_class(training_df))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training set's class counts, majority-class baseline and underrepresented classes."""
    return labels.summarize_class_balance(training_articles(spark, data_dir))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training set into five stratified folds, repeated ten times with different shuffles."""
    return assign_folds(training_articles(spark, data_dir), "article_id", "label")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored sentiment against the training labels. A missing score counts as neutral."""
    joined_df = training_articles(spark, data_dir).join(
        read_raw_table(spark, data_dir, SCORES_TABLE), "article_id", "left"
    )
    return score_report(
        joined_df.withColumn("predicted", normalize_label(col("sentiment_label"))),
        CLASSES,
    )
