"""Text preprocessing, feature extraction and data augmentation for the news and the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tickerloom.functions.draws import DEFAULT_SEED, random_key
from tickerloom.plans.labels import training_articles
from tickerloom.plans.marts import stg_market_news
from tickerloom.runtime import ensure_parallelism
from tickerloom.sentiment import augment, terms
from tickerloom.sentiment.features import (
    HANDCRAFTED_FEATURES,
    with_handcrafted_features,
)
from tickerloom.sentiment.lexicon import SERVING_LEXICON, TRAINING_LEXICON, Lexicon
from tickerloom.sentiment.space import assign_single_split
from tickerloom.sentiment.text import (
    PREPARED_COLUMNS,
    prepare_text,
    with_masked_text,
    with_plain_text,
)
from tickerloom.sources.schemas import LABELS_TABLE
from tickerloom.sources.tables import read_raw_table

# Features whose per-class means show whether the lexicon separates the classes.
KEYWORD_FEATURES = (
    "pos_c",
    "neg_c",
    "neu_c",
    "strong_pos",
    "strong_neg",
    "net_sentiment",
)


def _load_news_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg_market_news(spark, data_dir).filter(col("article_id").isNotNull())


def _load_prepared_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text(
        ensure_parallelism(_load_news_with_ids(spark, data_dir), "article_id")
    )


def preprocess_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's lowercased text without its ticker prefix, both plain and with numbers masked."""
    return _load_prepared_news(spark, data_dir).select("article_id", *PREPARED_COLUMNS)


def sentiment_keyword_counts(
    spark: SparkSession, data_dir: str, lexicon: Lexicon = TRAINING_LEXICON
) -> DataFrame:
    """Count the positive, negative and neutral keywords in each article."""
    features_df = with_handcrafted_features(
        _load_prepared_news(spark, data_dir), lexicon
    )
    return features_df.select("article_id", "pos_c", "neg_c", "neu_c")


def hand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 18 handcrafted features for each labelled article using the training lexicon."""
    prepared_df = prepare_text(
        ensure_parallelism(read_raw_table(spark, data_dir, LABELS_TABLE))
    )
    return with_handcrafted_features(prepared_df).select(
        "article_id", *HANDCRAFTED_FEATURES
    )


def hand_features_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the handcrafted features for all news using the serving lexicon and no volatility data."""
    return with_handcrafted_features(
        _load_prepared_news(spark, data_dir), SERVING_LEXICON
    ).select("article_id", *HANDCRAFTED_FEATURES)


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each keyword feature per class."""
    features_df = with_handcrafted_features(
        prepare_text(ensure_parallelism(training_articles(spark, data_dir)))
    )
    mean_exprs = [avg(name).alias(name) for name in KEYWORD_FEATURES]
    return features_df.groupBy("label").agg(count("*").alias("row_count"), *mean_exprs)


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the n-grams in each article's title and summary."""
    return terms.count_terms(terms.with_terms(_load_prepared_news(spark, data_dir)))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the title and summary vocabularies and their IDF weights on the training set."""
    training_df = training_articles(spark, data_dir)
    documents_df = assign_single_split(
        terms.with_tokens(prepare_text(ensure_parallelism(training_df)))
    )
    return terms.fit_vocabularies(documents_df, [training_df.count()]).drop("split")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sparse TF-IDF vectors for each article using the training set vocabularies."""
    return terms.weigh_terms(
        terms.with_tokens(_load_prepared_news(spark, data_dir)),
        fit_vocabulary(spark, data_dir),
    )


def _augment_articles(
    articles_df: DataFrame, text_column: str, operation: augment.Operation, seed: int
) -> DataFrame:
    originals_df = articles_df.select("article_id", col(text_column).alias("original"))
    return operation(originals_df, "original", random_key(seed, col("article_id")))


def synonym_swap(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each article's text by randomly replacing finance terms with synonyms."""
    return _augment_articles(
        _load_prepared_news(spark, data_dir), "full_raw", augment.swap_synonyms, seed
    )


def random_deletion(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each article's text by randomly deleting words."""
    return _augment_articles(
        _load_prepared_news(spark, data_dir), "full_raw", augment.delete_words, seed
    )


def number_perturb(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each title by scaling its numbers by a random factor close to 1."""
    return _augment_articles(
        with_plain_text(_load_news_with_ids(spark, data_dir)),
        "title_content",
        augment.perturb_numbers,
        seed,
    )


def title_prefix_vary(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment each title by randomly moving or dropping its ticker prefix."""
    return _augment_articles(
        _load_news_with_ids(spark, data_dir), "title", augment.vary_prefix, seed
    )


def augment_by_class(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Augment the training set with four variants of each positive article and two of each negative one."""
    augmented_df = augment.augment(
        with_plain_text(ensure_parallelism(training_articles(spark, data_dir))),
        seed=seed,
    )
    text_columns = (
        "title",
        "title_content",
        "summary_clean",
        "title_clean",
        "summary_norm",
    )
    return with_masked_text(augmented_df).select(
        "article_id", "copy", "label", "volatility_level", *text_columns
    )
