"""Individual stages of the sentiment model, and its training and scoring jobs."""

from datetime import datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    col,
    forall,
    greatest,
    inline,
    lit,
    sqrt,
)

from tickerloom.functions.draws import DEFAULT_SEED
from tickerloom.functions.scores import CLASSES
from tickerloom.learning.classifiers import fit_classifier
from tickerloom.learning.forest import RECALL, approximate_neighbours
from tickerloom.learning.linear import LOGISTIC, SVM, Learner, require_classes
from tickerloom.learning.metrics import macro_f1
from tickerloom.learning.smote import MAX_NEIGHBOURS, oversample
from tickerloom.plans.labels import export_labels, training_articles
from tickerloom.plans.marts import fact_daily_prices, fact_news
from tickerloom.runtime import (
    materialize,
    run_concurrently,
    new_scratch_path,
    ensure_parallelism,
)
from tickerloom.sentiment import space
from tickerloom.sentiment.augment import RATIOS
from tickerloom.sentiment.features import (
    DEFAULT_VOLATILITY,
    HANDCRAFTED_FEATURES,
    assemble_handcrafted_vector,
    with_handcrafted_features,
)
from tickerloom.sentiment.labels import (
    compute_class_weights,
    encode_label,
    count_by_class,
    normalize_label,
)
from tickerloom.sentiment.model import (
    PROBABILITY_COLUMNS,
    SentimentModel,
    Setting,
    fit_model,
    with_predictions,
)
from tickerloom.sentiment.scoring import run_scoring
from tickerloom.sentiment.terms import FIELDS, with_tokens
from tickerloom.sentiment.text import prepare_text
from tickerloom.sentiment.topics import fit_topics
from tickerloom.sentiment.training import train
from tickerloom.sentiment.validation import refitted_predictions
from tickerloom.sources.schemas import (
    EMBEDDINGS_TABLE,
    LABELS_TABLE,
    REPLIES_TABLE,
    SCORES_TABLE,
)
from tickerloom.sources.score_table import import_scores, score_table_in
from tickerloom.sources.tables import read_raw_table
from tickerloom.warehouse.ingest import import_history
from tickerloom.warehouse.marts import with_market_reaction
from tickerloom.warehouse.refresh import refresh_warehouse
from tickerloom.warehouse.rescoring import retrain_and_rescore

SCORING_TIME = datetime(2026, 6, 24)
REFRESH_TIME = datetime(2026, 6, 26)

EMBEDDING_SIZE = 64

# Tight enough that even the smallest probabilities of the handcrafted-feature model are accurate.
FIT_TOLERANCE = 1e-11

PREDICTION_COLUMNS = ("article_id", "label", "predicted", *PROBABILITY_COLUMNS)


def _build_handcrafted_vectors(
    labelled_df: DataFrame,
) -> tuple[DataFrame, space.Scaler]:
    """Return each article's handcrafted feature vector (``hand``) and a scaler fitted on rows with a valid label."""
    features_df = with_handcrafted_features(
        prepare_text(ensure_parallelism(labelled_df))
    )
    train_mask = array(normalize_label().isin(*CLASSES)).alias("trains")
    vectors_df = materialize(
        features_df.select(
            "article_id",
            "label",
            assemble_handcrafted_vector().alias("hand"),
            train_mask,
        ),
        "hand",
    )
    return vectors_df, space.fit_scalers(vectors_df)[0]


def _build_standardized_vectors(training_df: DataFrame) -> DataFrame:
    vectors_df, scaler = _build_handcrafted_vectors(training_df)
    return vectors_df.select(
        "article_id", "label", scaler.standardize(col("hand")).alias("vector")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each labelled article's handcrafted feature z-scores, fitting the scaler on training rows only."""
    vectors_df, scaler = _build_handcrafted_vectors(
        read_raw_table(spark, data_dir, LABELS_TABLE)
    )
    features = arrays_zip(
        lit(list(HANDCRAFTED_FEATURES)).alias("feature"),
        col("hand").alias("value"),
        lit(scaler.mean.tolist()).alias("mean"),
        lit(scaler.scale.tolist()).alias("scale"),
    )
    z_score = (col("value") - col("mean")) / col("scale")
    return vectors_df.select("article_id", inline(features)).withColumn("z", z_score)


def lsa_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSA components of the training titles and summaries, with their explained variance."""
    tokenized_df = with_tokens(
        prepare_text(ensure_parallelism(training_articles(spark, data_dir)))
    )
    documents_df = space.assign_single_split(
        materialize(tokenized_df.select(*[field.tokens for field in FIELDS]), "tokens")
    )
    article_count = documents_df.count()
    topics_df = fit_topics(
        documents_df,
        space.plan_topic_tasks(documents_df, [article_count], article_count),
    )
    field_names = lit([field.name for field in FIELDS])
    return topics_df.withColumn("key", field_names[col("key")]).withColumnRenamed(
        "key", "field"
    )


def weighted_features(
    spark: SparkSession,
    data_dir: str,
    weights: space.BlockWeights = space.BlockWeights(),
) -> DataFrame:
    """Return each training article's feature vector, with the L2 norm of each weighted block."""
    inputs_df = space.with_model_inputs(
        prepare_text(ensure_parallelism(training_articles(spark, data_dir)))
    )
    examples_df = space.assign_single_split(
        materialize(inputs_df.select("article_id", *space.INPUT_COLUMNS), "examples")
    )
    article_count = examples_df.count()
    (feature_space,) = space.fit_feature_spaces(
        examples_df, [article_count], article_count
    )
    scales = feature_space.scales(weights)

    def block_norm(start: int, size: int) -> Column:
        return sqrt(
            aggregate(
                F.slice("features", start, size), lit(0.0), lambda acc, x: acc + x * x
            )
        )

    blocks = zip(
        weights._fields,
        accumulate(feature_space.block_sizes, initial=1),
        feature_space.block_sizes,
    )
    return examples_df.withColumn(
        "features", feature_space.column(lambda vectors: vectors * scales)
    ).select(
        "article_id",
        F.size("features").alias("feature_count"),
        *[
            block_norm(start, size).alias(f"{name}_length")
            for name, start, size in blocks
        ],
        "features",
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate the SMOTE samples that balance each minority class, using standardized handcrafted features."""
    vectors_df = _build_standardized_vectors(training_articles(spark, data_dir))
    return oversample(vectors_df.withColumnRenamed("article_id", "id"), seed)


def smote_neighbours_approx(
    spark: SparkSession, data_dir: str, recall: float = RECALL
) -> DataFrame:
    """Find five approximate nearest neighbours in the same class for each labelled, full-length, finite embedding."""
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    vectors_df = (
        read_raw_table(spark, data_dir, EMBEDDINGS_TABLE)
        .filter(
            col("label").isNotNull()
            & (F.size("embedding") == EMBEDDING_SIZE)
            & is_finite
        )
        .selectExpr(
            "label AS group",
            "vec_id AS id",
            "CAST(embedding AS array<double>) AS vector",
        )
    )
    neighbours_df = approximate_neighbours(vectors_df, MAX_NEIGHBOURS, recall)
    return neighbours_df.selectExpr(
        "id AS vec_id", "rank", "group AS label", "neighbour_id", "distance"
    )


def _fit_on_handcrafted_features(
    training_df: DataFrame, learner: Learner, **options: float
) -> DataFrame:
    class_counts = count_by_class(training_df)
    classes = list(class_counts)
    require_classes(classes)
    vectors_df = _build_standardized_vectors(training_df)
    encoded_df = vectors_df.withColumn("label", encode_label(classes))
    classifier = fit_classifier(
        encoded_df,
        classes,
        sum(class_counts.values()),
        learner,
        compute_class_weights(class_counts),
        **options,
    )
    predictions_df = with_predictions(
        vectors_df, classifier.probability_column("vector"), classifier.classes
    )
    return predictions_df.select(*PREDICTION_COLUMNS)


def fit_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit a class-weighted logistic regression on handcrafted features only and return its training predictions."""
    return _fit_on_handcrafted_features(
        training_articles(spark, data_dir),
        Learner(LOGISTIC, c),
        tolerance=FIT_TOLERANCE,
    )


def fit_linear_svm(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit a class-weighted linear SVM on handcrafted features only and return its training predictions."""
    return _fit_on_handcrafted_features(
        training_articles(spark, data_dir), Learner(SVM, c)
    )


def saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    hyperparams: Setting = Setting(),
) -> str:
    """Fit a model on the labelled articles with the given hyperparameters, save it and return its path."""
    model_path = model_path or new_scratch_path(spark, "model")
    fit_model(training_articles(spark, data_dir), hyperparams).save(spark, model_path)
    return model_path


def fit_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    hyperparams: Setting = Setting(),
) -> DataFrame:
    """Fit and save the full model, then reload it and predict on the training articles."""
    model = SentimentModel.load(
        spark, saved_model(spark, data_dir, model_path, hyperparams)
    )
    return model.predict(ensure_parallelism(training_articles(spark, data_dir))).select(
        *PREDICTION_COLUMNS
    )


def cross_validate(
    spark: SparkSession, data_dir: str, hyperparams: Setting = Setting()
) -> DataFrame:
    """Return the out-of-fold prediction for each training article, with its fold's macro-F1."""
    predictions_df = refitted_predictions(
        training_articles(spark, data_dir), hyperparams
    )
    fold_scores_df = broadcast(
        macro_f1(predictions_df, ["fold"]).withColumnRenamed("f1", "fold_f1")
    )
    return predictions_df.join(fold_scores_df, "fold").select(
        "article_id", "fold", "label", "predicted", "fold_f1"
    )


def train_sentiment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Run the training job on a CSV export of the labels and return its ranking of all 32 hyperparameter sets."""
    return train(
        spark,
        export_labels(spark, data_dir),
        model_path or new_scratch_path(spark, "model"),
    ).ranking


def predict_sentiment(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each article's sentiment given its day's volatility. Without ``model_path``, a model is trained first."""
    model = SentimentModel.load(spark, model_path or saved_model(spark, data_dir))
    news_df = fact_news(spark, data_dir).filter(col("article_id").isNotNull())
    articles_df = with_market_reaction(news_df, fact_daily_prices(spark, data_dir))
    predictions_df = model.predict(
        ensure_parallelism(articles_df.fillna({"volatility_level": DEFAULT_VOLATILITY}))
    )
    rounded_probabilities = [
        F.round(column, 4).alias(column) for column in PROBABILITY_COLUMNS
    ]
    confidence = greatest(*rounded_probabilities).alias("confidence")
    return predictions_df.select(
        "article_id",
        "volatility_level",
        "predicted",
        confidence,
        *rounded_probabilities,
    )


def score_new_articles(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    warehouse: str | None = None,
    run_time: datetime = SCORING_TIME,
) -> DataFrame:
    """Score the unscored articles and return the appended rows.

    The score table is seeded with the scores in ``data_dir``. Without ``model_path``, a model is trained first.
    """
    score_table = score_table_in(warehouse or new_scratch_path(spark, "warehouse"))
    model_path = model_path or saved_model(spark, data_dir)
    import_scores(read_raw_table(spark, data_dir, SCORES_TABLE), score_table)
    return run_scoring(fact_news(spark, data_dir), model_path, score_table, run_time)


def replace_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    warehouse: str | None = None,
    run_time: datetime = SCORING_TIME,
) -> DataFrame:
    """Train a new model, rescore every article and report which labels changed.

    The score table is seeded with the scores in ``data_dir``.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    model_path = model_path or new_scratch_path(spark, "model")
    import_scores(
        read_raw_table(spark, data_dir, SCORES_TABLE), score_table_in(warehouse)
    )
    return retrain_and_rescore(
        read_raw_table(spark, data_dir, LABELS_TABLE),
        RATIOS,
        model_path,
        warehouse,
        run_time,
        data_dir,
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    warehouse: str | None = None,
    run_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Load historical data and scores into a warehouse, run the full daily pipeline and return the wide table.

    Without ``model_path``, a model is trained first.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    setup_tasks = [
        lambda: model_path or saved_model(spark, data_dir),
        partial(import_history, spark, data_dir, warehouse),
        partial(
            import_scores,
            read_raw_table(spark, data_dir, SCORES_TABLE),
            score_table_in(warehouse),
        ),
    ]
    trained_model_path, *_ = run_concurrently(spark, setup_tasks)
    return refresh_warehouse(
        read_raw_table(spark, data_dir, REPLIES_TABLE),
        warehouse,
        trained_model_path,
        run_time,
    )
