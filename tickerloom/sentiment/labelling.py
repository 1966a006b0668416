"""LLM jobs that generate sentiment labels for training and fill in missing article summaries.

A model is any callable that maps a prompt to text. It runs on the executors and may raise. Pass ``journal``, a
directory that stores one model's responses, to resume an interrupted job without paying for any response twice.
"""

import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, when

from tickerloom.functions.draws import DEFAULT_SEED, random_key
from tickerloom.functions.text import is_missing, strip
from tickerloom.operators.calls import Pace, with_answers
from tickerloom.operators.joins import join_null_safe
from tickerloom.operators.ordering import top_n_with_row_number
from tickerloom.sources.labels_csv import write_labels

LanguageModel = Callable[[str], str]

SAMPLE_SIZE = 200
FALLBACK_LABEL = "Neutral"

LABEL_INSTRUCTION = "Judge the sentiment of this Vietnamese market news. Answer with one word: Positive, Negative or Neutral."

# Market data columns included in the prompt, keyed by caption. The next-day return introduces look-ahead bias, so
# labels generated with it must not be used to study whether sentiment predicts returns.
MARKET_CONTEXT = {
    "Next-day return (%)": "next_day_return_percentage",
    "Volatility": "volatility_level",
}
UNKNOWN = "unknown"


def sample_for_labelling(
    wide_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of ``sample_size`` articles with a 1-based ``position``."""
    valid_df = wide_df.filter(col("article_id").isNotNull())
    sample_df = top_n_with_row_number(
        valid_df, [random_key(seed, col("article_id")), "article_id"], sample_size
    )
    return sample_df.select("position", *wide_df.columns)


def build_label_prompt(context: Mapping[str, str] = MARKET_CONTEXT) -> Column:
    """Build the labelling prompt for an article. Market data comes last so the article text cannot spoof it."""
    text_columns = [coalesce(name, lit("")) for name in ("title", "summary")]
    context_lines = [
        concat(lit(f"{caption}: "), coalesce(col(column).cast("string"), lit(UNKNOWN)))
        for caption, column in context.items()
    ]
    return concat_ws(
        "\n",
        lit(LABEL_INSTRUCTION),
        concat_ws(" ", lit("Article:"), *text_columns),
        *context_lines,
    )


def label_with_model(
    wide_df: DataFrame,
    model: LanguageModel,
    csv_path: str,
    pace: Pace = Pace(),
    context: Mapping[str, str] = MARKET_CONTEXT,
    journal: str | None = None,
) -> DataFrame:
    """Label each article with ``model`` and write the rows and their ``label`` to the training CSV.

    The result also includes each row's ``prompt`` and a ``failed`` flag. Failed calls fall back to a neutral label.
    """
    prompts_df = wide_df.filter(col("article_id").isNotNull()).withColumn(
        "prompt", build_label_prompt(context)
    )
    labelled_df = with_answers(
        prompts_df, ["prompt"], model, pace, journal
    ).withColumns(
        {
            "label": coalesce(strip(col("answer")), lit(FALLBACK_LABEL)),
            "failed": col("error").isNotNull(),
        }
    )
    write_labels(labelled_df.select(*wide_df.columns, "label"), csv_path)
    return labelled_df.drop("answer")


def fill_summaries(
    articles_df: DataFrame,
    model: LanguageModel,
    pace: Pace = Pace(),
    journal: str | None = None,
) -> DataFrame:
    """Generate missing summaries from titles, calling ``model`` once per distinct title.

    ``status`` is ``kept`` (already present), ``generated`` or ``failed`` (left unchanged because the call failed).
    """
    is_summary_missing = is_missing(col("summary"))
    missing_df = articles_df.filter(is_summary_missing)
    responses_df = with_answers(
        missing_df.select("title").distinct(), ["title"], model, pace, journal
    )
    filled_df = join_null_safe(missing_df, responses_df, ["title"], "left").withColumns(
        {
            "summary": coalesce("answer", "summary"),
            "status": when(col("answer").isNull(), "failed").otherwise("generated"),
        }
    )
    unchanged_df = articles_df.filter(~is_summary_missing).withColumn(
        "status", lit("kept")
    )
    return unchanged_df.unionByName(filled_df.drop("answer", "error"))


def offline_labeller(prompt: str) -> str:
    """Return a label based on the sign of the next-day return in the prompt. Offline stub model for dry runs."""
    return_pct = float(re.search(r": (\S+)\nVolatility: \w+\Z", prompt)[1])
    return f" {'Positive' if return_pct > 0 else 'Negative' if return_pct < 0 else 'Neutral'}\n"


def offline_summarizer(title: str | None) -> str:
    """Return the title prefixed with "Summary:" in Vietnamese. Offline stub model for dry runs."""
    if not title:
        raise ValueError("There is no title to summarize.")
    return f"Tóm tắt: {title}"
