"""Chat job: answer user questions with a language model, using each ticker's latest bars as context."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_replace, upper

from tickerloom.operators.calls import Pace, with_answers
from tickerloom.operators.joins import join_null_safe
from tickerloom.sources.keyed import KeyedTable
from tickerloom.warehouse.dashboard import build_price_context
from tickerloom.warehouse.marts import PRICES_MART, read_mart

ANSWERS_TABLE = "chat_answers"

SYSTEM_INSTRUCTION = (
    "You are an analyst of the Vietnamese stock market. Answer in Vietnamese from the trading data below, and decline"
    " to forecast prices. The data gives prices in thousands of dong: multiply them by 1000 and quote them in dong."
)
TEMPERATURE = 0.15
# Error message prefix, Vietnamese for "An error occurred while calling the AI".
FAILURE_TEXT = "Đã xảy ra lỗi khi gọi AI: "

# Takes a list of messages (dicts with role and content keys) and a temperature. Returns the response or raises.
ChatModel = Callable[[list[dict[str, str]], float], str]


def get_answers_table(folder: str) -> KeyedTable:
    """Return the table that stores every question with its latest answer."""
    return KeyedTable(f"{folder}/{ANSWERS_TABLE}", ("question_id",), version=None)


def with_prompts(
    spark: SparkSession, marts_folder: str, questions: DataFrame
) -> DataFrame:
    """Return the non-empty questions with their ticker's ``bar_count`` and ``system_prompt``.

    The price mart read is pruned to the requested tickers, and each prompt is built once per ticker.
    """
    valid_questions = questions.filter(col("question") != "").select(
        "question_id", "ticker", "question"
    )
    contexts = build_price_context(
        read_mart(spark, marts_folder, PRICES_MART, valid_questions), valid_questions
    ).select(
        col("ticker").alias("name"),
        "bar_count",
        concat(lit(SYSTEM_INSTRUCTION + "\n"), "context").alias("system_prompt"),
    )
    return join_null_safe(
        valid_questions.withColumn("name", upper("ticker")), contexts, ["name"]
    ).drop("name")


def answer_questions(
    spark: SparkSession,
    marts_folder: str,
    questions: DataFrame,
    model: ChatModel,
    temperature: float = TEMPERATURE,
    pace: Pace = Pace(),
    journal: str | None = None,
) -> DataFrame:
    """Answer ``questions`` and upsert the results into the answers table in ``marts_folder``.

    ``questions`` needs a unique ``question_id``, a case-insensitive ``ticker`` and a ``question``. The model receives
    only the system prompt and the question, with no chat history. A call that raises is marked ``failed``, has the
    error in ``answer`` and doesn't affect other calls. With a ``journal``, a rerun sends only unanswered questions.
    """

    def call_model(
        system_prompt: str, question: str, request_temperature: float
    ) -> str:
        return model(
            [
                {"role": "system", "content": system_prompt},
                {"role": "user", "content": question},
            ],
            request_temperature,
        )

    prompts = with_prompts(spark, marts_folder, questions)
    requests = prompts.withColumn("temperature", lit(float(temperature)))
    responses = with_answers(
        requests,
        ["system_prompt", "question", "temperature"],
        call_model,
        pace,
        journal,
    )
    # Strip the exception type from the user-facing error, unless there is no message after it.
    error_message = concat(
        lit(FAILURE_TEXT), regexp_replace("error", r"(?s)\A\w+: (?=.)", "")
    )
    answer = coalesce("answer", error_message)
    failed = col("answer").isNull()
    answers = responses.select(
        *prompts.columns, answer.alias("answer"), failed.alias("failed")
    )
    get_answers_table(marts_folder).upsert(answers)
    return answers
