"""From raw documents to the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the source table directory. Its result is
materialized to shared storage before the next stage starts.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from tickerloom.llm.mixing import mix_sources
from tickerloom.llm.near_duplicates import drop_near_duplicates
from tickerloom.llm.queries import MIX_CONFIG, load_tokenizer, train_toxicity_model
from tickerloom.llm.repeats import remove_repeats
from tickerloom.llm.tokenization import decode_tokens, encode_documents
from tickerloom.llm.toxicity import drop_toxic
from tickerloom.runtime import materialize, ensure_parallelism
from tickerloom.session import build_session
from tickerloom.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and the ``labels`` table, then drop the documents it flags."""
    docs = ensure_parallelism(docs)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that also occur in an earlier document. No rows are dropped."""
    return remove_repeats(docs).withColumn("n_chars", length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero, one or two times."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 of the decoded text."""
    tokenizer = load_tokenizer()
    token_ids = col("token_ids")
    return encode_documents(docs, tokenizer).withColumns(
        {
            "n_tokens": size(token_ids).cast("long"),
            "decoded_sha256": sha2(decode_tokens(token_ids, tokenizer), 256),
        }
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeats),
    ("source_mix", mixed),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Edge cases are handled as documented by each operator and never fail a stage: null or empty text yields no tokens,
    extra columns pass through the first four stages, and an empty table yields no rows.
    """
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
