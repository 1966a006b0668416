"""Queries that run each operator with production settings on the corpus tables in a data directory."""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32, length, sha2, size, when

from tickerloom.llm.alignment import align_documents
from tickerloom.llm.conversations import repair_conversations, transcript_digests
from tickerloom.llm.embedding_duplicates import find_embedding_duplicates
from tickerloom.llm.html_extraction import extract_main_text
from tickerloom.llm.language import fit_language_model, identify_languages
from tickerloom.llm.mixing import plan_mix
from tickerloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tickerloom.llm.packing import tokenize_and_chunk, pack_pieces
from tickerloom.llm.repeats import find_repeats
from tickerloom.llm.tokenization import Tokenizer, decode_tokens, encode_documents
from tickerloom.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tickerloom.llm.url_filter import apply_url_rules
from tickerloom.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from tickerloom.operators.joins import join_null_safe
from tickerloom.runtime import ensure_parallelism
from tickerloom.sources.tables import load_table

SQL_DIR = Path(__file__).parent / "sql"

URL_RULES = """
    VALUES ('allow', 'org', '/'),
           ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'),
           ('block', 'com', '/de/')
"""
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}
VOCABULARY_FILE = "word_bpe_49k.json"
ALIGNMENT_VOCABULARY_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
SEQUENCE_LENGTH = 4096
DOCUMENT_END_ID = 1
# (index of the fold held out from training, number of folds)
HELD_OUT_LANGUAGES = (2, 4)
HELD_OUT_LABELS = (0, 5)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``documents`` table with enough partitions for expensive per-document processing."""
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer with the production vocabulary."""
    return Tokenizer(vocabulary_path(VOCABULARY_FILE, tokenizer_dir))


def _is_in_fold(fold: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and the ``labels`` table, excluding the fold held out for evaluation."""
    labels = load_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity_model(documents, labels.filter(~_is_in_fold(*HELD_OUT_LABELS)))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on five-word shingles) and whether it is kept."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches (cosine similarity >= 0.9), its duplicate group, and whether it is kept."""
    return find_embedding_duplicates(
        load_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    return apply_url_rules(
        load_table(spark, data_dir, "pages"),
        spark.sql(URL_RULES).toDF("verdict", "host", "path"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in characters."""
    texts = extract_main_text(load_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes found in an earlier document; return counts and a digest of the remaining text."""
    return find_repeats(read_documents(spark, data_dir), min_length=50).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _sha256_of_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for id_lists in batches:
        ids = id_lists.values.to_numpy().astype("<i4", copy=False)
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(id_lists.offsets.to_numpy())
        ]
        yield pa.array(digests, pa.string())


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids (little-endian int32) and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    token_ids = col("token_ids")
    return encode_documents(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        arrow_udf(_sha256_of_ids, "string")(token_ids).alias("ids_sha256"),
        sha2(decode_tokens(token_ids, tokenizer), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and the number of words it contributes to the mix."""
    mix_plan = plan_mix(load_table(spark, data_dir, "documents"), **MIX_CONFIG)
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(*HELD_OUT_LANGUAGES)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    documents = read_documents(spark, data_dir)
    scored = score_toxicity(documents, train_toxicity_model(documents, data_dir))
    return scored.select(
        "doc_id", _is_in_fold(*HELD_OUT_LABELS).alias("held_out"), "score", "predicted"
    )


def repair_summary(conversations: DataFrame) -> DataFrame:
    """Return each conversation's errors, its minimum-cost repair, and a digest of the repaired transcript."""
    repairs = repair_conversations(conversations)
    digests = transcript_digests(repairs.turns).withColumnRenamed(
        "sha256", "repaired_sha256"
    )
    empty_transcript_defaults = {"repaired_sha256": hashlib.sha256().hexdigest()}
    return join_null_safe(repairs.report, digests, ["conv_id"], "left").fillna(
        empty_transcript_defaults
    )


def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's tokens across two vocabularies; return link frequency statistics and an alignment digest."""
    byte_level_path, sentencepiece_path = (
        vocabulary_path(name, tokenizer_dir) for name in ALIGNMENT_VOCABULARY_FILES
    )
    vocabularies = ByteLevelVocabulary(byte_level_path), SentencePieceVocabulary(
        sentencepiece_path
    )
    corpus = align_documents(read_documents(spark, data_dir), *vocabularies)
    digest = when(col("groups") != "", sha2("groups", 256)).otherwise("")
    return (
        corpus.link_totals()
        .join(corpus.notation().select("row", digest.alias("groups_sha256")), "row")
        .drop("row")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    documents = read_documents(spark, data_dir)
    tokenizer = load_tokenizer(tokenizer_dir)
    pieces = tokenize_and_chunk(documents, tokenizer, SEQUENCE_LENGTH, DOCUMENT_END_ID)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed, SEQUENCE_LENGTH, ties=("doc_id", "piece", "ids_crc32")
    )
