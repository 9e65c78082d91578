"""Queries that run the training-data operators with default settings on the tables in a dataset directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.llm.exact_dedup import exact_duplicates
from gristwork.llm.frames import settled
from gristwork.llm.jaccard_join import jaccard_join
from gristwork.llm.language_id import train_language_model
from gristwork.llm.mixing import keyword_topic, mix_documents, tempered_shares
from gristwork.llm.packing import pack_pieces
from gristwork.llm.quality import train_quality_model
from gristwork.llm.token_counts import PieceCounter, count_tokens
from gristwork.llm.tokenizing import cut_into_pieces
from gristwork.llm.top_k import quantize, top_k_search
from gristwork.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from gristwork.llm.warc import archive_pages, read_pages
from gristwork.sources.tables import table_path
from gristwork.workspace import scratch_path, spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# Gambling, drug and adult spam keywords. A match is only a weak label and must be confirmed per URL path template.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
)

# Keywords for each topic. Topics are matched in the order listed.
TOPIC_KEYWORDS = {
    "legal": ("Copyright", "License", "license", "rights reserved"),
    "technical": ("://", "_KEY", "_key", "password"),
    "contact": ("@",),
}

# Each category's share is proportional to its token count raised to this power. The budget is a fraction of all tokens.
MIX_EXPONENTS = {"source": 0.5, "lang": 0.8, "topic": 0.95}
MIX_BUDGET_SHARE = 0.6

TOXIC, JUNK, CLEAN = 0, 1, 2
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def balanced_mix(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Rebalance sources, languages and topics with ``mix_documents``, weighting each document by its token count."""
    counter = PieceCounter.from_tokenizer_file(
        tokenizer_file or default_tokenizer_file()
    )
    topic = keyword_topic("text", TOPIC_KEYWORDS)
    n_tokens = counter.count("text")["n_tokens"]
    docs = spread(docs.select("doc_id", "source", "lang", "text"))
    doc_stats = settled(
        docs.select(
            "doc_id", "source", "lang", topic.alias("topic"), n_tokens.alias("n_tokens")
        )
    )
    targets = {
        column: tempered_shares(doc_stats, column, exponent)
        for column, exponent in MIX_EXPONENTS.items()
    }
    return mix_documents(doc_stats, targets, MIX_BUDGET_SHARE).withColumn(
        "kept", F.col("copies") > 0
    )


def pieces_with_checksums(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Split documents into pieces of at most 1,024 tokens and add a CRC-32 checksum of each piece's token ids."""
    pieces = cut_into_pieces(
        docs,
        tokenizer_file or default_tokenizer_file(),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to the spam labels for its path template."""
    is_spam = F.col("html").rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})\b")
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES, is_spam)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document as toxic, junk or clean, and select those that are likely to be clean."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs, labels).select(docs, min_grade=CLEAN)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and identify the one to keep per group."""
    return exact_duplicates(read_table(spark, data_dir, "documents")).drop("n_chunks")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, then read it back and return record metadata."""
    path = scratch_path(spark, "archive")
    archive_pages(read_table(spark, data_dir, "pages"), path)
    return read_pages(spark, path).select(
        "page_id",
        F.coalesce(F.length("payload"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from model training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out))
    predictions = spread(docs).select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count the words and the greedy longest-match word pieces in each document."""
    counter = PieceCounter.from_tokenizer_file(
        tokenizer_file or default_tokenizer_file()
    )
    return count_tokens(read_table(spark, data_dir, "documents"), counter)


def mixed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Compute each document's sampling rate in a balanced mix and flag whether it is sampled."""
    return balanced_mix(read_table(spark, data_dir, "documents"), tokenizer_file)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all document pieces into sequences of 1,024 tokens."""
    pieces = pieces_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by quantized inner product for each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
