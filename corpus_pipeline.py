"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. The first four stages only filter rows
and leave the columns unchanged. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from gristwork.llm.exact_dedup import drop_exact_duplicates
from gristwork.llm.frames import IdSet, deduplicate_by_id, settled
from gristwork.llm.jaccard_join import drop_near_duplicates
from gristwork.llm.language_id import train_language_model
from gristwork.llm.packing import pack_pieces
from gristwork.llm.queries import (
    SEQUENCE_TOKENS,
    balanced_mix,
    pieces_with_checksums,
    read_table,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the document labels and keep documents likely to be in one of those languages.

    Documents whose text is null or has no letters are dropped. Filtering uses only the text, so null labels and
    duplicate rows are tolerated.
    """
    return train_language_model(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the lowest id.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids count once.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each group and all documents with no words.

    Null and duplicate ids are handled as in ``remove_exact_copies``.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample toward a balanced mix of sources, languages and topics, treating null as its own category.

    Null and duplicate ids are handled as in ``remove_exact_copies``.
    """
    docs = deduplicate_by_id(docs)
    return IdSet(balanced_mix(docs).filter("NOT kept").select("doc_id")).drop(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per chunk with its token ids, sequence id and offset.

    Null text is treated as empty. Null and duplicate ids are handled as in ``remove_exact_copies``.
    """
    packed = pack_pieces(pieces_with_checksums(docs), SEQUENCE_TOKENS)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir))
    return docs
