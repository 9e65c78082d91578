"""Exact deduplication using content-defined chunking.

Texts are split at content-defined boundaries, and initially only the chunk fingerprints are shuffled. A document with
a fingerprint found in no other document is unique, so its text is never shuffled. Chunks of the remaining documents
are compared byte for byte, each distinct chunk once per task, and assigned verified ids. A document's manifest (the
``recipe`` column) lists its chunk ids. Equal manifests imply equal texts, even when fingerprints collide.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gristwork.llm.arrays import GOLDEN_GAMMA, list_sums, concat_ranges
from gristwork.llm.frames import IdSet, deduplicate_by_id, settled
from gristwork.llm.texts import Texts, is_whitespace, text_slices
from gristwork.operators.batches import ArrowColumn, list_parent_indices, to_lists
from gristwork.operators.lookup import Lookup
from gristwork.workspace import spread

_WINDOW_BYTES = 8


def _normalize_whitespace(column: ArrowColumn) -> Texts:
    texts = Texts.of(column)
    is_space = is_whitespace(texts.data)
    keep_mask = ~(is_space & texts.after(is_space))
    return Texts(
        np.where(is_space, np.uint8(0x20), texts.data)[keep_mask],
        list_sums(keep_mask, texts.lengths),
    )


@dataclass(frozen=True)
class Chunker:
    """Splits text where the hash of an 8-byte sliding window falls below a threshold, about every ``gap_bytes``."""

    min_bytes: int = 512
    gap_bytes: int = 2048
    max_bytes: int = 16_384
    fingerprint_bits: int = 63

    def __post_init__(self):
        if (
            not _WINDOW_BYTES <= self.min_bytes <= self.max_bytes
            or not 0 <= self.fingerprint_bits <= 63
        ):
            raise ValueError(
                f"need {_WINDOW_BYTES} <= min_bytes <= max_bytes and at most 63 fingerprint bits"
            )

    def cut(self, column: ArrowColumn) -> list[list[bytes]]:
        """Normalize each text and split it into chunks. An empty text produces one empty chunk."""
        texts = _normalize_whitespace(column)
        boundaries = (
            np.flatnonzero(
                texts.windows() * GOLDEN_GAMMA <= (2**64 - 1) // self.gap_bytes
            )
            + _WINDOW_BYTES
        )
        data = texts.data.tobytes()
        boundary_iter = iter(boundaries.tolist())
        chunks_per_doc, start, boundary = [], 0, 0
        for text_end in np.cumsum(texts.lengths).tolist():
            chunks = []
            while start < text_end:
                while boundary < min(start + self.min_bytes, text_end):
                    boundary = next(boundary_iter, len(data))
                chunk_end = min(boundary, start + self.max_bytes, text_end)
                chunks.append(data[start:chunk_end])
                start = chunk_end
            chunks_per_doc.append(chunks or [b""])
        return chunks_per_doc

    def _fingerprints(
        self, chunks_per_doc: list[list[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        dropped_bits = 64 - self.fingerprint_bits
        hashes = [
            xxhash.xxh3_64_intdigest(chunk) >> dropped_bits
            for chunks in chunks_per_doc
            for chunk in chunks
        ]
        return np.array(hashes, np.int64), np.array(
            [len(chunks) for chunks in chunks_per_doc], np.int64
        )

    def _per_slice(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
        return (
            (part["doc_id"], self.cut(part["text"]))
            for batch in batches
            for part in text_slices(batch)
        )

    def outlines(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its normalized text's SHA-256 digest and its chunk fingerprints."""

        def fingerprint_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, chunks_per_doc in self._per_slice(batches):
                digests = pa.array(
                    [
                        hashlib.sha256(b"".join(chunks)).hexdigest()
                        for chunks in chunks_per_doc
                    ],
                    pa.string(),
                )
                fingerprints = to_lists(*self._fingerprints(chunks_per_doc))
                yield pa.record_batch(
                    {
                        "doc_id": ids,
                        "text_sha256": digests,
                        "fingerprints": fingerprints,
                    }
                )

        return docs.mapInArrow(
            fingerprint_batches,
            "doc_id long, text_sha256 string, fingerprints array<long>",
        )

    def chunks(self, docs: DataFrame) -> DataFrame:
        """Return one row per chunk with its position, fingerprint and bytes."""

        def chunk_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for ids, chunks_per_doc in self._per_slice(batches):
                fingerprints, counts = self._fingerprints(chunks_per_doc)
                content = pa.array(
                    [chunk for chunks in chunks_per_doc for chunk in chunks],
                    pa.binary(),
                )
                key_columns = {
                    "doc_id": ids.take(list_parent_indices(counts)),
                    "position": concat_ranges(0, counts),
                }
                yield pa.record_batch(
                    {**key_columns, "fingerprint": fingerprints, "content": content}
                )

        return docs.mapInArrow(
            chunk_batches,
            "doc_id long, position long, fingerprint long, content binary",
        )


def _find_duplicate_candidates(doc_hashes: DataFrame) -> DataFrame:
    """Return the ids of documents whose fingerprints all occur in other documents too."""
    by_fingerprint = doc_hashes.select(
        "doc_id", F.explode("fingerprints").alias("fingerprint")
    ).groupBy("fingerprint")
    unique = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    ).filter("doc_id = last")
    return doc_hashes.select("doc_id").join(unique, "doc_id", "left_anti")


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    """Return ``(doc_id, recipe)``. Each chunk id is a fingerprint plus a content rank that resolves hash collisions."""
    content_counts = chunks.groupBy("fingerprint").agg(
        F.count_distinct("content").alias("n_contents")
    )
    collisions = IdSet(content_counts.filter("n_contents > 1").select("fingerprint"))
    rank = F.row_number().over(Window.partitionBy("fingerprint").orderBy("content"))
    variants = (
        collisions.keep(chunks)
        .select("fingerprint", "content")
        .distinct()
        .withColumn("variant", rank)
    )
    ranked_chunks = Lookup(variants, "fingerprint", "content").join(chunks, ["doc_id"])
    manifest_entry = F.struct(
        "position", "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    return ranked_chunks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(manifest_entry)).alias("recipe")
    )


def exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256, n_chunks)`` for each ``(doc_id, text)`` document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The minimum
    id in each group is kept. ``text_sha256`` is the digest of the normalized text and is not used for comparison.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped, rows sharing an id
    are deduplicated, and other columns are ignored.
    """
    docs = spread(deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "text")))
    doc_hashes = settled(chunker.outlines(docs))
    chunks = settled(
        chunker.chunks(IdSet(_find_duplicate_candidates(doc_hashes)).keep(docs))
    )
    manifests = settled(_build_chunk_manifests(chunks))
    groups = manifests.groupBy("recipe").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    duplicates = Lookup(groups.filter("group_size > 1"), "recipe").join(
        manifests, ["doc_id"], "inner"
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        doc_hashes.withColumn("n_chunks", F.size("fingerprints"))
        .join(duplicates, "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
            "n_chunks",
        )
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows of ``docs`` that ``exact_duplicates`` marks as kept, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return IdSet(
        exact_duplicates(docs, chunker).filter(~F.col("kept")).select("doc_id")
    ).drop(docs)
