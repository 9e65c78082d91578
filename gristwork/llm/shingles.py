"""Shingle sets of documents, each with the few rare shingles of which a similar set must share one.

When all sets are ordered by the same rule, two sets that reach a Jaccard threshold share a shingle near the front of
both (Bayardo et al. 2007; Xiao et al. 2008). With the rarest first, the front of most documents holds only shingles
that nobody else has, and they need no comparison at all.

The frequencies cover the whole corpus. Documents are dealt into blocks; each block sends its own counts to the buckets
that add them up, and hears back about those shingles that occur more than once. A shingle that a third of the corpus
holds thus costs its bucket one entry per block.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.llm.arrays import (
    GOLDEN_GAMMA,
    is_run_start,
    find_sorted,
    from_binary,
    list_sums,
    concat_ranges,
    run_length_encode,
    mix64,
    to_binary,
)
from gristwork.llm.frames import group_by_round_robin
from gristwork.llm.texts import ASCII_LOWER, Texts, text_slices
from gristwork.operators.batches import (
    ArrowColumn,
    list_parent_indices,
    list_offsets,
    to_lists,
    to_numpy,
)
from gristwork.workspace import get_shuffle_partitions

_BLOCK_BYTES = 8 << 20

_COUNTS = "block long, bucket long, keys binary, counts binary"
_SETS = "doc_id long, n_shingles long, fingerprint binary, shingles binary, front array<long>, can_lead boolean"


def shingle_sets(column: ArrowColumn, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``width`` words, end to end, and their numbers."""
    texts = Texts.of(column).translate(ASCII_LOWER)
    words = texts.words()
    # Zeros between the texts make the words of a short text one shingle.
    places = list_offsets(words.per_text + width)
    spaced = np.zeros(len(words.first) + width * (len(places) + 1), np.uint64)
    spaced[concat_ranges(places, words.per_text)] = texts.hashes(words)
    rolled = spaced[:-width].copy()
    for shift in range(1, width):
        rolled *= GOLDEN_GAMMA
        rolled += spaced[shift : shift - width]

    counts = np.maximum(words.per_text - width + 1, words.per_text > 0)
    shingles = mix64(rolled[concat_ranges(places, counts)])
    firsts = list_offsets(counts)
    for first, count in zip(firsts.tolist(), counts.tolist()):
        shingles[first : first + count].sort()
    distinct = is_run_start(shingles)
    distinct[firsts[counts > 0]] = True
    return shingles[distinct], list_sums(distinct, counts)


def _counter_keys(shingles: np.ndarray, bucket_bits: int) -> np.ndarray:
    """A bucket and a 32-bit key for each shingle. Shingles that share both look more frequent, which loses nothing."""
    return shingles >> (32 - bucket_bits)


def _count_block(docs: pa.Table, width: int, bucket_bits: int) -> pa.Table:
    shingles = np.concatenate(
        [shingle_sets(part["text"], width)[0] for part in text_slices(docs)]
    )
    shingles.sort()
    counters, counts = run_length_encode(_counter_keys(shingles, bucket_bits))
    buckets, lengths = run_length_encode(counters >> 32)
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "keys": to_binary(counters.astype(np.uint32), lengths),
            # One byte tells rare from frequent, and every block hears the same total whatever was rounded off.
            "counts": to_binary(np.minimum(counts, 255).astype(np.uint8), lengths),
        }
    )


def _sum_bucket_counts(reports: pa.Table) -> pa.Table:
    keys, lengths = from_binary(reports["keys"], np.uint32)
    counts, _ = from_binary(reports["counts"], np.uint8)
    ordered = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    entries, (_, per_key) = ordered.astype(np.uint32), run_length_encode(ordered >> 32)
    totals = np.empty(len(keys), np.uint32)
    totals[entries] = np.repeat(
        np.minimum(list_sums(counts[entries].astype(np.int64), per_key), 1 << 31),
        per_key,
    )
    shared = totals > 1
    lengths = list_sums(shared, lengths)
    answers = {
        "keys": to_binary(keys[shared], lengths),
        "counts": to_binary(totals[shared], lengths),
    }
    return pa.table(
        {"block": reports["block"], "bucket": reports["bucket"], **answers}
    ).filter(lengths > 0)


def _unpack_repeated_counts(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The counters that occur more than once, sorted, and their totals."""
    answers = answers.sort_by("bucket")
    keys, lengths = from_binary(answers["keys"], np.uint32)
    buckets = np.repeat(to_numpy(answers["bucket"]).astype(np.uint64), lengths)
    return buckets << 32 | keys, from_binary(answers["counts"], np.uint32)[0]


def _ceil_fraction(sizes: np.ndarray, share: Fraction) -> np.ndarray:
    return -(-sizes * share.numerator // share.denominator)


def _build_set_records(
    docs: pa.Table,
    counters: np.ndarray,
    totals: np.ndarray,
    width: int,
    bucket_bits: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, sizes = shingle_sets(docs["text"], width)
    places, shared = find_sorted(counters, _counter_keys(shingles, bucket_bits))
    n_shared = list_sums(shared, sizes)
    n_front = np.clip(n_shared - _ceil_fraction(sizes, threshold) + 1, 0, n_shared)
    may_link = n_front > 0
    kept = np.repeat(may_link, sizes)
    shared &= kept
    n_shared *= may_link
    rarest_first = np.argsort(
        list_parent_indices(n_shared) << 32 | totals[places[shared]], kind="stable"
    )
    front = shingles[shared][
        rarest_first[concat_ranges(list_offsets(n_shared), n_front)]
    ]
    sets = to_binary(shingles[kept], sizes * may_link)
    fingerprints = [
        xxhash.xxh3_128_digest(content) if content else None
        for content in sets.to_pylist()
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_shingles": sizes,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "shingles": sets,
            "front": to_lists(front.view(np.int64), n_front),
            "can_lead": may_link
            & (n_shared >= _ceil_fraction(sizes, 2 * threshold / (1 + threshold))),
        }
    )


def shingle_sets_with_prefixes(
    docs: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """One row for each row of ``(doc_id, text)``, with ``n_shingles``.

    A document that shares enough shingles to reach the threshold also has its sorted ``shingles``, their 128-bit
    ``fingerprint`` and the shared shingles of its ``front``. It ``can_lead`` if it shares enough to be the smaller
    set of a link, which takes more.
    """
    n_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    n_blocks = max(
        get_shuffle_partitions(docs.sparkSession), math.ceil(n_bytes / _BLOCK_BYTES)
    )
    bucket_bits = (n_blocks - 1).bit_length()

    def describe(block: pa.Table, answers: pa.Table) -> pa.Table:
        heard = _unpack_repeated_counts(answers)
        return pa.concat_tables(
            _build_set_records(part, *heard, width, bucket_bits, threshold)
            for part in text_slices(block)
        )

    # Both passes take the same columns, so that they read one shuffle of the texts.
    blocks = group_by_round_robin(
        docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))),
        "block",
        "block",
    )
    reports = blocks.applyInArrow(
        lambda block: _count_block(block, width, bucket_bits), _COUNTS
    )
    answers = group_by_round_robin(reports, "bucket", "bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS
    )
    return blocks.cogroup(group_by_round_robin(answers, "block", "block")).applyInArrow(
        describe, _SETS
    )
