"""Thresholded cosine similarity joins that avoid comparing all pairs.

Vectors are L2-normalized and store their ``terms`` as 64-bit hashes, rarest first. The join has three steps, none of
which introduces false negatives:

1. Prefix filter (Bayardo et al. 2007; Anastasiu and Karypis 2014). The similarity of two vectors is at most the
   product of their suffix norms (``remaining``) at the first shared term, so a document is indexed only under its
   rarest terms. In a large corpus even those are frequent, and their posting lists are split by the second shared term.
2. Sketch filter. Terms are hashed into buckets, each holding the L2 norm of its weights. By Cauchy-Schwarz the dot
   product of two sketches is an upper bound on the similarity, so a posting list is filtered with a dense matrix
   product, and only a fixed-size sketch is shuffled regardless of document length.
3. Verification. The few remaining candidate pairs are joined to their vectors and scored.

Identical vectors are deduplicated by their fingerprint, ``kind``. Where a few missed pairs are acceptable,
``sample_blocking_keys`` replaces step 1.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gristwork.limits import TILE_ROWS
from gristwork.operators.batches import (
    list_lengths,
    list_values,
    list_parent_indices,
    pack_rows,
    split_batch,
    to_lists,
    to_numpy,
    unpack_rows,
)
from gristwork.operators.lookup import Lookup
from gristwork.operators.sampled_keys import sample_blocking_keys
from gristwork.operators.tiles import quantize_similarities
from gristwork.workspace import checkpoint, repartition_by_keys, checkpoint_with_metrics

# Each sketch bucket is one byte. The filter is selective as long as a typical document leaves most buckets empty.
_BUCKETS_PER_TERM = 6
_FEWEST_BUCKETS = 256
_MOST_BUCKETS = 2048
_LEVELS = 255
# Tolerance that keeps the bounds valid under floating-point error.
_SLACK = 1e-5
_SCREEN_ROWS = 128
_TERMS_PER_DRAW = 1 << 13
_POSTINGS_PER_STEP = 20_000
_PAIR_SHIFT = 1 << 32
# Pairs are scored in chunks of about this many terms so that the hash table fits in the CPU cache.
_TERMS_PER_LOOKUP = 1 << 16
# Splitting a term replicates each posting several times, so it is not worthwhile at or below this many blocks.
_UNSPLIT_BLOCKS = 8
# Number of hash slots used to filter vectors before a shuffle. Caps the broadcast size regardless of corpus size.
_FILTER_SLOTS = 1 << 20

_DOCUMENT = ("doc", "is_left", "sketch")


def vector_fingerprint() -> Column:
    """Return a 128-bit fingerprint that is the same for identical vectors."""
    return F.struct(
        F.xxhash64("terms", "weights").alias("a"),
        F.xxhash64(F.lit(1), "weights", "terms").alias("b"),
    )


def _n_blocks(block_rows: int) -> Column:
    return F.ceil(F.count("*") / block_rows)


def _find_skewed_keys(df: DataFrame, key: str, block_rows: int) -> Lookup:
    """Find keys with more than ``block_rows`` documents, and the number of blocks (``n_blocks``) each needs."""
    sizes = df.groupBy(key).agg(_n_blocks(block_rows).alias("n_blocks"))
    return Lookup(
        sizes.filter(F.col("n_blocks") > 1),
        key,
        most_blocks=F.coalesce(F.max("n_blocks"), F.lit(1)),
    )


def _assign_blocks(df: DataFrame, skewed_keys: Lookup) -> DataFrame:
    """Salt skewed keys by hashing each document into one of its key's blocks."""
    return (
        skewed_keys.join(df, ["doc"])
        .fillna(1, "n_blocks")
        .withColumn("block", F.pmod(F.xxhash64("doc"), "n_blocks"))
    )


def _get_previous_terms(
    batch: pa.RecordBatch, terms: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return each term's predecessor. A document's first term gets the document ID as a unique sentinel."""
    doc_idx = list_parent_indices(lengths)
    return to_lists(
        np.where(
            np.diff(doc_idx, prepend=-1) == 0,
            np.roll(terms, 1),
            to_numpy(batch["doc"])[doc_idx],
        ),
        lengths,
    )


def _build_index_entries(vectors: DataFrame, n_buckets: int) -> DataFrame:
    """Build one entry per document: its quantized ``sketch``, rounded up, and its terms with their suffix norms."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = list_lengths(batch["terms"])
            terms = list_values(batch["terms"])
            doc_idx = list_parent_indices(lengths)
            squares = list_values(batch["weights"]) ** 2
            suffix_sums = np.append(np.cumsum(squares[::-1])[::-1], 0)
            suffix_norms = np.sqrt(
                suffix_sums[:-1] - suffix_sums[np.cumsum(lengths)][doc_idx]
            )
            bucket_sums = np.bincount(
                doc_idx * n_buckets + terms % n_buckets, squares, len(batch) * n_buckets
            )
            sketch = (
                np.ceil(np.sqrt(np.minimum(bucket_sums, 1)) * _LEVELS)
                .astype(np.uint8)
                .reshape(-1, n_buckets)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "is_left": batch["is_left"],
                    "sketch": pack_rows(sketch),
                    "term": to_lists(terms, lengths),
                    "weight": batch["weights"],
                    "previous": _get_previous_terms(batch, terms, lengths),
                    "remaining": to_lists(suffix_norms, lengths),
                }
            )

    term_fields = "term array<bigint>, weight array<double>, previous array<bigint>, remaining array<double>"
    schema = f"doc bigint, is_left boolean, sketch binary, {term_fields}"
    return vectors.select("doc", "is_left", "terms", "weights").mapInArrow(
        build_entries, schema
    )


def _build_sampled_entries(
    entries: DataFrame, threshold: float, n_draws: int
) -> DataFrame:
    """Replace each entry's terms with sampled keys. Keys give no suffix norm bound, so ``remaining`` is set to 1."""

    def sample_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(
                batch, list_lengths(batch["term"]), _TERMS_PER_DRAW
            ):
                term_arrays = (
                    list_values(chunk[name]) for name in ("term", "weight", "remaining")
                )
                keys, lengths = sample_blocking_keys(
                    *term_arrays, list_lengths(chunk["term"]), threshold, n_draws
                )
                key_arrays = (
                    to_lists(keys, lengths),
                    _get_previous_terms(chunk, keys, lengths),
                    to_lists(np.ones(len(keys)), lengths),
                )
                yield pa.record_batch(
                    [*chunk.select(_DOCUMENT).columns, *key_arrays], schema.names
                )

    schema = entries.drop("weight").schema
    return entries.mapInArrow(sample_entries, schema)


def _build_term_pair_postings(
    entries: DataFrame, frequent_terms: Lookup, threshold: float
) -> DataFrame:
    """Build postings keyed by each frequent ``first_term`` paired with a later term.

    If these are two documents' first two shared terms, the terms in between add nothing to their similarity, so the
    suffix norm excludes them. The position past the last term covers documents that share no second term.
    """
    first, second = F.col("first"), F.col("second")
    zipped = entries.select(
        *_DOCUMENT,
        F.arrays_zip("term", "weight", "previous", "remaining").alias("listed"),
    )
    prefixes = zipped.select(
        "*", F.posexplode("listed").alias("place", "first")
    ).filter(first["remaining"] >= threshold)
    first_terms = frequent_terms.join(
        prefixes.withColumn("term", first["term"]), ["doc"], "inner"
    )
    exploded = first_terms.withColumn(
        "later", F.explode(F.sequence(F.col("place") + 1, F.size("listed")))
    )
    postings = exploded.withColumn("second", F.get("listed", "later")).select(
        *_DOCUMENT,
        "n_blocks",
        first["term"].alias("first_term"),
        F.xxhash64(first["term"], second["term"]).alias("term"),
        F.coalesce(
            F.nullif(second["previous"], first["term"]), first["previous"]
        ).alias("previous"),
        F.hypot(first["weight"], F.coalesce(second["remaining"], F.lit(0.0))).alias(
            "remaining"
        ),
    )
    return postings.filter(F.col("remaining") >= threshold)


def _split_where_cheaper(
    postings: DataFrame, pair_postings: DataFrame, block_rows: int
) -> DataFrame:
    """Use term-pair postings where they yield fewer tiled rows. Near-duplicates share all pairs and don't benefit."""
    grouped = pair_postings.groupBy("first_term", "n_blocks", "term")
    sizes = grouped.agg((F.count("*") * _n_blocks(block_rows)).alias("tiled_rows"))
    totals = sizes.groupBy("first_term", "n_blocks").agg(
        F.sum("tiled_rows").alias("tiled_rows")
    )
    terms_to_split = totals.filter(
        F.col("tiled_rows") < F.pow("n_blocks", 2) * block_rows
    )
    split_lookup = Lookup(
        terms_to_split.select("first_term", F.lit(True).alias("is_split")), "first_term"
    )
    unsplit = split_lookup.join(
        postings.withColumn("first_term", F.col("term")), ["doc"]
    ).filter(F.col("is_split").isNull())
    return unsplit.select(postings.columns).union(
        split_lookup.join(pair_postings, ["doc"], "inner").select(postings.columns)
    )


def _build_blocked_postings(
    vectors: Lookup, threshold: float, n_draws: int | None
) -> tuple[DataFrame, int]:
    """Return one posting per document and index key ``term``, assigned to blocks, and the total posting count."""
    block_rows = 4 * TILE_ROWS.of(vectors.table.sparkSession)
    n_buckets = int(
        np.clip(
            _BUCKETS_PER_TERM * (vectors.measures["mean_terms"] or 0),
            _FEWEST_BUCKETS,
            _MOST_BUCKETS,
        )
    )
    indexed = _build_index_entries(vectors.table.select("doc", "vector.*"), n_buckets)
    if n_draws:
        indexed = _build_sampled_entries(indexed, threshold, n_draws)
    prefix_length = F.size(F.filter("remaining", lambda norm: norm >= threshold))
    entries, metrics = checkpoint_with_metrics(indexed, postings=F.sum(prefix_length))
    exploded = entries.select(
        *_DOCUMENT, F.inline(F.arrays_zip("term", "previous", "remaining"))
    )
    postings = exploded.filter(F.col("remaining") >= threshold)
    n_postings = metrics["postings"] or 0
    skewed_keys = _find_skewed_keys(postings, "term", block_rows)
    if skewed_keys.measures["most_blocks"] > _UNSPLIT_BLOCKS and not n_draws:
        frequent_terms = Lookup(
            skewed_keys.table.filter(F.col("n_blocks") > _UNSPLIT_BLOCKS), "term"
        )
        postings = _split_where_cheaper(
            postings,
            _build_term_pair_postings(entries, frequent_terms, threshold),
            block_rows,
        )
        skewed_keys = _find_skewed_keys(postings, "term", block_rows)
        n_postings = postings.count()
    return _assign_blocks(postings, skewed_keys), n_postings


def _filter_pairs_by_bounds(
    postings: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of same-tile postings that pass the prefix and sketch filters, one chunk of rows at a time.

    Postings must be sorted by tile, then by descending suffix norm. A chunk may span many small tiles.
    """
    tile_ids, previous_terms, suffix_norms, as_row, as_column = (
        to_numpy(postings[name])
        for name in ("tile", "previous", "remaining", "as_row", "as_column")
    )
    sketches = unpack_rows(
        postings["sketch"], np.uint8, postings["sketch"][0].as_buffer().size
    )
    rows = np.flatnonzero(as_row)
    columns = np.flatnonzero(as_column)
    column_tiles = tile_ids[columns]
    column_sketches = sketches[columns].astype(np.float32)
    for row_start in range(0, len(rows), _SCREEN_ROWS):
        chunk_rows = rows[row_start : row_start + _SCREEN_ROWS]
        if as_column[chunk_rows[0]]:
            # Postings that are both row and column form a symmetric tile, so only the upper triangle is needed.
            col_start = np.searchsorted(columns, chunk_rows[0])
        else:
            col_start = np.searchsorted(column_tiles, tile_ids[chunk_rows[0]])
        chunk_cols = columns[
            col_start : np.searchsorted(column_tiles, tile_ids[chunk_rows[-1]], "right")
        ]
        candidate_cols = np.flatnonzero(
            suffix_norms[chunk_cols] * suffix_norms[chunk_rows].max() >= threshold
        )
        if len(candidate_cols):
            bounds = (
                sketches[chunk_rows].astype(np.float32)
                @ column_sketches[col_start : col_start + candidate_cols[-1] + 1].T
            )
            i, j = np.divmod(
                np.flatnonzero(bounds >= threshold * _LEVELS**2), bounds.shape[1]
            )
            i, j = chunk_rows[i], chunk_cols[j]
            is_candidate = (tile_ids[i] == tile_ids[j]) & (
                suffix_norms[i] * suffix_norms[j] >= threshold
            )
            # Documents that also share the previous term were already compared under that term.
            is_new = (previous_terms[i] != previous_terms[j]) & (
                ~as_column[i] | (i < j)
            )
            yield i[is_candidate & is_new], j[is_candidate & is_new]


def _build_tiled_postings(
    vectors: Lookup, threshold: float, across_sides: bool, n_draws: int | None
) -> DataFrame:
    """Return one row per document, prefix term and ``tile`` of that term, flagged ``as_row``, ``as_column`` or both."""
    blocked, n_postings = _build_blocked_postings(vectors, threshold, n_draws)
    replicated = blocked.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    block, other = F.col("block"), F.col("other")
    as_row, as_column = (
        (F.col("is_left"), ~F.col("is_left"))
        if across_sides
        else (block <= other, block >= other)
    )
    tile = F.when(as_row, F.xxhash64("term", block, other)).otherwise(
        F.xxhash64("term", other, block)
    )
    # Most terms have few postings, so their tiles are bundled. Each tile of a frequent term gets its own bundle.
    n_bundles = n_postings // _POSTINGS_PER_STEP + 1
    bundle = F.when(F.col("n_blocks") == 1, F.pmod(tile, F.lit(n_bundles))).otherwise(
        tile
    )
    tiled = replicated.withColumns(
        {"bundle": bundle, "tile": tile, "as_row": as_row, "as_column": as_column}
    )
    return tiled.drop("is_left", "n_blocks", "block", "other")


def _generate_candidate_pairs(
    tiled: DataFrame, threshold: float, most_partners: float
) -> DataFrame:
    """Generate candidate pairs ``(a, b)`` to score.

    If a document has more than ``most_partners`` candidates in a tile, it and its candidates are emitted as dense
    group members ``(a, crowd)`` instead.
    """
    schema = pa.schema(dict.fromkeys(("a", "b", "crowd"), pa.int64()))

    def generate_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = pa.Table.from_batches(batches).sort_by(
            [("tile", "ascending"), ("remaining", "descending")]
        )
        doc_ids = to_numpy(postings["doc"])
        terms = to_numpy(postings["term"])
        in_dense_group = np.zeros(len(postings), bool)
        for i, j in _filter_pairs_by_bounds(postings, threshold):
            _, inverse, n_candidates = np.unique(
                i, return_inverse=True, return_counts=True
            )
            within_limit = n_candidates[inverse] <= most_partners
            in_dense_group[i[~within_limit]] = in_dense_group[j[~within_limit]] = True
            yield pa.record_batch(
                [
                    doc_ids[i[within_limit]],
                    doc_ids[j[within_limit]],
                    pa.nulls(within_limit.sum(), pa.int64()),
                ],
                schema=schema,
            )
        yield pa.record_batch(
            [
                doc_ids[in_dense_group],
                pa.nulls(in_dense_group.sum(), pa.int64()),
                terms[in_dense_group],
            ],
            schema=schema,
        )

    return tiled.groupBy("bundle").applyInArrow(
        generate_pairs, "a bigint, b bigint, crowd bigint"
    )


def _dot_products(pairs: pa.RecordBatch) -> np.ndarray:
    """Compute sparse dot products. Terms are offset per pair so that one hash lookup finds all shared terms."""
    left_pair = list_parent_indices(list_lengths(pairs["left_terms"]))
    right_pair = list_parent_indices(list_lengths(pairs["right_terms"]))
    left_keys = list_values(pairs["left_terms"]) + left_pair * _PAIR_SHIFT
    right_keys = list_values(pairs["right_terms"]) + right_pair * _PAIR_SHIFT
    right_idx = to_numpy(pc.index_in(left_keys, pa.array(right_keys)).fill_null(-1))
    shared = np.flatnonzero(right_idx >= 0)
    products = (
        list_values(pairs["left_weights"])[shared]
        * list_values(pairs["right_weights"])[right_idx[shared]]
    )
    return np.bincount(left_pair[shared], products, len(pairs))


def compute_pair_similarities(pairs: pa.RecordBatch) -> np.ndarray:
    """Compute the similarity for each row of ``(left_terms, left_weights, right_terms, right_weights)``."""
    sizes = list_lengths(pairs["left_terms"]) + list_lengths(pairs["right_terms"])
    return np.concatenate(
        [_dot_products(chunk) for chunk in split_batch(pairs, sizes, _TERMS_PER_LOOKUP)]
    ).astype(float)


def _split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` is possibly in ``keys`` and definitely not."""
    slot = F.pmod(F.xxhash64(key), F.lit(_FILTER_SLOTS))
    key_slots = F.broadcast(checkpoint(keys.select(slot.alias("slot")).distinct()))
    return df.join(key_slots, slot == F.col("slot"), "left_semi"), df.join(
        key_slots, slot == F.col("slot"), "left_anti"
    )


def _one_per_kind(docs: DataFrame) -> DataFrame:
    return docs.groupBy("is_left", "kind").agg(
        F.min("doc").alias("doc"),
        F.first("terms").alias("terms"),
        F.first("weights").alias("weights"),
    )


def _deduplicate_vectors(
    docs: DataFrame, duplicate_keys: DataFrame | None = None
) -> Lookup:
    """Return one ``vector`` per side and fingerprint, keyed by its smallest ``doc``.

    If ``duplicate_keys`` lists the fingerprints that have duplicates, the other rows need no shuffle.
    """
    if duplicate_keys is None:
        deduplicated = _one_per_kind(docs)
    else:
        possible_duplicates, unique_docs = _split_by_keys(docs, duplicate_keys, "kind")
        merged = _one_per_kind(possible_duplicates)
        deduplicated = merged.union(unique_docs.select(merged.columns))
    vectors = deduplicated.select(
        "doc", F.struct("is_left", "kind", "terms", "weights").alias("vector")
    )
    return Lookup(vectors, "doc", mean_terms=F.avg(F.size("vector.terms")))


def _search_candidates(
    vectors: Lookup,
    min_sim: float,
    across_sides: bool,
    most_partners: float = math.inf,
    n_draws: int | None = None,
) -> DataFrame:
    if not _SLACK < min_sim <= 1:
        raise ValueError(f"min_sim must be above 0 and at most 1, not {min_sim}")
    threshold = min_sim - _SLACK
    candidates = _generate_candidate_pairs(
        _build_tiled_postings(vectors, threshold, across_sides, n_draws),
        threshold,
        most_partners,
    )
    if not across_sides:
        candidates = candidates.select(F.least("a", "b"), F.greatest("a", "b"), "crowd")
    # Pairs are small but expensive to score, so partition them by count rather than by byte size.
    return checkpoint(
        repartition_by_keys(
            candidates.toDF("left_doc", "right_doc", "crowd"), "left_doc", "right_doc"
        ).distinct()
    )


def _scored(candidates: DataFrame, vectors: Lookup, min_sim: float) -> DataFrame:
    pairs = candidates.filter(F.col("crowd").isNull())
    for side, other in (("left", "right"), ("right", "left")):
        joined = vectors.join(
            pairs.withColumn("doc", F.col(f"{side}_doc")), [f"{other}_doc"]
        )
        pairs = joined.withColumns(
            {
                f"{side}_{name}": F.col("vector")[name]
                for name in ("kind", "terms", "weights")
            }
        )
        pairs = pairs.drop("doc", "vector")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sims = compute_pair_similarities(batch)
            scored = batch.select(["left_kind", "right_kind"]).append_column(
                "sim", pa.array(sims)
            )
            yield scored.filter(
                quantize_similarities(sims) >= quantize_similarities(min_sim)
            )

    return pairs.mapInArrow(
        verify_pairs,
        pairs.select("left_kind", "right_kind").schema.add("sim", "double"),
    )


def similarity_join_across_sides(
    docs: DataFrame, min_sim: float
) -> tuple[DataFrame, DataFrame]:
    """Match left and right fingerprints in ``(is_left, doc, kind, terms, weights)`` that score at least ``min_sim``.

    Enumerating the pairs in a large group of near-duplicates is quadratic. Each matching pair therefore either appears
    in the edges ``(left_kind, right_kind, sim)`` or has both endpoints in one dense group ``(is_left, kind, crowd)``.
    """
    vectors = _deduplicate_vectors(docs)
    candidates = _search_candidates(
        vectors,
        min_sim,
        across_sides=True,
        most_partners=TILE_ROWS.of(docs.sparkSession) // 8,
    )
    group_members = candidates.filter(F.col("crowd").isNotNull()).select(
        F.col("left_doc").alias("doc"), "crowd"
    )
    fingerprints = vectors.table.select("doc", "vector.is_left", "vector.kind")
    return _scored(candidates, vectors, min_sim), group_members.join(
        fingerprints, "doc"
    ).drop("doc")


def similarity_self_join(
    vectors: DataFrame, min_sim: float, n_draws: int | None = None
) -> DataFrame:
    """Return all pairs ``(left_doc < right_doc, sim)`` from ``(doc, terms, weights)`` that score at least ``min_sim``.

    With ``n_draws``, that many keys are sampled per document and only documents that share a key are compared. This
    misses a few pairs, but never exact duplicates, and every ``sim`` is still exact.
    """
    docs = checkpoint(
        vectors.filter(F.size("terms") > 0).withColumns(
            {"kind": vector_fingerprint(), "is_left": F.lit(True)}
        )
    )
    skewed_keys = _find_skewed_keys(docs, "kind", TILE_ROWS.of(vectors.sparkSession))
    blocked = _assign_blocks(docs.select("kind", "doc"), skewed_keys)
    doc_groups = Lookup(
        blocked.groupBy("kind", "block").agg(F.collect_list("doc").alias("docs")),
        "kind",
    )
    # A fingerprint has duplicates if one of its blocks holds several documents or it spans several blocks.
    duplicate_keys = (
        doc_groups.table.filter(F.size("docs") > 1)
        .select("kind")
        .union(skewed_keys.table.select("kind"))
        .distinct()
    )
    unique_vectors = _deduplicate_vectors(docs, duplicate_keys)
    candidates = _search_candidates(
        unique_vectors, min_sim, across_sides=False, n_draws=n_draws
    )
    candidate_docs = candidates.select(
        F.explode(F.array("left_doc", "right_doc")).alias("doc")
    )
    candidate_vectors, _ = _split_by_keys(unique_vectors.table, candidate_docs, "doc")
    matches = _scored(candidates, Lookup(candidate_vectors, "doc"), min_sim)
    pairs = matches.union(duplicate_keys.select("kind", "kind", F.lit(1.0)))
    if not doc_groups.is_small:
        pairs = checkpoint(pairs)
    # Repartition by block after joining each side, so the pairs of a large group are written by many tasks.
    for side, partition_cols in (
        ("left", ["right_kind"]),
        ("right", ["left_kind", "left_block"]),
    ):
        joined = doc_groups.join(
            pairs.withColumn("kind", F.col(f"{side}_kind")), partition_cols, "inner"
        ).drop("kind")
        joined = joined.withColumnsRenamed(
            {"block": f"{side}_block", "docs": f"{side}_docs"}
        )
        pairs = repartition_by_keys(
            joined, *partition_cols, f"{side}_kind", f"{side}_block"
        )
    doc_pairs = pairs.withColumn("a", F.explode("left_docs")).withColumn(
        "b", F.explode("right_docs")
    )
    unique_pairs = doc_pairs.filter(
        (F.col("left_kind") != F.col("right_kind")) | (F.col("a") < F.col("b"))
    )
    return unique_pairs.select(
        F.least("a", "b").alias("left_doc"),
        F.greatest("a", "b").alias("right_doc"),
        "sim",
    )
