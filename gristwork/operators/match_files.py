"""Parse and match task files: a count ``n``, ``n`` left documents, a separator line and ``n`` right documents.

The input is a DataFrame of lines with columns ``(file_id, byte_pos, line_text)``.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.functions.parsing import matches
from gristwork.limits import TASK_ROWS, TILE_ROWS, TILE_TERMS
from gristwork.operators.large_tasks import match_close_first, rank_close_first
from gristwork.operators.lookup import Lookup
from gristwork.operators.matching import match_pool
from gristwork.operators.ordering import add_row_numbers
from gristwork.operators.tfidf import FeatureExtractor, build_sparse_vectors, term_ids
from gristwork.operators.tiles import (
    best_pairs,
    score_overlapping_pairs,
    get_pair_tile_rows,
)
from gristwork.workspace import checkpoint, repartition_by_keys

# Clamp the header count to avoid overflow. No file has this many lines, so validation is unaffected.
_MAX_COUNT = 2**61


class TaskFiles:
    """Parse task files and score, rank or match their documents. Positions within each side are 1-based.

    Set ``small`` only if every file fits in one tile. Each file is then parsed and vectorized within its partition.
    """

    def __init__(self, lines: DataFrame, small: bool = False):
        self._unparsed, self._small = lines, small

    @cached_property
    def _lines(self) -> DataFrame:
        text = F.col("line_text")
        header_count = F.when(
            matches(text, " *+[0-9]++ *+"),
            F.least(text.try_cast("bigint"), F.lit(_MAX_COUNT)),
        )
        numbered = add_row_numbers(
            self._unparsed,
            "line_no",
            ["byte_pos"],
            ["file_id"],
            group_size="n_lines",
            first_values={"n": header_count},
            small_groups=self._small,
        )
        n, line_no = F.col("n"), F.col("line_no")
        is_left = line_no.between(1, n)
        is_right = line_no.between(n + 2, 2 * n + 1)
        is_truncated = F.col("n_lines") < 2 * n + 2
        reason = F.when(n.isNull(), "the first line is not a count").when(
            is_truncated, "fewer lines than the count needs"
        )
        return numbered.withColumns(
            {
                "reason": reason,
                "side": F.when(is_left, "left")
                .when(is_right, "right")
                .otherwise("other"),
                "doc_no": F.when(is_left, line_no)
                .when(is_right, line_no - n - 1)
                .cast("int"),
            }
        )

    @property
    def _documents(self) -> DataFrame:
        return self._lines.filter(F.col("reason").isNull() & (F.col("line_no") > 0))

    def _by_size(self, tile_rows: int) -> tuple["TaskFiles", "TaskFiles"]:
        """Split the input into files guaranteed to fit in one tile, partitioned by file ID, and all other lines."""
        lines = self._unparsed
        file_sizes = lines.groupBy("file_id").agg(
            F.count("*").alias("n_lines"),
            F.sum(F.octet_length("line_text")).alias("n_bytes"),
        )
        # Allow two extra lines for the header and separator. The byte count is an upper bound on the term count.
        exceeds_limits = (F.col("n_lines") > 2 * tile_rows + 2) | (
            F.col("n_bytes") > TILE_TERMS.of(lines.sparkSession)
        )
        large_files = Lookup(
            file_sizes.filter(exceeds_limits).select(
                "file_id", F.lit(True).alias("is_large")
            ),
            "file_id",
        )
        flagged = large_files.join(lines, ["byte_pos"])
        # A null file ID never matches the lookup, so its size is unknown and it must be treated as large.
        fits_tile = F.col("is_large").isNull() & F.col("file_id").isNotNull()
        small_file_lines = repartition_by_keys(
            flagged.filter(fits_tile).drop("is_large"), "file_id"
        )
        return TaskFiles(small_file_lines, small=True), TaskFiles(
            flagged.filter(~fits_tile).drop("is_large")
        )

    def documents(self) -> DataFrame:
        """Return the non-header lines of valid files. Separators and trailing lines have ``side`` set to ``other``."""
        return self._documents.select(
            "file_id", "byte_pos", "side", "doc_no", "line_text"
        )

    def invalid_files(self, file_ids: DataFrame | None = None) -> DataFrame:
        """Return each invalid file with a reason. Empty files have no lines, so they appear only if in ``file_ids``."""
        files = self._lines.filter(F.col("line_no") == 0).select(
            "file_id", "n_lines", "reason"
        )
        invalid = files.filter(F.col("reason").isNotNull())
        if file_ids is None:
            return invalid
        return invalid.union(
            file_ids.join(files, "file_id", "left_anti").selectExpr(
                "*", "0", "'the file is empty'"
            )
        )

    def _vectors(self, features: FeatureExtractor) -> DataFrame:
        """Build TF-IDF vectors, treating each file as a separate corpus.

        All non-header lines contribute to the weights, but only left and right documents are returned.
        """
        docs = self._documents.selectExpr(
            "file_id AS task",
            "line_no",
            "n_lines",
            "n AS side_size",
            "side",
            "doc_no",
            "line_text AS text",
        )
        n_docs = F.col("n_lines") - 1
        vectors = build_sparse_vectors(
            docs,
            features,
            corpus_key=["task"],
            n_docs=n_docs,
            rarest_first=True,
            small_corpora=self._small,
        )
        doc_vectors = vectors.filter(F.col("side") != "other").withColumn(
            "is_left", F.col("side") == "left"
        )
        doc_vectors = doc_vectors.selectExpr(
            "task", "side_size", "is_left", "bigint(doc_no) AS doc", "terms", "weights"
        )
        # Skip the checkpoint for small files: their vectors are read once, and it would lose partitioning metadata.
        return doc_vectors if self._small else checkpoint(doc_vectors)

    def scored_pairs(self) -> DataFrame:
        """Return the similarity of every left-right pair within a file that shares at least one term."""
        small, large = self._by_size(get_pair_tile_rows(self._unparsed.sparkSession))
        pairs = score_overlapping_pairs(
            small._vectors(term_ids), ["task"], small_groups=True
        )
        return _to_file_positions(
            pairs.unionByName(
                score_overlapping_pairs(large._vectors(term_ids), ["task"])
            )
        )

    def ranked_pairs(self, k: int) -> DataFrame:
        """Return the ``k`` most similar pairs in each file."""
        spark = self._unparsed.sparkSession
        small, large = self._by_size(min(TILE_ROWS.of(spark), TASK_ROWS.of(spark)))
        pairs = best_pairs(small._vectors(term_ids), ["task"], k, small_groups=True)
        return _to_file_positions(
            pairs.unionByName(rank_close_first(large._vectors(term_ids), k)),
            "pair_rank",
        )

    def matches(self, features: FeatureExtractor = term_ids) -> DataFrame:
        """Match each left document to a right document in the same file."""
        return _to_file_positions(match_close_first(self._vectors(features)))

    def pooled_matches(self, min_sim: float) -> DataFrame:
        """Match left to right documents across all files, requiring a similarity of at least ``min_sim``.

        Unmatched left documents are returned with nulls in the match columns.
        """
        doc_lines = self._documents.filter(F.col("side") != "other")
        doc_texts = doc_lines.select(
            "file_id",
            "doc_no",
            (F.col("side") == "left").alias("is_left"),
            F.col("line_text").alias("text"),
        )
        docs = add_row_numbers(doc_texts, "doc", ["file_id", "doc_no", "is_left"])
        pairs = match_pool(
            build_sparse_vectors(
                docs.select("doc", "is_left", "text"), rarest_first=True
            ),
            min_sim,
        )

        def get_positions(side: str) -> DataFrame:
            side_docs = docs.filter(F.col("is_left") == (side == "left"))
            return side_docs.select("doc", "file_id", "doc_no").toDF(
                f"{side}_doc", f"{side}_file", f"{side}_no"
            )

        matched = get_positions("left").join(
            pairs.join(get_positions("right"), "right_doc"), "left_doc", "left"
        )
        return matched.select("left_file", "left_no", "right_file", "right_no", "sim")


def _to_file_positions(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    return pairs.selectExpr(
        "task AS file_id",
        *extra_cols,
        "int(left_doc) AS left_no",
        "int(right_doc) AS right_no",
        "sim",
    )
