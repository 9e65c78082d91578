"""Embed posts ``(row_key, message)`` using a table of word vectors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristwork.functions.text import words
from gristwork.functions.vectors import is_valid_vector
from gristwork.operators.batches import (
    from_matrix,
    list_lengths,
    list_parent_indices,
    to_matrix,
    to_numpy,
)
from gristwork.operators.lookup import Lookup
from gristwork.operators.mapped import MappedTable
from gristwork.operators.shards import Shards
from gristwork.sources.commits import CommitFolder
from gristwork.workspace import round_up_to_core_multiple, checkpoint_with_metrics

DIMENSIONS = 100

# Minimum amount of text that justifies another replica of a large model.
_MIN_BYTES = 128 << 10


@dataclass
class Texts:
    """Encoded documents: the flattened model row indices of their in-vocabulary words, and the count per document."""

    rows: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, documents: pa.Array, vocabulary: pa.Array) -> "Texts":
        # Build the hash table from the documents' words only, since the vocabulary may be far larger.
        tokens = pc.list_flatten(documents)
        is_used = pc.is_in(vocabulary, pc.unique(tokens))
        indices = to_numpy(
            pc.index_in(tokens, vocabulary.filter(is_used)).fill_null(-1)
        )
        in_vocab = indices >= 0
        rows = np.flatnonzero(to_numpy(is_used)).astype(np.int32)[indices[in_vocab]]
        return cls(
            rows,
            np.bincount(
                list_parent_indices(list_lengths(documents))[in_vocab],
                minlength=len(documents),
            ),
        )


# Maps (encoded documents, model table, vector size) to a matrix with one row per document.
Embed = Callable[[Texts, pa.Table, int], np.ndarray]


def mean_of_words(texts: Texts, model: pa.Table, size: int) -> np.ndarray:
    vectors = to_matrix(model["embedding"], size)
    doc_idx = list_parent_indices(texts.lengths)
    n_docs = len(texts.lengths)
    sums = [
        np.bincount(doc_idx, dimension[texts.rows], n_docs)
        for dimension in np.ascontiguousarray(vectors.T)
    ]
    return np.column_stack(sums) / np.maximum(texts.lengths, 1)[:, None]


def _with_words(posts: DataFrame) -> DataFrame:
    return posts.withColumn("words", words("message")).drop("message")


class WordModel:
    """A table with one ``embedding`` per distinct ``word``. Words with a malformed vector are out of vocabulary.

    A model within the broadcast limit is sent to each executor once. For a larger model, the documents are split into
    shards, and each shard is joined to only the words that it uses.

    A method that also samples random words (``draws_words``) would need most of the model in every shard. In that case
    the model is written once and memory-mapped by the tasks. It is shuffled to them only if Arrow cannot access the
    shared directory.
    """

    columns = ("word", "embedding")
    draws_words = False

    def __init__(
        self, table: DataFrame, size: int = DIMENSIONS, method: Embed = mean_of_words
    ):
        valid_words = table.select(*self.columns).where(
            is_valid_vector(F.col("embedding"), size)
        )
        self.size, self._method = size, method
        self._words = Lookup(valid_words, "word", n_words=F.count("*"))
        sc = table.sparkSession.sparkContext
        self._shared = (
            sc.broadcast(self._words.table.toArrow()) if self._words.is_small else None
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, size: int = DIMENSIONS
    ) -> "WordModel":
        """Load a model directory saved by training, or a plain Parquet table of ``(word, embedding)``."""
        store = CommitFolder(spark, path)
        return cls(
            store.latest("words") if store.commits() else spark.read.parquet(path), size
        )

    @cached_property
    def _mapped(self) -> MappedTable | None:
        return (
            MappedTable.store(self._words.table)
            if self.draws_words and not self._shared
            else None
        )

    def _goes_whole(self) -> bool:
        """Return whether a shard would need roughly as much data as the full model."""
        return False

    def _supply(self, shards: Shards) -> DataFrame:
        """Return the model rows that each shard needs."""
        return self._words.join(shards.word_counts(), ["shard"], "inner")

    def _among_copies(self, posts: DataFrame) -> tuple[DataFrame, int]:
        """Assign each post a model replica ID in ``_copy``, and return the posts and the replica count.

        Replicas are memory-mapped or shuffled, one per core. More are added only when the text exceeds their combined
        size, so further replication is bounded by the input size.
        """
        checkpointed, metrics = checkpoint_with_metrics(
            posts, n_bytes=F.sum(F.octet_length("message"))
        )
        n_bytes = metrics["n_bytes"] or 0
        n_copies = round_up_to_core_multiple(
            posts.sparkSession, n_bytes / self._words.measures["n_bytes"]
        )
        n_copies = min(n_copies, n_bytes // _MIN_BYTES + 1)
        return (
            checkpointed.withColumn(
                "_copy", F.pmod(F.xxhash64(*posts.columns), F.lit(n_copies)).cast("int")
            ),
            n_copies,
        )

    def _behind_model(self, posts: DataFrame) -> DataFrame:
        """Replicate the full model to every partition as ``_entry`` rows, sorted before that partition's posts."""
        assigned, n_copies = self._among_copies(posts)
        copy_ids = F.explode(F.sequence(F.lit(0), F.lit(n_copies - 1)))
        entries = self._words.table.select(
            F.struct(*self.columns).alias("_entry"), copy_ids.alias("_copy")
        )
        combined = assigned.unionByName(
            entries, allowMissingColumns=True
        ).repartitionById(n_copies, "_copy")
        return combined.sortWithinPartitions(F.col("_entry").isNull()).drop("_copy")

    def embed(self, posts: DataFrame) -> DataFrame:
        """Replace ``message`` with ``n_words``, ``n_known`` and ``embedding``.

        By default, the embedding is the mean of the in-vocabulary word vectors.
        """
        docs = _with_words(posts)
        passthrough_cols = [name for name in docs.columns if name != "words"]
        embedding_fields = StructType.fromDDL(
            "n_words int, n_known int, embedding array<double>"
        )
        schema = StructType([*docs.select(*passthrough_cols).schema, *embedding_fields])
        arrow_schema = to_arrow_schema(schema)
        size = self.size
        method = self._method
        broadcast_model = self._shared
        mmap_model = self._mapped

        def embed_block(block: pa.Table, model: pa.Table) -> pa.Table:
            texts = Texts.of(block["words"], model["word"])
            results = [
                list_lengths(block["words"]),
                texts.lengths,
                from_matrix(method(texts, model, size)),
            ]
            return pa.table(
                [*(block[name] for name in passthrough_cols), *results],
                schema=arrow_schema,
            )

        def embed_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = broadcast_model.value if broadcast_model else mmap_model.open()
            for batch in batches:
                yield from embed_block(pa.table(batch), model).to_batches()

        def embed_with_shuffled_model(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model_chunks = []
            for batch in batches:
                n_entries = len(batch) - batch["_entry"].null_count
                if n_entries:
                    model_chunks.append(
                        pa.Table.from_struct_array(batch["_entry"][:n_entries])
                    )
                if n_entries < len(batch):
                    model_chunks = [pa.concat_tables(model_chunks).combine_chunks()]
                    yield from embed_block(
                        pa.table(batch[n_entries:]), model_chunks[0]
                    ).to_batches()

        if broadcast_model:
            return docs.mapInArrow(embed_batches, schema)
        if mmap_model:
            assigned, n_copies = self._among_copies(posts)
            return _with_words(assigned.repartitionById(n_copies, "_copy")).mapInArrow(
                embed_batches, schema
            )
        if self._goes_whole():
            return _with_words(self._behind_model(posts)).mapInArrow(
                embed_with_shuffled_model, schema
            )
        shards = Shards(docs, *passthrough_cols)
        return shards.apply(embed_block, shards.docs, self._supply(shards), schema)
