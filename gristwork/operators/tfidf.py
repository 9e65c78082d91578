"""Smoothed TF-IDF: the term weight is ``count * (ln((1 + N) / (1 + df)) + 1)``, L2-normalized per document.

MLlib's ``IDF`` omits the final ``+ 1`` and holds its vocabulary in one process; here the vocabulary stays distributed.
The input is a DataFrame with a ``text`` column. Its other columns identify the document and are passed through.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gristwork.functions.arrays import let
from gristwork.functions.text import terms
from gristwork.operators.lookup import Lookup
from gristwork.operators.ordering import add_row_numbers
from gristwork.workspace import spread

N_SLOTS = 1 << 20

# Maps a text column to the array of features to count: terms or their hashes.
FeatureExtractor = Callable[[str], Column]


def term_ids(text: str) -> Column:
    """Hash terms to 64-bit IDs, which are compact keys for comparing documents when the term text is not needed."""
    return F.transform(terms(text), lambda term: F.xxhash64(term))


def term_slots(text: str, n_slots: int = N_SLOTS) -> Column:
    """Hash terms into ``n_slots`` buckets, which bounds the model size regardless of the vocabulary size."""
    return F.transform(
        terms(text), lambda term: F.pmod(F.xxhash64(term), F.lit(n_slots)).cast("int")
    )


def _idf(n_docs: Column) -> Column:
    return F.log((n_docs + 1) / (F.col("df") + 1)) + 1


def _document_frequencies(
    docs: DataFrame, features: FeatureExtractor, corpus_key: Sequence[str] = ()
) -> DataFrame:
    doc_terms = docs.select(
        *corpus_key, F.explode(F.array_distinct(features("text"))).alias("term")
    )
    return doc_terms.groupBy(*corpus_key, "term").agg(F.count("*").alias("df"))


def _ids(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name != "text"]


def _counts_by_lookup(
    docs: DataFrame, features: FeatureExtractor, corpus_key: Sequence[str]
) -> DataFrame:
    """Compute ``term_count`` and ``df`` for corpora of any size by joining a document frequency lookup table."""
    id_cols = _ids(docs)
    frequencies = Lookup(
        _document_frequencies(spread(docs, *id_cols), features, corpus_key),
        *corpus_key,
        "term",
    )
    # Text is smaller than its exploded terms. Repartition first so that counting and normalizing need no shuffle.
    partitioned = spread(docs.repartition(*id_cols), *id_cols)
    occurrences = partitioned.select(
        *id_cols, F.explode_outer(features("text")).alias("term")
    )
    counts = occurrences.groupBy(*id_cols, "term").agg(
        F.count("*").cast("int").alias("term_count")
    )
    return frequencies.join(counts, id_cols)


def _counts_within_partition(
    docs: DataFrame, features: FeatureExtractor, corpus_key: Sequence[str]
) -> DataFrame:
    """Compute ``term_count`` and ``df`` for single-partition corpora. Both counts share one sort by term."""
    id_cols = _ids(docs)
    occurrences = docs.select(*id_cols, F.explode_outer(features("text")).alias("term"))
    per_term = Window.partitionBy(*corpus_key, "term")
    by_doc = per_term.orderBy(*(name for name in id_cols if name not in corpus_key))
    counts = occurrences.withColumns(
        {
            "term_count": F.count("*")
            .over(by_doc.rangeBetween(Window.currentRow, Window.currentRow))
            .cast("int"),
            "is_first": F.row_number().over(by_doc) == F.rank().over(by_doc),
        }
    )
    return (
        counts.filter("is_first")
        .drop("is_first")
        .withColumn("df", F.count("*").over(per_term))
    )


def _raw_weights(
    docs: DataFrame,
    features: FeatureExtractor,
    corpus_key: Sequence[str] = (),
    n_docs: Column | None = None,
    small_corpora: bool = False,
) -> DataFrame:
    """Return unnormalized weights per document and term. A document without terms gets one row with a null term."""
    counts = (_counts_within_partition if small_corpora else _counts_by_lookup)(
        docs, features, corpus_key
    )
    idf = _idf(F.lit(docs.count()) if n_docs is None else n_docs)
    return counts.withColumn("weight", F.col("term_count") * idf)


def fit_vocabulary(docs: DataFrame) -> DataFrame:
    """Fit the vocabulary ``(term, term_no, df, idf)``, with terms numbered from 0 in code point order."""
    numbered = add_row_numbers(
        _document_frequencies(spread(docs, *_ids(docs)), terms), "term_no", ["term"]
    )
    return numbered.select(
        "term", "term_no", "df", _idf(F.lit(docs.count())).alias("idf")
    )


def compute_term_weights(docs: DataFrame) -> DataFrame:
    """Return TF-IDF vectors in long format: one row of ``term_count`` and ``weight`` per document and term."""
    id_cols = _ids(docs)
    raw_weights = _raw_weights(docs, terms).filter(F.col("term").isNotNull())
    l2_norm = F.sqrt(
        F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*id_cols))
    )
    return raw_weights.select(
        *id_cols, "term", "term_count", (F.col("weight") / l2_norm).alias("weight")
    )


def build_sparse_vectors(
    docs: DataFrame,
    features: FeatureExtractor = term_ids,
    *,
    corpus_key: Sequence[str] = (),
    n_docs: Column | None = None,
    rarest_first: bool = False,
    small_corpora: bool = False,
) -> DataFrame:
    """Return one row per document with ``terms`` and ``weights`` arrays, sorted by term or rarest term first.

    With a ``corpus_key``, each group of documents is a separate corpus, and ``n_docs`` gives its size.
    Set ``small_corpora`` only if each corpus fits in one task. Input partitioned by that key then needs no shuffle.
    """
    raw_weights = _raw_weights(docs, features, corpus_key, n_docs, small_corpora)
    entry = F.when(
        F.col("term").isNotNull(),
        F.struct(*(["df"] if rarest_first else []), "term", "weight"),
    )
    doc_entries = raw_weights.groupBy(*_ids(docs)).agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    weights = F.col("entries.weight")
    l2_norm = F.sqrt(
        F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    normalized = let(
        l2_norm, lambda norm: F.transform(weights, lambda weight: weight / norm)
    )
    return doc_entries.withColumns(
        {"terms": F.col("entries.term"), "weights": normalized}
    ).drop("entries")
