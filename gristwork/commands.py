"""CLI commands. Each one reads its inputs from the given paths and calls the corresponding job."""

import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gristwork.jobs import annotation, cells, clustering, matching, relations
from gristwork.jobs import grades as grade_jobs
from gristwork.operators.cells import current_messages
from gristwork.operators.features import FeatureSpec
from gristwork.operators.grades import CHART_GRADES
from gristwork.operators.kmeans import Centroids
from gristwork.operators.layers import Annotator
from gristwork.operators.linear_model import LinearModel
from gristwork.operators.paragraph_steps import Settings
from gristwork.operators.paragraph_vectors import ParagraphModel
from gristwork.operators.relations import RELATION_FEATURES
from gristwork.operators.word_model import WordModel
from gristwork.plans.catalog import named_queries
from gristwork.sources.cell_tables import CellTable, CellTables
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import stream_folder
from gristwork.sources.text_files import list_files, read_corpus, read_csv, read_lines
from gristwork.streaming.cells import start_cell_upsert, start_pending_dumps
from gristwork.streaming.grades import start_grade_totals
from gristwork.streaming.models import start_centroid_updates, start_valid_relations
from gristwork.streaming.posts import start_annotation, start_clustering
from gristwork.streaming.runner import StreamRun


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a dataset directory; write the result to a new Parquet directory or show its first rows."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    result = queries[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def grade_distribution(
    spark: SparkSession,
    files: Sequence[str],
    output: str,
    grades: Sequence[str] = CHART_GRADES,
) -> None:
    """Compute and save the grade distribution by subject, instructor and course from grade CSV files."""
    grade_jobs.publish_distribution(read_lines(spark, files), output, grades)


def grade_ingest(spark: SparkSession, files: Sequence[str], output: str) -> None:
    """Load grade CSV files into a typed table, skipping files that were already ingested."""
    grade_jobs.ingest_uploads(read_lines(spark, files), output)


def grade_totals(spark: SparkSession, sections: str, totals: str) -> None:
    """Rebuild the stored course totals from a Parquet table of sections."""
    grade_jobs.publish_totals(spark.read.parquet(sections), totals)


def grade_merge(spark: SparkSession, files: Sequence[str], totals: str) -> None:
    """Merge grade CSV files into the stored course totals, skipping files that were already merged."""
    grade_jobs.merge_uploads(read_lines(spark, files), totals)


def grade_chart(
    spark: SparkSession,
    sections: str,
    totals: str,
    subject: str | None = None,
    instructor: str | None = None,
) -> None:
    """Print a chart's data as JSON Lines. Defaults to the first subject and its first instructor."""
    _print_chart(
        grade_jobs.load_chart(spark.read.parquet(sections), totals, subject, instructor)
    )


def grade_dashboard(spark: SparkSession, files: Sequence[str], output: str) -> None:
    """Precompute and save the filter options and totals for dashboard-chart from grade CSV files."""
    grade_jobs.publish_dashboard(read_lines(spark, files), output)


def dashboard_chart(
    spark: SparkSession,
    dashboard: str,
    subject: str | None = None,
    instructor: str | None = None,
) -> None:
    """Print a chart from a stored dashboard as JSON Lines. Defaults to the first subject and its first instructor."""
    _print_chart(grade_jobs.dashboard_chart(spark, dashboard, subject, instructor))


def _print_chart(chart: DataFrame) -> None:
    for row_json in (
        chart.orderBy("course_title", "grade_no").toJSON().toLocalIterator()
    ):
        print(row_json)


def upsert(spark: SparkSession, puts: str, table: str, name: str, report: str) -> None:
    """Upsert the puts whose target table is NAME into a cell table."""
    cells.upsert_puts(
        spark.read.parquet(puts),
        CellTable(spark, table).create_if_absent().checked(),
        name,
        report,
    )


def route_puts(spark: SparkSession, puts: str, tables: str, report: str) -> None:
    """Route each put to its target cell table under a common root directory."""
    cells.route_puts(spark.read.parquet(puts), CellTables(spark, tables), report)


def compact(spark: SparkSession, table: str, output_table: str | None = None) -> None:
    """Drop a cell table's superseded versions, in place or in a copy, preserving lineage columns such as batch id."""
    if output_table:
        CellTable(spark, table).checked().with_stored_lineage().copy_to(
            output_table, current_only=True
        )
    else:
        cells.compact_table(CellTable(spark, table)).show()


def export_messages(spark: SparkSession, table: str, output: str) -> None:
    """Export the latest message for each post."""
    cells.export_messages(CellTable(spark, table), output)


def load_dumps(spark: SparkSession, dumps: str, output: str) -> None:
    """Parse serialized rows into cells."""
    cells.load_dumps(spark.read.parquet(dumps), output)


def stamp(
    spark: SparkSession,
    dumps: str,
    table: str,
    report: str,
    column: str = cells.CATEGORY_CELL,
    value: str = cells.CATEGORY_VALUE,
) -> None:
    """Upsert one constant cell into a table for each serialized row."""
    cells.upsert_constant_cell(
        spark.read.parquet(dumps), CellTable(spark, table), report, column, value
    )


def match(
    spark: SparkSession, files: Sequence[str], output: str, hashed: bool = False
) -> None:
    """Match each left document to one right document within each task file."""
    matching.answer_tasks(
        read_lines(spark, files), output, hashed, list_files(spark, files)
    )


def classify(
    spark: SparkSession,
    records: str,
    model: str,
    report: str,
    csv: bool = False,
    drop: Sequence[str] = RELATION_FEATURES.dropped,
    numbers: Sequence[str] = RELATION_FEATURES.numbers,
    label: str = RELATION_FEATURES.label,
    positive: str = RELATION_FEATURES.positive,
    c: float = 1.0,
) -> None:
    """Train a linear SVM on a Parquet table or on CSV files with a header, and show its training accuracy.

    All columns except the label, record_no and the dropped columns are used as features. Malformed CSV records are
    written to the report's 'unreadable' table.
    """
    df, malformed = (
        read_csv(spark, records, numbers=numbers)
        if csv
        else (spark.read.parquet(records), None)
    )
    spec = FeatureSpec.infer(df.drop("record_no"), drop, numbers, label, positive)
    relations.train_classifier(
        df, model, report, spec, c, **({"unreadable": malformed} if csv else {})
    ).show()


def score(
    spark: SparkSession, records: str, model: str, output: str, csv: bool = False
) -> None:
    """Score a Parquet table, or CSV files with a header, with a saved linear model."""
    linear_model = LinearModel.load(spark, model)
    store = CommitFolder(spark, output)
    if csv:
        scored, malformed = relations.score_csv(spark, records, linear_model)
        store.commit(scored=scored, unreadable=malformed)
    else:
        store.commit(scored=linear_model.score(spark.read.parquet(records)))


def score_posts(
    spark: SparkSession, table: str, phrases: str, records: str, output: str
) -> None:
    """Score the drug and side-effect pairs of every post with an SVM trained on the labelled records."""
    posts = current_messages(CellTable(spark, table).checked().versions())
    relations.score_posts(
        posts, spark.read.parquet(phrases), spark.read.parquet(records), output
    )


def train_embeddings(
    spark: SparkSession, corpus: str, model: str, epochs: int = Settings.epochs
) -> None:
    """Train paragraph vectors on a text file with one document per line."""
    clustering.train_embeddings(
        read_corpus(spark, corpus), model, Settings(epochs=epochs)
    )


def train_centroids(
    spark: SparkSession, vectors: str, centroids: str, k: int = 2
) -> None:
    """Fit k-means on the 'embedding' column of a Parquet table and save the centroids."""
    clustering.train_centroids(spark.read.parquet(vectors), centroids, k).show()


def cluster_posts(
    spark: SparkSession,
    table: str,
    model: str,
    infer: bool = False,
    centroids: str | None = None,
    k: int = 2,
) -> None:
    """Write a cluster assignment and a flag for each pending post, using saved centroids or fitting new ones.

    Each post is embedded as the mean of its word vectors, or as a paragraph vector with --infer.
    """
    posts = CellTable(spark, table).checked()
    embedder = (
        ParagraphModel.load(spark, model).for_inference()
        if infer
        else WordModel.load(spark, model)
    )
    if centroids:
        clustering.assign_pending(posts, embedder, Centroids.load(spark, centroids))
    else:
        clustering.cluster_pending(posts, embedder, k)


def cluster_dumps(
    spark: SparkSession, dumps: str, model: str, table: str, report: str, k: int = 2
) -> None:
    """Cluster the pending messages in serialized rows using paragraph vectors, and write the cells to a table."""
    embedder = ParagraphModel.load(spark, model).for_inference()
    clustering.cluster_dumps(
        spark.read.parquet(dumps), embedder, CellTable(spark, table), report, k
    )


def annotate(
    spark: SparkSession,
    input_table: str,
    output_table: str,
    lexicon: str,
    phrases: str,
    batch_id: str = annotation.NEW_BATCH,
    only_new: bool = False,
) -> None:
    """Write 16 annotation cells per post. The default batch id is the start time in epoch milliseconds."""
    batch_id = annotation.resolve_batch_id(batch_id)
    annotator = Annotator(spark.read.parquet(lexicon), spark.read.parquet(phrases))
    annotation.annotate_table(
        CellTable(spark, input_table).checked(),
        output_table,
        annotator,
        batch_id,
        not only_new,
    )


def annotate_with(
    spark: SparkSession,
    input_table: str,
    output_table: str,
    loader: str,
    layers: Sequence[str],
    family: str = "own",
    batch_id: str = annotation.NEW_BATCH,
) -> None:
    """Write the spans predicted by a custom model. LOADER is the module:function that loads it on an executor."""
    posts = CellTable(spark, input_table).checked()
    annotation.annotate_with_model(
        posts, output_table, pkgutil.resolve_name(loader), layers, family, batch_id
    )


def stream_puts(
    spark: SparkSession,
    source: str,
    tables: str,
    report: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream puts from a directory and upsert them into their target tables."""
    puts = stream_folder(spark, source, "post_puts")
    start_cell_upsert(
        puts, CellTables(spark, tables), report, StreamRun(checkpoint, every)
    ).awaitTermination()


def stream_dumps(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream serialized rows from a directory and write out their pending messages."""
    dumps = stream_folder(spark, source, "post_dumps")
    start_pending_dumps(dumps, output, StreamRun(checkpoint, every)).awaitTermination()


def stream_grades(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream sections from a directory and update the course totals."""
    sections = stream_folder(spark, source, "course_grades")
    start_grade_totals(
        sections, output, StreamRun(checkpoint, every)
    ).awaitTermination()


def stream_relations(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream relation candidates from a directory and publish those classified as valid."""
    candidates = stream_folder(spark, source, "relation_candidates")
    stream_run = StreamRun(checkpoint, every)
    start_valid_relations(
        candidates, LinearModel.load(spark, model), output, stream_run
    ).awaitTermination()


def stream_centroids(
    spark: SparkSession,
    source: str,
    centroids: str,
    checkpoint: str,
    k: int = 2,
    memory: float = 1.0,
    every: str | None = None,
) -> None:
    """Stream vectors from a directory and refit centroids per micro-batch. MEMORY is the decay factor for past data."""
    vectors = stream_folder(spark, source, "doc_vectors")
    start_centroid_updates(
        vectors, centroids, StreamRun(checkpoint, every), k, memory=memory
    ).awaitTermination()


def stream_clusters(
    spark: SparkSession,
    source: str,
    output_table: str,
    model: str,
    centroids: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream post cells from a directory and assign the posts to saved centroids."""
    versions = stream_folder(spark, source, "post_cells")
    stream_run = StreamRun(checkpoint, every)
    embedder = WordModel.load(spark, model)
    saved_centroids = Centroids.load(spark, centroids)
    start_clustering(
        versions, embedder, saved_centroids, CellTable(spark, output_table), stream_run
    ).awaitTermination()


def stream_annotations(
    spark: SparkSession,
    source: str,
    output_table: str,
    lexicon: str,
    phrases: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream post cells from a directory and keep the posts' annotations up to date."""
    versions = stream_folder(spark, source, "post_cells")
    stream_run = StreamRun(checkpoint, every)
    annotator = Annotator(spark.read.parquet(lexicon), spark.read.parquet(phrases))
    start_annotation(versions, annotator, output_table, stream_run).awaitTermination()
