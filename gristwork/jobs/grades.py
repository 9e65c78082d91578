"""Jobs that ingest grade uploads and publish course totals. Uploads are DataFrames of lines from ``read_lines``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.operators.csv_records import (
    accepted_records,
    check_records,
    rejected_lines,
)
from gristwork.operators.grades import (
    CHART_GRADES,
    COURSE_KEY,
    UPLOAD_COLUMNS,
    chart,
    course_totals,
    dashboard_bars,
    default_choice,
    distribution,
    grade_columns,
    numbered_totals,
)
from gristwork.operators.lookup import Lookup
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import create_small_df
from gristwork.workspace import checkpoint


def _sort_for_lookups(totals: DataFrame) -> DataFrame:
    """Sort within partitions so that subject and instructor lookups can skip most pages using Parquet statistics."""
    return totals.sortWithinPartitions(*COURSE_KEY)


def _file_names(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("file_id").cast("string").alias("file_name")).distinct()


def _exclude_files(lines: DataFrame, processed_files: DataFrame) -> DataFrame:
    processed_lookup = Lookup(
        processed_files.withColumn("seen", F.lit(True)), "file_name"
    )
    keyed_lines = lines.withColumn("file_name", F.col("file_id").cast("string"))
    return (
        processed_lookup.join(keyed_lines, ["byte_pos"])
        .filter(F.col("seen").isNull())
        .select(lines.columns)
    )


def ingest_uploads(lines: DataFrame, output: str) -> DataFrame:
    """Incrementally load new files into ``sections`` and ``rejected``, and return all ingested sections."""
    store = CommitFolder(lines.sparkSession, output)
    if store.commits():
        lines = _exclude_files(lines, store.history("files"))
    parsed = checkpoint(check_records(lines, UPLOAD_COLUMNS))
    store.commit(
        sections=accepted_records(parsed),
        rejected=rejected_lines(parsed),
        files=_file_names(parsed),
    )
    return store.history("sections")


def publish_distribution(
    lines: DataFrame, output: str, grades: Sequence[str] = CHART_GRADES
) -> DataFrame:
    """Rebuild ``distribution`` and ``rejected`` from the given uploads, and return the stored distribution."""
    store = CommitFolder(lines.sparkSession, output)
    parsed = checkpoint(check_records(lines, UPLOAD_COLUMNS))
    totals = _sort_for_lookups(course_totals(accepted_records(parsed), grades))
    store.commit(
        distribution=distribution(totals, grades), rejected=rejected_lines(parsed)
    )
    return store.latest("distribution")


def publish_dashboard(lines: DataFrame, output: str) -> DataFrame:
    """Rebuild the numbered ``totals`` and ``rejected`` from the given uploads, and return all bar chart data."""
    store = CommitFolder(lines.sparkSession, output)
    parsed = checkpoint(check_records(lines, UPLOAD_COLUMNS))
    store.commit(
        totals=_sort_for_lookups(numbered_totals(accepted_records(parsed))),
        rejected=rejected_lines(parsed),
    )
    return dashboard_bars(store.latest("totals"))


def dashboard_choices(spark: SparkSession, output: str) -> DataFrame:
    """Return the numbered subject and instructor filter options for a published dashboard."""
    totals = CommitFolder(spark, output).latest("totals")
    return totals.select("subject", "subject_no", "instructor", "option_no").distinct()


def dashboard_chart(
    spark: SparkSession,
    output: str,
    subject: str | None = None,
    instructor: str | None = None,
) -> DataFrame:
    """Return the data for one chart of a published dashboard.

    ``subject`` and ``instructor`` each default to the first option. An unknown combination returns no rows.
    """
    subject_filter = (
        F.col("subject_no") == 1 if subject is None else F.col("subject") == subject
    )
    instructor_filter = (
        F.col("option_no") == 1
        if instructor is None
        else F.col("instructor") == instructor
    )
    return dashboard_bars(
        CommitFolder(spark, output)
        .latest("totals")
        .filter(subject_filter & instructor_filter)
    )


def publish_totals(sections: DataFrame, output: str) -> DataFrame:
    """Rebuild the stored ``totals`` from typed sections and reset the list of merged files."""
    spark = sections.sparkSession
    store = CommitFolder(spark, output)
    store.commit(
        totals=_sort_for_lookups(course_totals(sections)),
        files=create_small_df(spark, [], "file_name string"),
    )
    return store.latest("totals")


def load_chart(
    sections: DataFrame,
    output: str,
    subject: str | None = None,
    instructor: str | None = None,
) -> DataFrame:
    """Return chart data from the stored totals, building them on the first call. Omitted filters use their defaults."""
    store = CommitFolder(sections.sparkSession, output)
    totals = (
        store.latest("totals") if store.commits() else publish_totals(sections, output)
    )
    return chart(totals, *default_choice(sections, subject, instructor))


def merge_uploads(lines: DataFrame, output: str) -> DataFrame:
    """Merge uploads into the stored totals and return the updated totals with each course's ``merge_action``.

    The totals and the list of merged files are committed atomically, so failures and reruns never double-count a file.
    """
    store = CommitFolder(lines.sparkSession, output)
    merged_files = store.latest("files")
    parsed = checkpoint(
        check_records(_exclude_files(lines, merged_files), UPLOAD_COLUMNS)
    )
    incoming = course_totals(accepted_records(parsed))
    existing = store.latest("totals").select(incoming.columns)
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    action = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("sections", *grade_columns().values())
    )
    store.commit(
        totals=_sort_for_lookups(
            combined.groupBy(*COURSE_KEY).agg(*sum_exprs, action.alias("merge_action"))
        ),
        files=merged_files.unionByName(_file_names(parsed)),
        rejected=rejected_lines(parsed),
    )
    return store.latest("totals")
