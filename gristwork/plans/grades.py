"""Grade reports over ``course_grades`` and the uploads in ``grade_csv_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.jobs import grades as jobs
from gristwork.operators import tabular
from gristwork.operators.csv_records import infer_column_types
from gristwork.operators.grades import (
    ALL_GRADES,
    COURSE_KEY,
    UPLOAD_COLUMNS,
    compare_with_peers,
    course_totals,
    grade_columns,
)
from gristwork.operators.ordering import add_row_numbers
from gristwork.sources.tables import read_table
from gristwork.workspace import checkpoint, scratch_path, spread

# Default subject and instructor for the lookup queries.
SUBJECT = "QVT"
INSTRUCTOR = "Velmorak, Tisu"


def _read_complete_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    return tabular.drop_null_rows(read_table(spark, data_dir, "course_grades"))


def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per subject, instructor, course and grade from the raw uploads."""
    return jobs.publish_distribution(
        read_table(spark, data_dir, "grade_csv_lines"),
        scratch_path(spark, "distribution"),
    )


def grade_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the CSV uploads into a typed table, quarantining malformed lines."""
    return jobs.ingest_uploads(
        read_table(spark, data_dir, "grade_csv_lines"), scratch_path(spark, "sections")
    )


def grade_upload_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard data from raw uploads: subject and instructor options, all charts and the default selection."""
    return jobs.publish_dashboard(
        read_table(spark, data_dir, "grade_csv_lines"), scratch_path(spark, "dashboard")
    )


def grade_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each upload to detect schema mismatches."""
    return infer_column_types(
        read_table(spark, data_dir, "grade_csv_lines"), UPLOAD_COLUMNS
    )


def grade_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into the stored totals from previous years."""
    output_path = scratch_path(spark, "totals")
    jobs.publish_totals(read_table(spark, data_dir, "course_grades"), output_path)
    return jobs.merge_uploads(
        read_table(spark, data_dir, "grade_csv_lines"), output_path
    )


def grade_default_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default chart's data, for the first subject and its first instructor."""
    return jobs.load_chart(
        read_table(spark, data_dir, "course_grades"), scratch_path(spark, "totals")
    )


def course_grade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade totals per course in wide format, including D-."""
    return course_totals(read_table(spark, data_dir, "course_grades"), ALL_GRADES)


def course_grade_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grade's share of the course total, so courses of different sizes are comparable."""
    totals = course_totals(read_table(spark, data_dir, "course_grades"))
    return tabular.unpivot_with_shares(
        totals, COURSE_KEY, grade_columns(), "grade", "students"
    )


def compare_course_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each instructor's grade distribution and that of the course's other instructors."""
    return compare_with_peers(
        checkpoint(course_totals(read_table(spark, data_dir, "course_grades")))
    )


def instructor_sections(
    spark: SparkSession,
    data_dir: str,
    subject: str = SUBJECT,
    instructor: str = INSTRUCTOR,
) -> DataFrame:
    """Return the sections for a subject and instructor, excluding rows with nulls."""
    return tabular.filter_equals(
        _read_complete_sections(spark, data_dir),
        {"subject": subject, "instructor": instructor},
    )


def instructor_course_totals(
    spark: SparkSession,
    data_dir: str,
    subject: str = SUBJECT,
    instructor: str = INSTRUCTOR,
) -> DataFrame:
    """Return wide-format course totals for a subject and instructor. The filter is pushed down to the scan."""
    totals = course_totals(read_table(spark, data_dir, "course_grades"))
    return tabular.key_prefix_lookup(
        totals, {"subject": subject, "instructor": instructor}
    )


def subject_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects, numbered in order of first appearance."""
    subjects = tabular.number_distinct_values(
        _read_complete_sections(spark, data_dir), ["subject"], "record_no", "subject_no"
    )
    return subjects.withColumnRenamed("record_no", "first_record")


def instructor_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instructor options for each subject, with the default flagged."""
    options = tabular.dependent_options(
        _read_complete_sections(spark, data_dir), "subject", "instructor", "record_no"
    )
    return options.withColumnRenamed("record_no", "first_record")


def subject_instructor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the subjects and collect their instructors into lists, both in order of first appearance."""
    instructor_lists = tabular.group_to_list(
        _read_complete_sections(spark, data_dir),
        "subject",
        "instructor",
        "record_no",
        "instructors",
    )
    numbered_subjects = add_row_numbers(
        instructor_lists, "subject_no", ["record_no"], start=1
    )
    return numbered_subjects.select(
        "subject", F.col("subject_no").cast("int"), "instructors"
    )


def subject_grade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build stacked bar chart data for each subject, with one bar per grade and one segment per course."""
    keys = ["subject", "course_title"]
    measures = grade_columns()
    totals = tabular.group_sum(
        _read_complete_sections(spark, data_dir), keys, measures.values()
    )
    segments = tabular.unpivot_measures(totals, keys, measures, "grade", "students")
    stacked = tabular.stack_segments(
        segments, ["subject", "grade"], "course_title", "students"
    )
    return stacked.select(
        "subject", "grade", "course_title", "students", "stack_start", "bar_total"
    )


def grade_count_histogram(
    spark: SparkSession, data_dir: str, bin_width: int = 10
) -> DataFrame:
    """Compute a histogram of each course's grade totals."""
    totals = course_totals(read_table(spark, data_dir, "course_grades"))
    bins = tabular.wide_value_histogram(
        totals, COURSE_KEY, grade_columns().values(), bin_width
    )
    return bins.select(
        *COURSE_KEY, "bin_start", F.col("n").cast("int").alias("n_grades")
    )


def grade_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of grade counts across each subject's sections."""
    correlations = tabular.correlations(
        spread(_read_complete_sections(spark, data_dir), "record_no"),
        ["subject"],
        grade_columns(),
    )
    rounded = correlations.withColumn("correlation", F.round("correlation", 9))
    return rounded.toDF("subject", "grade_a", "grade_b", "sections", "correlation")
