"""Test queries against hand-computed results, independently of the library's own SQL. All data is synthetic."""

import math

import pytest

from gristwork.jobs.grades import dashboard_chart, dashboard_choices, publish_dashboard
from gristwork.plans.catalog import named_queries
from gristwork.sources.tables import read_table
from tests.helpers import assert_same_rows, rows, write_dataset
from tests.odd_rows import to_shuffled_lines, make_candidate, cell_json


def make_section_row(
    record_no: int,
    subject: str,
    title: str,
    instructor: str,
    a_plus_count: int,
    a_count: int,
    term="Fall",
) -> tuple:
    """Build a course section row with the given A+ and A counts, a D- count of 9 and zero for all other grades."""
    return (
        record_no,
        2020,
        term,
        "2020-fa",
        subject,
        100,
        title,
        a_plus_count,
        a_count,
        *[0] * 9,
        9,
        0,
        0,
        instructor,
    )


def make_upload_csv_line(
    subject: str, instructor: str, a_plus_count: str, term: str = "Fall"
) -> str:
    return f"2022,{term},2022-fa,{subject},100,Intro,{a_plus_count},{'0,' * 13}{instructor}"


TABLES = {
    "course_grades": [
        make_section_row(9, "ART", "Clay", "Roe", 0, 0),
        make_section_row(7, "SCI", "Atoms", "Doe", 2, 6),
        make_section_row(5, "SCI", "Atoms", "Roe", 10, 0),
        make_section_row(3, "SCI", "Atoms", "Roe", 5, 5),
        make_section_row(8, "SCI", "Beams", "Doe", 3, 9),
        make_section_row(1, "ART", "Clay", "Doe", 50, 50, term=None),
    ],
    "grade_csv_lines": to_shuffled_lines(
        {
            2: [
                make_upload_csv_line("ART", "Doe", "4"),
                make_upload_csv_line("SCI", "Doe", "5"),
                make_upload_csv_line("SCI", "Roe", "6"),
                "too,short",
            ],
            1: [
                "Year,Term",
                make_upload_csv_line("ART", "Poe", "3.5"),
                make_upload_csv_line("ART", "Poe", "9", "NA"),
                make_upload_csv_line("SCI", "Roe", "1"),
            ],
        }
    ),
    "post_cells": [
        ("a", "p", "message", 1, "old"),
        ("a", "p", "message", 4, "Tea and TEA é"),
        ("a", "p", "message", 4, "Tea and TEA é"),
        ("a", "p", "views", 2, "12"),
        ("a", "p", "thread", 2, " 7"),
        ("b", "p", "message", 3, "tea Abc-12 and"),
        ("b", "p", "views", 1, "5"),
        ("b", "p", "views", 2, None),
        ("b", "f", "is_processed", 2, "1"),
        ("c", "mod", "flag", 9, "0"),
    ],
    "post_dumps": [
        ("k3", cell_json()),
        ("k2", "\n".join(cell_json(qualifier=name) for name in ("x", "é", "x"))),
        ("k1", cell_json() + "\n"),
    ],
    "corpus_lines": [(0, "Bb aa aa x"), (9, "bb é_1"), (20, "")],
    "relation_candidates": [
        make_candidate(1, 16.0),
        make_candidate(2, 32.0, label="Valid"),
        make_candidate(3, 16.0, negation="yes", verb=None),
        make_candidate(5, 32.0, order="effect_first", label=None, drug="D2"),
        make_candidate(6, math.nan, verb="unused"),
        make_candidate(7, 0.0),
    ],
    "word_vectors": [
        ("Tea", [1.0] * 50 + [0.0] * 50),
        ("tea", [0.0] * 50 + [1.0] * 50),
    ],
    "entity_phrases": [
        ("tea", "ALT_THERAPY"),
        ("TEA", "ALT_THERAPY"),
        ("abc - 12", "DRUG"),
        ("and", "OTHER"),
    ],
}

# Maps each query name to (filter applied to its result, expected rows).
WORKED_EXAMPLES = {
    "course_grade_shares": (
        "instructor = 'Roe' AND grade IN ('A+', 'A', 'F', 'D-')",
        [
            *(("ART", "Roe", "Clay", grade, 0, None) for grade in ("A+", "A", "F")),
            ("SCI", "Roe", "Atoms", "A+", 15, 0.75),
            ("SCI", "Roe", "Atoms", "A", 5, 0.25),
            ("SCI", "Roe", "Atoms", "F", 0, 0.0),
        ],
    ),
    "grade_correlations": (
        "grade_a = 'A+' AND grade_b IN ('A', 'W')",
        [
            ("ART", "A+", "A", 1, None),
            ("ART", "A+", "W", 1, None),
            ("SCI", "A+", "A", 4, -36 / math.sqrt(38 * 42)),
            ("SCI", "A+", "W", 4, None),
        ],
    ),
    "subject_grade_histogram": (
        "grade = 'A'",
        [
            ("ART", "A", "Clay", 0, 0, 0),
            ("SCI", "A", "Atoms", 11, 0, 20),
            ("SCI", "A", "Beams", 9, 11, 20),
        ],
    ),
    "grade_count_histogram": (
        "instructor = 'Roe'",
        [
            ("ART", "Roe", "Clay", 0, 13),
            ("SCI", "Roe", "Atoms", 0, 12),
            ("SCI", "Roe", "Atoms", 10, 1),
        ],
    ),
    "subject_options": ("true", [("SCI", 3, 1), ("ART", 9, 2)]),
    "instructor_options": (
        "true",
        [
            ("SCI", "Roe", 3, 1, True),
            ("SCI", "Doe", 7, 2, False),
            ("ART", "Roe", 9, 1, True),
        ],
    ),
    "subject_instructor_lists": (
        "true",
        [("SCI", 1, ["Roe", "Doe"]), ("ART", 2, ["Roe"])],
    ),
    "course_grade_totals": (
        "sections > 1",
        [("SCI", "Roe", "Atoms", 2, 15, 5, *[0] * 9, 18, 0, 0)],
    ),
    "compare_course_instructors": (
        "true",
        [
            ("ART", "Clay", "Roe", 0, 0, 0, None, None, None),
            (
                "SCI",
                "Atoms",
                "Doe",
                1,
                8,
                20,
                [0.25, 0.75, *[0] * 11],
                [0.75, 0.25, *[0] * 11],
                0.5,
            ),
            (
                "SCI",
                "Atoms",
                "Roe",
                1,
                20,
                8,
                [0.75, 0.25, *[0] * 11],
                [0.25, 0.75, *[0] * 11],
                0.5,
            ),
            ("SCI", "Beams", "Doe", 0, 12, 0, [0.25, 0.75, *[0] * 11], None, None),
        ],
    ),
    "grade_upload_dashboard": (
        "students > 0",
        [
            ("SCI", 1, "Roe", 1, True, True, "Intro", "A+", 1, 7),
            ("SCI", 1, "Doe", 2, False, False, "Intro", "A+", 1, 5),
            ("ART", 2, "Doe", 1, True, False, "Intro", "A+", 1, 4),
        ],
    ),
    "grade_distribution": (
        "students > 0",
        [
            ("SCI", "Roe", "Intro", "A+", 7),
            ("SCI", "Doe", "Intro", "A+", 5),
            ("ART", "Doe", "Intro", "A+", 4),
        ],
    ),
    "grade_csv_column_types": (
        "column_no IN (2, 7)",
        [
            (1, 2, "Term", "string", 2, 1),
            (1, 7, "A+", "double", 3, 0),
            (2, 2, "Term", "string", 3, 0),
        ]
        + [(2, 7, "A+", "bigint", 3, 0)],
    ),
    "typed_post_table": (
        "true",
        [
            ("a", None, None, None, 12, 14, 1),
            ("b", None, None, None, None, 14, 0),
            ("c", *[None] * 5, 0),
        ],
    ),
    "qualifier_inventory": (
        "family = 'p'",
        [
            ("p", "message", 2, 3, 1, 4),
            ("p", "thread", 1, 1, 2, 2),
            ("p", "views", 2, 3, 1, 2),
        ],
    ),
    "pending_messages": ("true", [("a", "Tea and TEA é"), ("b", "tea Abc-12 and")]),
    "export_post_messages": (
        "true",
        [("a", "Tea and TEA é"), ("b", "tea Abc-12 and"), ("c", None)],
    ),
    "processing_backlog": (
        "true",
        [(True, False, False, 1), (True, False, True, 1), (False, True, False, 1)],
    ),
    "unprocessed_post_cells": (
        "ts > 2",
        [("a", "p", "message", 4, "Tea and TEA é"), ("c", "mod", "flag", 9, "0")],
    ),
    "compact_cell_table": ("family = 'p'", [("p", 8, 5, 1, 2, 32, 18)]),
    "first_row_qualifiers": ("true", [("k2", 1, "x"), ("k2", 2, "é"), ("k2", 3, "x")]),
    "tfidf_vocabulary": (
        "true",
        [
            ("aa", 0, 1, math.log(2) + 1),
            ("bb", 1, 2, math.log(4 / 3) + 1),
            ("é_1", 2, 1, math.log(2) + 1),
        ],
    ),
    "relation_one_hot_levels": (
        "true",
        [
            ("mention_order", "drug_first", 0, "mention_order_drug_first", 4),
            ("mention_order", "effect_first", 1, "mention_order_effect_first", 1),
            ("negation", "no", 2, "negation_no", 4),
            ("negation", "yes", 3, "negation_yes", 1),
            ("head_verb", "take", 4, "head_verb_take", 4),
            ("board", "b", 5, "board_b", 5),
        ],
    ),
    "relation_feature_vectors": (
        "record_no IN (3, 6)",
        [(3, 1, 10, [0, 3, 5, 6], [1.0, 1.0, 1.0, 16.0])],
    ),
    "relation_svm_predict": (
        "record_no > 2",
        [(3, 0.0, 0), (5, 0.0, 0), (6, None, None), (7, 3.0, 1)],
    ),
    "relation_model_accuracy": ("true", [(5, 2, 1, 1, 1, 60.0, 200 / 3)]),
    "drug_effect_signals": (
        "true",
        [("D1", "S1", 4, 3, 2, 1.5), ("D2", "S1", 1, 0, 0, 0.0)],
    ),
    "cluster_top_words": (
        "true",
        [
            (cluster, rank, word, 1, 0.0)
            for cluster in (0, 1)
            for rank, word in ((2, "and"), (3, "tea"))
        ]
        + [(0, 1, "é", 1, 1.0), (1, 1, "abc-12", 1, 1.0)],
    ),
    "entity_mention_counts": (
        "true",
        [("ALT_THERAPY", "tea", 3, 2), ("DRUG", "abc - 12", 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_computed_rows(spark, worked_dir, name):
    filter_expr, expected = WORKED_EXAMPLES[name]
    assert_same_rows(
        named_queries()[name](spark, worked_dir).filter(filter_expr), expected
    )


def test_first_post_cells_returns_latest_cell_versions(spark, worked_dir):
    assert rows(named_queries()["first_post_cells"](spark, worked_dir, n_rows=1)) == [
        ("a", "p", "message", 4, "Tea and TEA é"),
        ("a", "p", "thread", 2, " 7"),
        ("a", "p", "views", 2, "12"),
    ]


def test_published_dashboard_uses_defaults_for_missing_filters(
    spark, worked_dir, tmp_path
):
    publish_dashboard(read_table(spark, worked_dir, "grade_csv_lines"), str(tmp_path))

    def get_chart_totals(*filters: str) -> list[tuple]:
        return rows(
            dashboard_chart(spark, str(tmp_path), *filters)
            .groupBy("subject", "instructor")
            .sum("students")
        )

    choices_df = dashboard_choices(spark, str(tmp_path))
    assert rows(choices_df) == [
        ("ART", 2, "Doe", 1),
        ("SCI", 1, "Doe", 2),
        ("SCI", 1, "Roe", 1),
    ]
    assert (get_chart_totals(), get_chart_totals("ART")) == (
        [("SCI", "Roe", 7)],
        [("ART", "Doe", 4)],
    )
    assert (get_chart_totals("SCI", "Doe"), get_chart_totals("ART", "Roe")) == (
        [("SCI", "Doe", 5)],
        [],
    )
