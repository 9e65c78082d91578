"""A small test dataset of edge-case rows. All data, including the malformed text, is synthetic."""

import json
import random

NAN, INF = float("nan"), float("inf")

LEXICON = [
    ("the", "word", "DT"),
    ("THE", "word", "PRP"),
    ("a", "word", "DT"),
    ("a", "word", "DT"),
    ("big", "word", "JJ"),
    ("is", "word", "VBZ"),
    ("may", "word", "MD"),
    ("of", "word", "IN"),
    ("12", "word", "NN"),
    ("ing", "suffix", "VBG"),
    ("ling", "suffix", "NN"),
    ("S", "suffix", "NNS"),
    ("ble", "suffix", "JJ"),
    ("dose", "prefix", "RB"),
]

PHRASES = [
    ("zorvex", "DRUG"),
    ("Zorvex", "DRUG"),
    ("zorvex  forte", "DRUG"),
    ("forte plus", "DRUG"),
    ("abc-12", "DRUG"),
    ("zorvex", "ALT_DRUG"),
    ("ache", "SE"),
    ("plus ache", "SE"),
    ("big ache of the head", "SE"),
    ("50 mg", "REG"),
    ("tea", "ALT_THERAPY"),
    ("head", "ANATOMY"),
    ("  ", "SE"),
    (None, "SE"),
    ("dose", None),
]

_TEXT_FRAGMENTS = [
    *"the The a big is may of 12 working darling ing pills able dose zorvex ZORVEX forte plus ache head tea".split(),
    *[
        "Abc-12",
        "50mg",
        "don't",
        "@ann",
        "#tag",
        "http://x.example/a?b",
        "3.14",
        "é",
        "Größe",
        "𝒜𝒷",
        "💊",
        "½",
    ],
    *[
        ".",
        "?!",
        "...",
        "…",
        ",",
        '"',
        "\\",
        "big ache of the head",
        "zorvex forte plus ache",
    ],
]
_SEPARATORS = [" "] * 8 + ["", "\n", " \r\n ", "\t", " ", "  ", " ", "\u0085"]


def random_text(seed: int, n_fragments: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice(_SEPARATORS) + rng.choice(_TEXT_FRAGMENTS)
        for _ in range(n_fragments)
    ) + rng.choice(_SEPARATORS)


POST_CELLS = [
    *((f"r{i}", "p", "message", 5, random_text(i, 1 + i * 2)) for i in range(40)),
    ("", "p", "message", 1, "the empty key"),
    ("tied", "p", "message", 2, "b wins"),
    ("tied", "p", "message", 2, "a loses"),
    ("tied", "p", "message", 2, None),
    ("tied", "p", "message", 1, "z is old"),
    ("tied", "p", "message", 1, "z is old"),
    ("nulled", "p", "message", 1, "old text"),
    ("nulled", "p", "message", 2, None),
    ("emptied", "p", "message", 1, ""),
    ("blank", "p", "message", 1, " \n "),
    ("quoted", "a", "message", 9, "archived"),
    ("quoted", "p", "message", 8, "own"),
    ("quoted", "q", "message", 1, "the quoted tea"),
    ("silent", "p", "author", 1, "u1"),
    ("silent", "p", "views", 1, "12\n"),
    ("silent", "p", "thread", 1, "-7"),
    ("r1", "mod", "flag", 1, None),
    ("r2", "data", "flag", 1, "0"),
    ("r3", "data", "cluster", 2**62, "7"),
    ("r3", "f", "is_processed", 1, "1"),
    ("r4", "f", "is_processed", 1, "1"),
    ("r4", "f", "is_processed", 2**62, "1 "),
    ("r5", "p", "views", 1, "1234567890123456789"),
    ("r5", "p", "thread", 1, "٣"),
    ("r6", "P", "Flag", 1, "1"),
]

POST_PUTS = [
    (1, "posts", "tied", "p", "message", 2, "c wins"),
    (1, "posts", "tied", "p", "message", 2, "c wins"),
    (2, "posts", "r1", "p", "message", 1, "too old"),
    (3, "posts", "new", "p", "title", 1, None),
    *(
        (10 + i, table_name, "r1", "p", "message", 7, table_name)
        for i, table_name in enumerate(["Posts", "../up", "007", "0x41", "é =%"])
    ),
    (4, None, "r1", "p", "title", 1, "x"),
    (5, "posts", "", "p", "title", 1, "x"),
    (6, "posts", "r1", None, "title", 1, "x"),
    (7, "posts", "r1", "p", "", 1, "x"),
    (7, "posts", "r1", "p", "", 1, "x"),
]


def cell_json(row="k", qualifier="message", value="text", **extra_fields) -> str:
    return json.dumps(
        {"row": row, "qualifier": qualifier, "value": value, **extra_fields}
    )


POST_DUMPS = [
    ("a0", None),
    ("a1", ""),
    ("a2", cell_json("first-line-only") + "\n"),
    ("a3", cell_json(value=5)),
    ("a4", cell_json() + " trailing"),
    ("a5", cell_json() + "," + cell_json()),
    ("a6", f"[{cell_json()}]"),
    ("a7", cell_json().replace('"', "'")),
    ("a8", cell_json()[:-9]),
    ("a9", "null"),
    ("aa", cell_json(row=7)),
    ("ab", cell_json() + "] x"),
    *[
        (
            "b1",
            "\n".join(
                [
                    cell_json("é", columnFamily="p", timestamp="12"),
                    cell_json("last", value='a "b"\nc'),
                ]
            ),
        )
    ]
    * 2,
    ("b2", cell_json("k2", "author", columnFamily=3, timestamp=12, extra={"x": [1]})),
    ("b3", "\n".join([cell_json("k3", timestamp="-1"), cell_json("k3", "flag", "")])),
    ("b4", cell_json("")),
    ("b5", " " + cell_json("k5", value="") + "\r"),
    ("b6", '{"row": "é", "qualifier": "message", "value": "💊 \\ud83d\\udc8a"}'),
]


def make_section(
    record_no,
    subject="QVT",
    instructor="Velmorak, Tisu",
    title="Algo",
    counts=range(14),
    term="Fall",
) -> tuple:
    return (record_no, 2020, term, "2020-fa", subject, 101, title, *counts, instructor)


COURSE_GRADES = [
    make_section(1, "ART", "Gone, A", term=None),
    make_section(9, counts=[3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7]),
    make_section(5),
    make_section(6),
    make_section(3, instructor="Roe, K", counts=[0] * 11 + [4, 0, 0]),
    make_section(20, instructor="Roe, K ", title="é"),
    make_section(21, instructor="Roe, K ", title="Z", counts=[-3] + [10**12] * 13),
    make_section(22, "qvt"),
    make_section(23, counts=[1] * 11 + [None, 1, 1]),
]

GRADE_HEADER = "Year,Term,YearTerm,Subject,Number,Course Title,A+,A,A-,B+,B,B-,C+,C,C-,D+,D,D-,F,W,Primary Instructor"


def make_grade_line(
    title="Algo", first_count="1", instructor='"Velmorak, Tisu"', term="Fall"
) -> str:
    return f"2022,{term},2022-fa,QVT,101,{title},{first_count},2,3,4,5,6,7,8,9,10,11,12,13,14,{instructor}"


GRADE_LINES = [
    GRADE_HEADER,
    make_grade_line(),
    make_grade_line(),
    "",
    GRADE_HEADER,
    make_grade_line('"On ""A"", B"', '"007"'),
    make_grade_line(" spaced \\"),
    make_grade_line(term='"NA"'),
    make_grade_line(first_count="N/A", instructor=""),
    make_grade_line(first_count="3.5"),
    make_grade_line(first_count="-1"),
    make_grade_line(first_count="1234567890"),
    make_grade_line(first_count=" 1"),
    make_grade_line('"open'),
    make_grade_line('mid"dle'),
    make_grade_line('"closed"early'),
    make_grade_line() + ",online",
    "2022,Fall",
    " ",
]


def make_candidate(
    record_no,
    distance=1.0,
    order="drug_first",
    negation="no",
    verb="take",
    label="valid",
    drug="D1",
) -> tuple:
    message_id = None if record_no % 4 == 0 else f"m{record_no % 3}"
    return (
        record_no,
        message_id,
        "text",
        drug,
        "S1",
        distance,
        0.0,
        0.0,
        0.0,
        order,
        negation,
        None,
        verb,
        "b",
        label,
    )


RELATION_CANDIDATES = [
    make_candidate(-7),
    make_candidate(1, 48.0, label="invalid"),
    make_candidate(2, NAN, verb="only here"),
    make_candidate(3, INF),
    make_candidate(4, None),
    make_candidate(5, -INF),
    make_candidate(6, 0.0, None, None, None, None),
    make_candidate(7, negation="yes", label="Valid"),
    make_candidate(8, 3.0, "effect_first", "Yes", "Take"),
    make_candidate(9, verb="", drug=None),
    make_candidate(10, 90.0, verb="é", drug="D2"),
]

CORPUS = [
    "",
    "  ",
    "a b ?",
    "Red apple pie",
    "red APPLE pie",
    "pie apple red red apple pie",
    "green apple",
    "x_y 𝒜𝒷",
]
CORPUS += [" ".join(random_text(i % 25, 12 + i // 25).split()) for i in range(60)]

TASK_FILES = {
    1: [
        "4",
        "Red apple pie",
        "green apple",
        "blue sky",
        "a",
        "*****",
        "sky blue sky",
        "apple pie",
        "zebra",
        "green tea",
    ],
    2: [
        " 02 ",
        "same words",
        "same words",
        "words in the separator",
        "same words",
        "",
        "trailing words",
    ],
    3: ["0", "*****"],
    4: ["3", "cut", "short"],
    5: ["n=1", "aa", "*****", "aa"],
    6: ["9" * 25, "aa", "*****", "aa"],
    7: ["\t1", "aa", "*****", "aa"],
    8: ["0"],
}


def to_shuffled_lines(files: dict[int, list[str]]) -> list[tuple]:
    lines = [
        (file_id, 100 * i, text)
        for file_id, texts in files.items()
        for i, text in enumerate(texts)
    ]
    return random.Random(0).sample(lines, len(lines))


def random_vector(seed: int) -> list[float]:
    rng = random.Random(seed)
    return [rng.uniform(-1, 1) for _ in range(100)]


_MALFORMED_VECTORS = [
    None,
    [],
    [1.0] * 99,
    [1.0] * 101,
    [NAN] + [0.0] * 99,
    [0.0] * 99 + [INF],
    [None] + [0.0] * 99,
]

TABLES = {
    "post_cells": POST_CELLS,
    "post_puts": POST_PUTS,
    "post_dumps": POST_DUMPS,
    "course_grades": COURSE_GRADES,
    "grade_csv_lines": to_shuffled_lines(
        {
            1: GRADE_LINES,
            2: [GRADE_HEADER],
            3: [make_grade_line("New", "2.5"), make_grade_line("New", "")],
        }
    ),
    "relation_candidates": RELATION_CANDIDATES,
    "corpus_lines": [((i - 3) * 7**i % 2**62, text) for i, text in enumerate(CORPUS)],
    "match_lines": to_shuffled_lines(TASK_FILES),
    "doc_vectors": list(
        enumerate(
            [
                *_MALFORMED_VECTORS,
                [0.0] * 100,
                [0.0] * 100,
                *map(random_vector, range(6)),
            ]
        )
    ),
    "word_vectors": [
        *((word, random_vector(i)) for i, word in enumerate(_TEXT_FRAGMENTS[::2])),
        ("short", [1.0]),
        ("big", [NAN] * 100),
    ],
    "tag_lexicon": LEXICON,
    "entity_phrases": PHRASES,
}
