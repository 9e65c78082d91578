"""Small test tables for the training-data operators. All texts, pages and URLs are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gristwork.llm.queries import SCHEMAS
from gristwork.sources.tables import create_small_df, table_path
from tests.helpers import write_parquet

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne"],
    "bb": ["sch", "ung", "ei", "ät", "zr"],
    "cc": ["да", "не", "ко", "ру"],
}

# Column names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id count row node parent block bucket fingerprint recipe keep_id kept component_id n_links label key grade score "
    "rank sequence_id offset length piece cell rate copies topic host path rule verdict template payload digest shard"
).split()


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def create_texts_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_small_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_edge_case_rows(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and, for each row, an exact duplicate and a copy with a null ID."""
    wide_df = df.withColumns(
        {name: F.lit(-1) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )
    return (
        wide_df.union(wide_df)
        .union(wide_df.withColumn(df.columns[0], F.lit(None).cast("long")))
        .coalesce(3)
    )


def write_tables(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet(
            Path(table_path(str(output_dir), name)), tables.get(name, []), schema
        )
    return str(output_dir)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one ",
    "one\t\n",
    "two words",
    "two\u00a0words",
    "two\x1cwords",
    "É é",
    "é é",
    "nul\x00",
    "nul",
    "a b c d e",
    "a b c d e a b c d e",
    "la " * 7,
    "la " * 70,
    "12 345 ?!",
    "💊 漢字 <|endoftext|>  it's \u2003 done\u0085 x",
    "x" * 70_000,
    "x" * 69_999 + "y",
    generate_prose(1, 30_000),
    generate_prose(1, 30_000) + " more",
    generate_prose(1, 30_000).replace(" ", "\n "),
]
_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_prose(seed, 40, lang) for lang in SYLLABLES for seed in range(100, 112)),
]
_LANGS = [None] * len(EDGE_CASE_TEXTS) + [lang for lang in SYLLABLES for _ in range(12)]
_HTML = [
    None,
    "",
    "é" * 49 + "x",
    "é" * 49 + "x",
    "é" * 50,
    "é" * 50,
    "a\r\n\r\nWARC/1.1\r\n" * 9,
    "p" * 300_000,
] * 2
_URLS = [
    None,
    "",
    "no scheme",
    "http://a.example.org/es/1\r\nWARC-Type: x",
    "://",
    "HTTP://É.example.COM?q",
] * 3
_RANDOM = random.Random(0)

EDGE_CASE_TABLES = {
    "documents": [
        (i - 3, text, lang, [None, "hot", "hot", "cold"][i % 4], None)
        for i, (text, lang) in enumerate(zip(_TEXTS, _LANGS))
    ],
    "labels": [(i, [1, 0, None][i % 3], [0, 0, 1, None][i % 4]) for i in range(-3, 80)],
    "pages": [(i - 3, url, html) for i, (url, html) in enumerate(zip(_URLS, _HTML))],
    "embeddings": [
        *(
            (i * 25, [_RANDOM.choice([-0.5, -0.001, 0.0, 0.3]) for _ in range(3)])
            for i in range(-4, 30)
        ),
        (1000, None),
        (1050, [0.1, None, 0.1]),
        (1100, [math.nan, 9.0, 9.0]),
        (1101, [math.inf, 9.0, 9.0]),
    ],
}
