import zlib

import corpus_pipeline
from gristwork.llm.frames import settled
from gristwork.llm.queries import SCHEMAS
from gristwork.sources.tables import create_small_df
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.corpus import apply_random_edits, generate_prose, with_edge_case_rows


def test_each_stage_processes_full_output_of_previous_stage(spark):
    langs = ["aa", "aa", "bb"] * 40
    clean = [
        (i, generate_prose(i, 100, lang), lang, ["hot", "hot", "cold", None][i % 4], 0)
        for i, lang in enumerate(langs)
    ]
    clean.append((120, generate_prose(120, 3000), None, "rare", None))
    non_alphabetic = [
        (200, None, "aa", "hot", 0),
        (201, "", None, None, None),
        (202, "12 34", "bb", "hot", 0),
    ]
    duplicates = [
        (300 + doc_id, text.replace(" ", "\n"), *rest)
        for doc_id, text, *rest in clean[:10]
    ]
    near_duplicates = [
        (400 + doc_id, apply_random_edits(text, doc_id, 1), *rest)
        for doc_id, text, *rest in clean[:10]
    ]
    docs = with_edge_case_rows(
        create_small_df(
            spark,
            clean + non_alphabetic + duplicates + near_duplicates,
            SCHEMAS["documents"],
        )
    )

    outputs, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = settled(stage(spark, docs, "unused"))
        outputs[name] = rows(docs)
        assert docs.columns == columns or name == "packing"

    def get_documents(stage_name: str) -> list[tuple]:
        return [row[:5] for row in outputs[stage_name] if row[0] is not None]

    assert get_documents("language_id") == rows(
        (clean + duplicates + near_duplicates) * 2
    )
    assert get_documents("exact_dedup") == clean + near_duplicates
    assert get_documents("jaccard_join") == clean
    mixed = get_documents("mixing")
    assert set(mixed) < set(clean)
    assert sum(row[3] == "hot" for row in mixed) < 2 * sum(
        row[3] == "cold" for row in mixed
    )
    packed = outputs["packing"]
    assert [piece[:5] for piece in packed] == brute_force.token_pieces(
        {row[0]: row[1] for row in mixed}
    )
    assert all(zlib.crc32(piece[7]) == piece[4] for piece in packed)
    assert (
        max(
            brute_force.sequence_token_counts(
                (*piece[5:7], piece[3]) for piece in packed
            )
        )
        <= 1024
    )


def test_empty_corpus_returns_no_rows(spark, corpora):
    assert rows(corpus_pipeline.run(spark, corpora["empty"])) == []
