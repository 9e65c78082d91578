import gzip
import itertools

import pytest

from gristwork import commands
from gristwork.jobs.cells import compact_table
from gristwork.sources import commits
from gristwork.sources.cell_tables import CellTable, CellTables, current_time_millis
from gristwork.sources.commits import CommitFolder
from gristwork.sources.tables import CELL_SCHEMA, create_small_df
from gristwork.sources.text_files import read_corpus, read_csv, read_lines
from tests.brute_force import words
from tests.helpers import rows
from tests.odd_rows import CORPUS

TEXTS = ["", "", *CORPUS, "x" * 700, "", "", "", "carriage\rreturn", "last"]


def test_read_lines_returns_file_id_and_byte_offset(spark, tmp_path):
    content = "".join(f"{text}\n" for text in TEXTS).encode()
    (tmp_path / "a.txt").write_bytes(content)
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(content))
    offsets = list(
        itertools.accumulate((len(text.encode()) + 1 for text in TEXTS), initial=0)
    )
    actual = [
        (file_id.rsplit("/")[-1], *line)
        for file_id, *line in rows(read_lines(spark, str(tmp_path)))
    ]
    assert actual == [
        (name, *line) for name in ("a.txt", "b.txt.gz") for line in zip(offsets, TEXTS)
    ]
    assert [text for _, text in rows(read_corpus(spark, str(tmp_path)))] == TEXTS * 2


def test_read_csv_ignores_null_markers_when_inferring_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'A+,avg. score,Name,Unused\n1,N/A,"Roe, ""K""",\nNA,2.5,7,null\n3,4,NaN,\n'
    )
    records_df = read_csv(spark, str(tmp_path)).records
    assert records_df.dtypes == [
        ("A+", "bigint"),
        ("avg. score", "double"),
        ("Name", "string"),
        ("Unused", "string"),
    ]
    assert rows(records_df) == [
        (None, 2.5, "7", None),
        (1, None, 'Roe, "K"', None),
        (3, 4.0, None, None),
    ]
    assert rows(read_csv(spark, str(tmp_path), "`A+` string").records) == [
        (None,),
        ("1",),
        ("3",),
    ]


def test_read_csv_supports_multiline_quoted_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,message,gap\n1,"two\nlines, one post",4\n2,plain,5\n'
    )
    assert rows(read_csv(spark, str(tmp_path)).records) == [
        (1, "two\nlines, one post", 4),
        (2, "plain", 5),
    ]


def test_read_csv_infers_numeric_types_only_for_decimal_or_scientific_notation(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "floor,code,ratio,huge\n1F,0x10,1e3,1\n1D,7,-.5,99999999999999999999\n"
    )
    assert rows(read_csv(spark, str(tmp_path)).records) == [
        ("1D", "7", -0.5, 1e20),
        ("1F", "0x10", 1000.0, 1.0),
    ]


def test_read_csv_rejects_malformed_records_with_reason(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\nann,<5\nbob,7\ncy\ndee,1,2\neve,NA\n")
    records_df, rejected_df = read_csv(spark, str(tmp_path), "name string, n int")
    assert rows(records_df) == [("bob", 7), ("eve", None)]
    assert rows(rejected_df.drop("file_id")) == [
        ("not a record of 2 fields", "cy"),
        ("not a record of 2 fields", "dee,1,2"),
        ("unreadable n", "ann,<5"),
    ]
    with pytest.raises(ValueError, match="age"):
        read_csv(spark, str(tmp_path), "age int")


def test_read_csv_splits_large_file_without_multiline_fields(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    (tmp_path / "a.csv").write_text(
        "no,text\n" + "".join(f'{i},"a, ""b"""\n' for i in range(2000))
    )
    records_df = read_csv(spark, str(tmp_path)).records
    assert len(records_df.inputFiles()) > 5
    assert rows(records_df) == [(i, 'a, "b"') for i in range(2000)]


def test_future_timestamp_does_not_affect_other_cells(spark, tmp_path, either_join):
    table = CellTable(spark, str(tmp_path))
    start_ts = current_time_millis()
    existing = [
        (key, "p", "x", ts, "old")
        for key, ts in (("other", 2**62), ("ahead", 2**60), ("last", 2**63 - 1))
    ]
    table.put(create_small_df(spark, existing, CELL_SCHEMA))
    updates_df = create_small_df(
        spark,
        [(key, "p", "x", 0, "new") for key in ("ahead", "last", "plain")],
        CELL_SCHEMA,
    )
    ahead_ts, last_ts, plain_ts = (
        cell[3] for cell in rows(table.supersede(updates_df.drop("ts")))
    )
    assert (
        ahead_ts == 2**60 + 1
        and start_ts <= plain_ts == last_ts <= current_time_millis()
    )
    assert [cell[4] for cell in rows(table.scan())] == ["new", "old", "old", "new"]


def test_in_place_compaction_recovers_from_failure_and_allows_upserts(
    spark, tmp_path, monkeypatch
):
    table = CellTable(spark, str(tmp_path))
    versions = [("k", "p", "x", 1, "öld")] * 2
    versions += [
        ("k", "p", "x", 2, None),
        ("k", "p", "x", 2, "ab"),
        ("", "f", "y", 1, None),
    ]
    table.put(create_small_df(spark, versions, CELL_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(commits, "create_marker", lambda *_: 1 / 0)
        compact_table(table)
    assert rows(table.versions()) == rows(versions)
    assert rows(compact_table(table)) == [
        ("f", 1, 1, 0, 0, 0, 0),
        ("p", 4, 1, 1, 2, 2, 8),
    ]
    assert rows(table.versions()) == rows(versions[3:])
    assert rows(compact_table(table)) == [
        ("f", 1, 1, 0, 0, 0, 0),
        ("p", 1, 1, 0, 0, 2, 0),
    ]
    table.put(create_small_df(spark, [("k", "p", "x", 3, "new")], CELL_SCHEMA))
    assert rows(table.scan()) == [versions[4], ("k", "p", "x", 3, "new")]


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    store = CommitFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.latest("numbers")
    store.commit(numbers=spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            numbers=spark.range(1, 2),
            second=spark.sql("SELECT string(raise_error('stopped')) AS text"),
        )
    assert rows(store.latest("numbers")) == [(0,)]
    store.commit(numbers=spark.range(2, 3))
    store.commit(1, numbers=spark.range(3, 4))
    assert rows(store.latest("numbers")) == [(2,)]
    assert rows(store.history("numbers")) == [(0,), (2,)]


def test_cell_table_supports_idempotent_create_family_scan_and_compaction(
    spark, tmp_path
):
    table = CellTable(spark, f"{tmp_path}/table").create_if_absent().checked()
    assert rows(table.scan()) == []
    versions = [
        ("k", "p", "x", 1, "old"),
        ("k", "p", "x", 2, None),
        ("k", "f", "y", 1, "1"),
    ]
    table.put(create_small_df(spark, versions, CELL_SCHEMA))
    assert rows(table.create_if_absent().scan(["p"])) == [versions[1]]
    assert rows(
        table.copy_to(f"{tmp_path}/compact", current_only=True).versions()
    ) == rows(versions[1:])


def test_compaction_preserves_lineage_columns_from_all_jobs(spark, tmp_path):
    versions_by_lineage = {
        "": [("k", "p", "x", 1, "plain")],
        "batch_id string": [
            ("k", "f", "y", 1, "old", "b1"),
            ("k", "f", "y", 2, "new", "b2"),
        ],
        "message_ts bigint": [("k", "f", "z", 1, "streamed", 7)],
    }
    for lineage_schema, versions in versions_by_lineage.items():
        table = CellTable(spark, f"{tmp_path}/table", lineage_schema)
        table.put(create_small_df(spark, versions, table.schema))
    commands.compact(spark, f"{tmp_path}/table", f"{tmp_path}/compact")
    compacted_df = spark.read.parquet(f"{tmp_path}/compact").select(
        "cell_value", "batch_id", "message_ts"
    )
    assert rows(compacted_df) == [
        ("new", "b2", None),
        ("plain", None, None),
        ("streamed", None, 7),
    ]


def test_cell_table_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = create_small_df(
        spark, [], "row_key string, family string, ts int, cell_value string"
    )
    invalid_df.write.parquet(f"{tmp_path}/table")
    with pytest.raises(ValueError, match="check qualifier, ts"):
        CellTable(spark, f"{tmp_path}/table").checked()


def test_special_table_names_do_not_escape_root_directory_or_collide(spark, tmp_path):
    names = [
        "posts",
        "Posts",
        "posts ",
        "posts\n",
        "../up",
        "a/b",
        "*",
        "007",
        "0x41",
        "é",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    tables = CellTables(spark, f"{tmp_path}/tables")
    tables.put(
        create_small_df(
            spark,
            [(name, "k", "p", "x", 1, name) for name in names],
            f"target_table string, {CELL_SCHEMA}",
        )
    )
    assert [path.name for path in tmp_path.iterdir()] == ["tables"]
    for name in names:
        assert rows(tables.table(name).checked().versions()) == [
            ("k", "p", "x", 1, name)
        ]
