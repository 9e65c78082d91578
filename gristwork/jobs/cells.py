"""Load, upsert, compaction and export jobs for wide-column tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gristwork.operators.cells import (
    MESSAGE,
    validate_puts,
    compaction_savings,
    project_cells,
    row_keys,
    to_cells,
)
from gristwork.operators.dumps import (
    invalid_dumps,
    validate_dumps,
    explode_dump_cells,
    with_first_row_key,
)
from gristwork.sources.cell_tables import CellTable, CellTables
from gristwork.sources.commits import CommitFolder
from gristwork.workspace import checkpoint

# Default column and placeholder value for upsert_constant_cell.
CATEGORY_CELL = "p:cats_json"
CATEGORY_VALUE = "lolva"


def _quarantine_invalid_puts(puts: DataFrame, report: str) -> DataFrame:
    """Append invalid puts to ``rejected``, skipping any already quarantined, and return the valid puts."""
    valid_puts, invalid_puts = validate_puts(puts)
    store = CommitFolder(puts.sparkSession, report)
    if store.commits():
        invalid_puts = checkpoint(
            invalid_puts.join(store.history("rejected"), "put_id", "left_anti")
        )
        if invalid_puts.isEmpty():
            return valid_puts
    store.commit(rejected=invalid_puts)
    return valid_puts


def upsert_puts(
    puts: DataFrame, table: CellTable, table_name: str, report: str
) -> None:
    """Upsert the valid puts that target ``table_name``. Invalid puts are appended to ``rejected`` in ``report``."""
    table.put(
        _quarantine_invalid_puts(puts, report).filter(
            F.col("target_table") == table_name
        )
    )


def route_puts(puts: DataFrame, tables: CellTables, report: str) -> None:
    """Upsert each valid put into its target table. Invalid puts are appended to ``rejected`` in ``report``."""
    tables.put(_quarantine_invalid_puts(puts, report))


def compact_table(table: CellTable) -> DataFrame:
    """Drop superseded versions and duplicate rows, and return compaction statistics per column family."""
    original_versions = table.checked().versions()
    table.compact()
    return checkpoint(compaction_savings(original_versions, table.versions()))


def export_messages(table: CellTable, output: str) -> DataFrame:
    """Write each post's latest message to ``messages`` in ``output``. A missing source table is created empty."""
    store = CommitFolder(table.spark, output)
    store.commit(
        messages=project_cells(
            table.create_if_absent().checked().versions(), {"message": MESSAGE}
        )
    )
    return store.latest("messages")


def load_dumps(dumps: DataFrame, output: str) -> DataFrame:
    """Parse valid dumps into ``cells`` in ``output``. Write invalid ones to ``rejected`` with raw JSON and a reason."""
    store = CommitFolder(dumps.sparkSession, output)
    validated = validate_dumps(dumps)
    validated = checkpoint(
        validated.withColumn(
            "row_json", F.when(F.col("reason").isNotNull(), F.col("row_json"))
        )
    )
    store.commit(cells=explode_dump_cells(validated), rejected=invalid_dumps(validated))
    return store.latest("cells")


def upsert_constant_cell(
    dumps: DataFrame,
    target: CellTable,
    report: str,
    column: str = CATEGORY_CELL,
    value: str = CATEGORY_VALUE,
) -> None:
    """Upsert one constant cell per dumped row. Dumps with no readable row key go to ``rejected`` in ``report``."""
    parsed = checkpoint(
        with_first_row_key(dumps)
        .select("row_key", "first_row")
        .toDF("dump_key", "row_key")
    )
    rejected = parsed.filter(F.col("row_key").isNull()).select(
        "dump_key", F.lit("no readable row key").alias("reason")
    )
    CommitFolder(target.spark, report).commit(rejected=rejected.distinct())
    keys = row_keys(parsed.filter(F.col("row_key").isNotNull()))
    target.create_if_absent().supersede(to_cells(keys, {column: F.lit(value)}))
