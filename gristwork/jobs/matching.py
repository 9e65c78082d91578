"""Jobs that parse document matching tasks and write their documents or matches.

If ``file_listing`` provides the ``file_id`` of every input file, empty files are also reported as rejected.
"""

from pyspark.sql import DataFrame

from gristwork.operators.match_files import TaskFiles
from gristwork.operators.tfidf import term_ids, term_slots
from gristwork.sources.commits import CommitFolder
from gristwork.workspace import checkpoint


def load_tasks(
    lines: DataFrame, output: str, file_listing: DataFrame | None = None
) -> DataFrame:
    """Parse valid files into ``documents`` in ``output``. Record invalid files in ``rejected`` with a reason."""
    files = TaskFiles(lines)
    store = CommitFolder(lines.sparkSession, output)
    store.commit(
        documents=files.documents(), rejected=files.invalid_files(file_listing)
    )
    return store.latest("documents")


def answer_tasks(
    lines: DataFrame,
    output: str,
    hashed: bool = False,
    file_listing: DataFrame | None = None,
) -> DataFrame:
    """Write each valid file's matches to ``answers``, ordered by ``left_no``. Record invalid files in ``rejected``."""
    files = TaskFiles(lines)
    store = CommitFolder(lines.sparkSession, output)
    # Checkpoint first: orderBy samples its input, which would otherwise compute all matches twice.
    matches = checkpoint(files.matches(term_slots if hashed else term_ids))
    store.commit(
        answers=matches.orderBy("file_id", "left_no"),
        rejected=files.invalid_files(file_listing),
    )
    return store.latest("answers")
