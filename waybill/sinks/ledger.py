"""A persistent ledger of the landed files processed by an incremental job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.rows import create_small_table
from waybill.sinks.tables import Table

_LEDGER_SCHEMA = "file_name string, load_no long"


def iter_pending_loads(
    files: DataFrame, target: Table, files_per_load: int = 10_000
) -> Iterator[tuple[list[str], int]]:
    """Yield ``(file_names, load_no)`` for each bounded batch of files not yet loaded into ``target``.

    The caller must commit each load to ``target`` with the ``load_no`` note. File names are written
    to a ledger table first, so an interrupted load is retried with exactly the same files.
    """
    ledger = Table(target.spark, f"{target}/ledger", schema=_LEDGER_SCHEMA)
    while True:
        load_no = target.notes().get("load_no", 0) + 1
        if ledger.notes().get("load_no") == load_no:
            uncommitted_files = ledger.read().filter(F.col("load_no") == load_no)
            file_names = [row.file_name for row in uncommitted_files.collect()]
        else:
            pending_files = files.join(ledger.read(), "file_name", "left_anti").orderBy(
                "file_name"
            )
            file_names = [row.file_name for row in pending_files.take(files_per_load)]
            if not file_names:
                return
            entries = create_small_table(
                target.spark, ((name, load_no) for name in file_names), _LEDGER_SCHEMA
            )
            ledger.add(entries.coalesce(1), load_no=load_no)
        yield file_names, load_no
