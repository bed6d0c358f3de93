"""Writing one file per row, for documents that others expect as files of their own."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def write_documents(docs: DataFrame, path: str, name: str, text: str) -> None:
    """Write the ``text`` of every row to a UTF-8 file called ``name`` in the new folder ``path``.

    The executors write the files, so ``path`` must be a folder or address that all of them reach (any that
    Arrow's file systems know).  A file appears under its name once it is complete, so a task that runs again
    leaves no half-written one.  Names must differ; rows with a null name or text are left out.
    """

    def write(rows: Iterable[Row]) -> None:
        from pyarrow import fs

        files, folder = fs.FileSystem.from_uri(path)
        files.create_dir(folder, recursive=True)
        for row in rows:
            unfinished = f"{folder}/.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished, compression=None) as out:
                out.write(row.text.encode("utf-8"))
            files.move(unfinished, f"{folder}/{row.name}")

    docs.select(F.col(name).cast("string").alias("name"), F.col(text).alias("text")).na.drop().foreachPartition(write)
