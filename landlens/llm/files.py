"""Files that tasks write to a shared folder and read again.

A task writes under a temporary name and renames the finished file.  Names hold
a part that is new in each attempt, and the manifest, which Spark commits, lists
the files of the attempts that count.  Files of lost or repeated attempts are in
no manifest and are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from landlens.operators.joins import materialized as stored


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[object, str]]:
    """An output stream and the final path of a file in ``folder``, which appears only when complete."""
    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    stem, dot, suffix = name.partition(".")
    final = f"{stem}-{uuid.uuid4().hex}{dot}{suffix}"
    with files.open_output_stream(f"{root}/_{final}.tmp", compression=None) as stream:
        yield stream, f"{folder}/{final}"
    files.move(f"{root}/_{final}.tmp", f"{root}/{final}")


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The rows of a manifest, dealt to about as many tasks as there are files."""
    return manifest.repartition(max(1, manifest.count()))
