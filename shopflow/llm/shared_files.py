"""Binary files that tasks write to and read from the shared folder of a run.

Spark has no writer for custom binary formats, so tasks open such files themselves,
through the file system that the folder's URI names.  A file name is never used twice:
a task that runs again writes another file, and only files listed by the attempt that
succeeded are ever read.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local URIs with one slash.
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


@contextmanager
def create_file(folder: str, suffix: str):
    """Open a new file under ``folder``; gives its URI and a writable stream."""
    uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, path = _resolve(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        yield uri, out


@contextmanager
def open_file(uri: str):
    """Open a file for reading at any position."""
    system, path = _resolve(uri)
    with system.open_input_file(path) as source:
        yield source


def one_task_each(files: DataFrame) -> DataFrame:
    """Deal out a list of files so that each is read by a task of its own."""
    return files.repartition(max(1, files.count()))
