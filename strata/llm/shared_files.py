"""Plain binary files in folders that all executors share."""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from strata.session import checkpoint_dir


def working_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, in the folder that the cluster names for checkpoints."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a bare path is a local or mounted one."""
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


@contextmanager
def new_file(uri: str):
    """Write a file under a passing name and move it into place once whole.

    A task that is lost midway leaves no half file under the final name, and
    one that runs twice ends with one whole file.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    passing = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
    with system.open_output_stream(passing) as out:
        yield out
    system.move(passing, path)
