"""Files in the cluster's shared folder, opened from within tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from ..session import state_path


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def new_name(folder: str, suffix: str) -> str:
    """A file name that no other task or attempt uses; makes the folder if needed."""
    system, path = located(folder)
    system.create_dir(path, recursive=True)
    return f"{uuid.uuid4().hex}{suffix}"


def new_folder(spark: SparkSession, name: str) -> str:
    return state_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
