"""Written intermediate tables of the corpus operators, and the memory of their tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame

from casebook.runtime import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder, and read back.

    What follows reads the files instead of repeating the work, also after an
    executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tidy(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``task`` (a function of an iterator of batches), giving freed memory back to the system when it ends.

    Spark reuses its Python workers, which would else hold on to what the
    largest task before needed, beside the memory of the JVM.
    """

    @wraps(task)
    def tidied(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return tidied
