"""Limit the disk usage of multi-pass operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from wagemill.session import apply_runtime_settings
from wagemill.sources.scratch import temporary_intermediates

# Each pass materializes its output, so its shuffle files can be deleted as soon as it finishes.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def passes_over(rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``temporary_intermediates`` scope that also deletes shuffle files after each pass."""
    spark = rows.sparkSession
    apply_runtime_settings(spark)
    with ExitStack() as stack:
        if spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None:
            spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
            stack.callback(spark.conf.unset, SHUFFLE_CLEANUP_KEY)
        yield stack.enter_context(temporary_intermediates(spark))
