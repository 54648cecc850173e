"""Fixtures that make tiny corpora exercise the same code paths as large ones."""

from collections.abc import Callable

import pytest


@pytest.fixture
def as_if_large(
    configure: Callable[[str, object], None], many_partitions: None
) -> None:
    """Force multiple partitions and Arrow batches per partition, and disable auto-broadcast joins."""
    configure("spark.sql.shuffle.partitions", 5)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
