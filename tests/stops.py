"""Helpers for injecting job failures and inspecting table writes."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest

from trackbed.database import Table


@contextmanager
def stopped_before(table_name, step=None):
    """Inject a failure just before the given table is written and assert that the job raises it."""
    original_write = Table._write

    def write_or_fail(table, write_mode, df, current_step):
        if Path(table.path).name == table_name and step in (None, current_step):
            raise InterruptedError("stopped on purpose")
        original_write(table, write_mode, df, current_step)

    with patch.object(Table, "_write", write_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def success_marker_mtimes(database):
    return {
        marker.parent: marker.stat().st_mtime_ns
        for marker in Path(database.folder).glob("*/*/_SUCCESS")
    }


def keys_written_by_step(table, step):
    """Return the distinct keys in a step's output directory, including deleted keys."""
    (step_dir,) = Path(table.path).glob(f"*.{step}")
    return table.spark.read.parquet(str(step_dir)).select(*table.schema.key).distinct()
