"""Every run of a job keeps its own output; only finished runs are published."""

from __future__ import annotations

import os

import pytest
from postlens.session import new_output, output_dir


def test_a_failed_run_is_not_published(spark):
    with new_output(spark, "/some/tables", "report") as good:
        spark.range(3).write.parquet(good)
    with pytest.raises(RuntimeError), new_output(spark, "/some/tables", "report") as bad:
        spark.range(1).write.parquet(bad)
        raise RuntimeError("stopped half-way")
    assert output_dir(spark, "/some/tables", "report") == good
