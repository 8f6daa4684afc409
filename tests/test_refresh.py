"""Refresh logic against literal, row-by-row walks of the feed."""

from __future__ import annotations

import pytest
from tests.conftest import data_dir


def _later(a, b):
    """True when time a is later than b, null being the oldest."""
    if a is None:
        return False
    return b is None or a > b


def test_quality_report_is_left_as_json(spark):
    import glob
    import json

    from hirelens.plans.steps import quality_report
    from hirelens.session import output_root

    row = quality_report(spark, data_dir("sf0.001")).first().asDict(recursive=True)
    parts = glob.glob(f"{output_root(spark)}/runs/quality_report/*/quality_report/part-*")
    written = [json.loads(line) for p in parts for line in open(p)]
    assert {k: v for k, v in row.items() if v is not None} in written
