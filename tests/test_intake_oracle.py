"""Intake queries agree with the same rules written in DuckDB SQL."""

import os

import pytest

from ordermart import jobs
from ordermart.plans.intake_sql import UNORDERED
from tests.compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_intake_matches_duckdb(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    assert_same(getattr(jobs, name)(spark, root), duck(root), UNORDERED[name])
