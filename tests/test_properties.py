"""Results must not depend on how the input happens to be split or ordered."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tables import data_dir
from tablewarden.plans import ordered
from tablewarden.sources.tables import load_db

NAMES = ["assignment_change", "assignment", "employee", "project"]


@pytest.fixture(scope="module")
def db(spark):
    return load_db(spark, data_dir("sf0.001"), NAMES)


@pytest.fixture(scope="module")
def baseline(db):
    return sorted(tuple(r) for r in ordered.add_assignments(db).verdicts.collect())


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(min_value=1, max_value=17), seed=st.integers(min_value=0, max_value=10_000))
def test_fold_ignores_input_partitioning(db, baseline, parts, seed):
    shuffled = {**db, "assignment_change": db["assignment_change"].orderBy(F.rand(seed)).repartition(parts)}
    got = sorted(tuple(r) for r in ordered.add_assignments(shuffled).verdicts.collect())
    assert got == baseline
