"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the scale folders (sf0.001, sf0.01, sf0.1) and the folder
of odd rows comes from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("planalytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="planalytics-tests-"))
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_dir(), "odd")


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 4))
    if hasattr(v, "item"):
        return _norm(v.item())
    return (2, str(v))


def same_rows(got, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two lists of row tuples ignoring order, floats with tolerance."""
    if len(got) != len(expected):
        return False, f"row counts {len(got)} != {len(expected)}"
    g = sorted(got, key=lambda r: [_norm(x) for x in r])
    e = sorted(expected, key=lambda r: [_norm(x) for x in r])
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if not (x is None and y is None):
                        return False, f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
