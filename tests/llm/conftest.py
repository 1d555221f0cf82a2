from __future__ import annotations

import os

import pytest

from planalytics.session import run_folder


@pytest.fixture
def folder(spark):
    return run_folder(spark, "tests")


@pytest.fixture(scope="session")
def small() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
