"""Filters remove rows, not ids: other texts under the same id stay. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from planalytics.llm import decontaminate, minhash_join, radix_dedup, toxicity
from planalytics.llm.words import scan

from .helpers import documents

LONG = " ".join(f"w{i}" for i in range(200))
PASSAGE = " ".join(f"question{i}" for i in range(20))


def kept(df):
    return sorted(((x["doc_id"], x["text"]) for x in df.collect()), key=str)


@pytest.mark.parametrize("other", [5, None])
def test_near_copies(spark, folder, other):
    rows = [(1, LONG), (other, LONG + " end"), (other, "another text altogether"), (7, None), (None, "no id")]
    docs = documents(spark, rows)
    got = minhash_join.one_of_each(docs, folder)
    assert got.columns == docs.columns
    assert kept(got) == sorted([x for x in rows if x[1] != LONG + " end"], key=str)


@pytest.mark.parametrize("other", [5, None])
def test_copies(spark, folder, other):
    rows = [(1, LONG), (other, LONG), (other, "another text altogether"), (7, None)]
    got = kept(radix_dedup.without_duplicates(documents(spark, rows), folder))
    assert sorted(str(x[1]) for x in got) == sorted(map(str, {x[1] for x in rows}))


@pytest.mark.parametrize("other", [5, None])
def test_contaminated(spark, folder, other):
    rows = [(1, LONG), (other, PASSAGE), (other, "another text altogether"), (7, None)]
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    got = decontaminate.without_contaminated(documents(spark, rows), benchmark, folder)
    assert kept(got) == sorted([x for x in rows if x[1] != PASSAGE], key=str)


@pytest.mark.parametrize("other", [5, None])
def test_toxic(spark, other):
    import pyarrow as pa

    model = toxicity.Model(features=scan(pa.array(["nasty"])).hashes, weights=np.array([9.0]), bias=-4.0)
    rows = [(1, LONG), (other, "a nasty remark"), (other, "another text altogether"), (7, None)]
    assert kept(toxicity.without_toxic(documents(spark, rows), model)) == sorted([x for x in rows if "nasty" not in (x[1] or "")], key=str)
