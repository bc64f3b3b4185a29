"""Numbering rows by range against sorting them in Python, on small rows invented for the tests."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from vidlens.operators import explore
from vidlens.operators.ranks import number_rows, rows_between

ROWS = [(None if i % 7 == 0 else i % 3, i * 37 % 101, f"r{i}") for i in range(300)]


def in_order():
    return [F.col("score").desc(), F.col("name").asc()]


def best_first(row):
    return (-row[1], row[2])


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(ROWS, "team int, score int, name string").repartition(5)


def test_numbers_count_through_the_table_and_within_groups(scored):
    got = {r.name: r.no for r in number_rows(scored, in_order(), "no").collect()}
    assert got == {row[2]: i for i, row in enumerate(sorted(ROWS, key=best_first), 1)}
    got = {r.name: r.no for r in number_rows(scored, in_order(), "no", by=["team"]).collect()}
    team = lambda row: -1 if row[0] is None else row[0]
    expected = {}
    for _, rows in groupby(sorted(ROWS, key=lambda r: (team(r), best_first(r))), key=team):
        expected |= {row[2]: i for i, row in enumerate(rows, 1)}
    assert got == expected


@pytest.mark.parametrize("offset, limit", [(0, 5), (95, 120), (290, 50), (300, 5), (10, 0)])
def test_pages_by_range_and_by_top_rows_agree(scored, monkeypatch, offset, limit):
    wanted = [(i, *row) for i, row in enumerate(sorted(ROWS, key=best_first), 1)][offset:offset + limit]
    page = lambda df: sorted(tuple(r) for r in df.select("row_no", "team", "score", "name").collect())
    assert page(explore.page(scored, in_order(), limit, offset)) == wanted
    monkeypatch.setattr(explore, "TOP_ROWS", -1)
    assert page(explore.page(scored, in_order(), limit, offset)) == wanted


def test_empty_table(scored):
    assert number_rows(scored.limit(0), in_order(), "no", by=["team"]).isEmpty()
    assert rows_between(scored.limit(0), in_order(), 0, 10, "no").isEmpty()
