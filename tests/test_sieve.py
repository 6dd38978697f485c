"""Tests that prefiltering rows to reduce a join's shuffle does not change the join result."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_sorted_rows
from tillbook.operators.joins import lookup
from tillbook.operators.sieve import split_by_membership, sparse_lookup


def test_split_by_membership_has_no_false_negatives_or_dropped_rows(frame):
    members = [(-(2**63),), (-700,), (-1,), (63,), (64,), (2**63 - 1,)]
    non_members = [(-699,), (1,), (62,), (65,), (None,)]
    df = frame("n bigint", members + non_members)
    candidates_df, unmatched_df = split_by_membership(
        df, frame("n bigint", members), F.col("n")
    )
    assert (collect_sorted_rows(candidates_df), collect_sorted_rows(unmatched_df)) == (
        members,
        non_members,
    )


@pytest.mark.parametrize("how", ["left", "anti"])
def test_sparse_lookup_is_exact_despite_bitmap_collisions(frame, monkeypatch, how):
    monkeypatch.setattr("tillbook.operators.sieve._CELLS", 1)
    df = frame("n bigint", [(n,) for n in (*range(2000), 7, None, None)])
    lookup_df = frame(
        "n bigint, value int", [(n, 1) for n in (*range(0, 3000, 7), None)]
    )
    expected = collect_sorted_rows(lookup(df, lookup_df, ["n"], how))
    assert collect_sorted_rows(sparse_lookup(df, lookup_df, ["n"], how)) == expected
