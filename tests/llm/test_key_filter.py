"""Test that the Bloom filter has no false negatives and few false positives."""

import pytest

from tabrisk.llm.key_filter import BloomFilter
from tests.support import assert_rows, get_executed_plan


@pytest.fixture
def rows(spark):
    return spark.range(44_000).selectExpr("id", "nullif(string(id), '7') AS `a.key`")


@pytest.mark.parametrize(
    "most_words, most_others", [(2**20, 400), (250, 10_000), (1, 40_000)]
)
def test_no_false_negatives_at_any_filter_size(rows, most_words, most_others):
    bloom_filter = BloomFilter(rows.filter("id < 4000"), "a.key", most_words)
    candidates_df = bloom_filter.possible_members(rows)
    rejected_df = bloom_filter.certain_strangers(rows)
    assert (
        rejected_df.filter("id < 4000").isEmpty()
        and candidates_df.count() <= 4_000 + most_others
    )
    assert_rows(candidates_df.union(rejected_df), rows)


def test_filter_avoids_shuffle_and_rejects_all_rows_when_empty(rows):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        BloomFilter(rows.limit(9), "id").possible_members(rows)
    )
    assert BloomFilter(rows.limit(0), "id").possible_members(rows).isEmpty()
