"""Tests for the seeded permutation, shard assignment and shard writing."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_texts_by_id
from tests.support import sorted_rows
from weftmart.llm.queries import shard_assignment
from weftmart.llm.sharding import Permutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 64, 65, 10_001])
def test_permutation_is_bijective(size):
    positions = Permutation(size, seed=3).place_of(np.arange(size))
    assert sorted(positions) == list(range(size))
    assert Permutation(size, seed=3).number_at(positions).tolist() == list(range(size))


def test_permutation_is_uniform_and_seed_dependent():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        Permutation(10**12, seed).place_of(indices) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([indices, positions_a, positions_b]) - np.eye(3)).max()
        < 0.03
    )
    assert np.bincount(positions_a // 10**11).min() > 1800
    with pytest.raises(ValueError):
        Permutation(5).place_of(np.array([5]))


def test_document_index_is_recoverable_from_shard_and_slot(spark, medium_data):
    texts = sorted(read_texts_by_id(medium_data).items())
    rows = sorted_rows(shard_assignment(spark, medium_data))
    assert [row[:4] for row in rows] == [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for n, text in texts
    ]
    positions = np.array([slot * 24 + shard for *_, shard, slot, _ in rows])
    assert Permutation(len(texts)).number_at(positions).tolist() == list(
        range(len(texts))
    )


def test_shard_assignment_is_independent_of_input_partitioning(spark, as_if_large):
    rows = [(n * n, "same") for n in range(300)]
    expected, actual = (
        sorted_rows(assign_shards(documents(spark, rows, partitions), 7))
        for partitions in (1, 6)
    )
    assert expected == actual


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path, as_if_large):
    write_shards(
        assign_shards(documents(spark, EDGE_CASE_ROWS), 5), str(tmp_path / "out")
    )
    slots = [
        [
            slot
            for file in sorted(shard.glob("part-*"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard in sorted(tmp_path.glob("out/shard=*"))
    ]
    assert [[slot.as_py() for slot in shard] for shard in slots] == [[0, 1, 2]] * 2 + [
        [0, 1]
    ] * 3
    assert assign_shards(documents(spark, []), 5).count() == 0
