import random
import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from lakeload.llm.offsets import with_offsets
from lakeload.llm.sharding import (
    Boundary,
    ShardBoundarySearch,
    assign_shards,
    write_shards,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, make_edge_case_rows, generate_prose


def search(sizes, num_shards, per_read=32):
    """Run the boundary search and return the shard sizes and the number of boundaries fetched per read."""
    boundaries = [
        Boundary(index, offset, index)
        for index, offset in enumerate(accumulate(sizes, initial=0))
    ]
    fetch_sizes = []

    def fetch_boundaries(indices):
        fetch_sizes.append(len(indices))
        return [boundaries[index] for index in indices]

    starts = ShardBoundarySearch(
        fetch_boundaries, boundaries[-1], num_shards, per_read
    ).shard_starts()
    return [
        stop.bytes - start.bytes for start, stop in pairwise([*starts, boundaries[-1]])
    ], fetch_sizes


def test_boundary_search_minimizes_max_shard_size():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 3, 7, 40]) for _ in range(rng.randint(1, 11))]
        num_shards = min(rng.randint(1, 5), len(sizes))
        partitionings = (
            pairwise([0, *split_points, len(sizes)])
            for split_points in combinations(range(1, len(sizes)), num_shards - 1)
        )
        shard_sizes, _ = search(sizes, num_shards)
        assert max(shard_sizes) == min(
            max(sum(sizes[a:b]) for a, b in ranges) for ranges in partitionings
        )
        assert len(shard_sizes) == num_shards and min(shard_sizes) > 0


@pytest.mark.parametrize("giant", [0, 50_000_000])
def test_search_with_limited_reads_matches_full_scan(giant):
    rng = random.Random(2)
    sizes = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(200_000)]
    sizes[70_000] += giant
    shard_sizes, fetch_sizes = search(sizes, 16, per_read=2048)
    assert shard_sizes == search(sizes, 16, per_read=200_000)[0]
    assert max(fetch_sizes) <= 2048 and sum(fetch_sizes) < 20_000
    assert sorted(shard_sizes)[-2] < 1.2 * (sum(sizes) - giant) / 15


def test_assigns_unique_slots_and_colocates_duplicate_texts(spark):
    rng = random.Random(3)
    rows = [
        (n, "one hot text" if n % 3 == 0 else generate_prose(rng, rng.randint(1, 60)))
        for n in range(6000)
    ] + make_edge_case_rows()
    assignments_df = assign_shards(documents(spark, rows), 16).cache()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows(
        assignments_df.drop("shard", "slot"),
        [(doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded],
    )

    slots_by_shard = defaultdict(list)
    groups = defaultdict(list)
    for row in assignments_df.collect():
        slots_by_shard[row.shard].append(row.slot)
        groups[row.size, row.text_crc32].append(row)
    assert sorted(slots_by_shard) == list(range(16))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len({row.shard for row in group}) == 1 for group in groups.values())
    sortable_groups = [
        group
        for group in groups.values()
        if all(row.doc_id not in (None, 9006) for row in group)
    ]
    shards_in_id_order = [
        group[0].shard
        for group in sorted(
            sortable_groups, key=lambda group: min(row.doc_id for row in group)
        )
    ]
    assert shards_in_id_order == sorted(shards_in_id_order)


def test_handles_fewer_groups_than_shards_and_empty_input(spark):
    assignments_df = assign_shards(documents(spark, [(2, "b"), (1, "a"), (3, "a")]), 16)
    assert_rows(
        assignments_df.select("doc_id", "shard", "slot"),
        [(1, 0, 0), (3, 0, 1), (2, 1, 0)],
    )
    assert assign_shards(documents(spark, []), 16).isEmpty()


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    write_shards(documents(spark, make_edge_case_rows()), 3, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"),
        make_edge_case_rows(),
    )
    files = sorted((tmp_path / "shards" / "shard=0").glob("*.parquet"))
    slots = [
        row.slot for file in files for row in spark.read.parquet(str(file)).collect()
    ]
    assert slots == list(range(len(slots)))


def test_write_shards_colocates_duplicates_despite_crc32_collision(spark, tmp_path):
    texts = ("plumless", "buckeroo")
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    write_shards(
        documents(spark, [(None, text) for text in texts * 1500]),
        2,
        str(tmp_path / "shards"),
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    shard_stats = (
        written.groupBy("shard", "text")
        .agg(count_distinct("slot"), F.max("slot"))
        .drop("shard")
    )
    assert_rows(shard_stats, [(text, 1500, 1499) for text in texts])


def test_offsets_accumulate_across_partitions(spark):
    offsets_df, totals = with_offsets(
        spark.range(1000).repartition(5), ["id"], {"before": col("id")}
    )
    assert_rows(offsets_df, [(n, n * (n - 1) // 2) for n in range(1000)])
    assert totals == {"before": 499_500}
