import re
import zlib
from itertools import groupby

import pyarrow.parquet as pq
from pyspark.sql.functions import col, greatest, lit, octet_length, when

from ledgerlake.llm import jobs, sharding
from ledgerlake.llm.sharding import assign_shards, grouped_key, write_shards
from ledgerlake.plans.inputs import read
from tests.comparison import get_query_plan, rows_of
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def get_shard_sizes(sharded_df, size_col="size") -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = [
        list(rows)
        for _, rows in groupby(
            rows_of(sharded_df, "shard", "slot", size_col), lambda row: row[0]
        )
    ]
    assert all(
        [slot for _, slot, _ in rows] == list(range(len(rows))) for rows in shards
    )
    return [sum(row_size or 0 for _, _, row_size in rows) for rows in shards]


def test_shards_are_balanced_key_ranges_despite_size_skew(spark, tmp_path):
    records_df = spark.range(6000).withColumn(
        "size", when(col("id") < 600, 100).otherwise(col("id") % 7 + 1)
    )
    sharded_df = assign_shards(records_df, 6, col("id"), col("size"))
    sizes = get_shard_sizes(sharded_df)
    assert len(sizes) == 6 and all(
        abs(size / (sum(sizes) / 6) - 1) <= 0.01 for size in sizes
    )
    assert [key for _, _, key in rows_of(sharded_df, "shard", "slot", "id")] == list(
        range(6000)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 6000 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_range_splitting_corrects_undersampling_and_group_skew(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_SAMPLES_PER_RANGE", 1)
    shard_key = grouped_key(greatest("id", lit(4000)), col("id"))
    sizes = get_shard_sizes(
        assign_shards(
            spark.range(8000).withColumn("size", lit(1)),
            8,
            shard_key,
            col("size"),
            0.02,
        )
    )
    assert len(sizes) == 8 and all(980 <= size <= 1020 for size in sizes)


def test_handles_edge_case_rows(spark):
    sharded_df = assign_shards(
        make_edge_case_documents(spark), 40, col("doc_id"), octet_length("text")
    )
    assert [
        doc_id for _, _, doc_id in rows_of(sharded_df, "shard", "slot", "doc_id")
    ] == [None, 1, 1, 2, 3, 4, 5, 6, 7]
    assert len(get_shard_sizes(sharded_df, "n_chars")) == 4
    assert_columns_preserved(sharded_df)
    assert (
        assign_shards(documents(spark, []), 40, col("doc_id"), col("n_chars")).collect()
        == []
    )


def test_job_balances_shard_bytes_without_python_udfs(spark, medium_tables):
    result_df = jobs.balanced_shards(spark, medium_tables)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in rows_of(
            read(spark, medium_tables, "documents"), "doc_id", "text"
        )
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts]
    assert rows_of(result_df, "doc_id", "size", "text_crc32") == expected
    sizes = get_shard_sizes(result_df)
    max_record_size = max(len(text) + 16 for _, text in texts)
    assert len(sizes) == 40 and all(
        abs(size - sum(sizes) / 40) <= max_record_size for size in sizes
    )
    assert not re.search("EvalPython|InPandas|InArrow", get_query_plan(result_df))
