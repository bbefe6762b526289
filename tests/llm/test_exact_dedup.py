from __future__ import annotations

from collections import Counter
from hashlib import sha256

import pytest

from starmart.llm import queries_sql
from starmart.llm.exact_dedup import (
    BucketDirectory,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from starmart.llm.queries import exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    ascii_lower,
    generate_text,
    uses_python_udf,
)

ROWS = [
    (
        n,
        (
            (str.upper if n % 2 else str)(generate_text(n % 90, 20))
            if n % 3
            else "one hot text"
        ),
    )
    for n in range(300)
]


def compute_expected_dedup_rows(rows, among=None) -> Counter:
    expected = Counter()
    for doc_id, text, *_ in rows:
        matching_ids = [
            other[0]
            for other in among or rows
            if ascii_lower(other[1]) == ascii_lower(text)
        ]
        keep_id = max(
            (other for other in matching_ids if other is not None), default=None
        )
        expected[
            doc_id,
            sha256(ascii_lower(text).encode()).hexdigest(),
            keep_id,
            len(matching_ids),
            doc_id == keep_id,
        ] += 1
    return expected


def count_result_rows(result_df) -> Counter:
    return Counter(map(tuple, result_df.drop("identity").collect()))


def test_exact_duplicates_matches_reference_sql(spark, sample):
    result_df = exact_duplicates(spark, sample)
    assert_matches_sql(result_df, sample, queries_sql.EXACT_DUPLICATES)
    assert not uses_python_udf(result_df)


def test_directory_doubles_only_when_splitting_bucket_at_global_depth(spark):
    directory, depths = BucketDirectory(), []
    for bucket in (1, 2, 5, 3):
        directory.split(bucket, 1)
        depths.append(directory.depth)
    assert depths == [1, 2, 3, 3]
    prefix_buckets_df = spark.range(8).selectExpr(
        "id", directory.bucket_of("shiftleft(id, 60)")
    )
    assert [bucket for _, bucket in sorted(prefix_buckets_df.collect())] == [
        4,
        4,
        10,
        11,
        6,
        6,
        7,
        7,
    ]


@pytest.mark.parametrize("key_bits", [1, 5, 63])
def test_hash_collisions_are_chained_without_merging(
    spark, tmp_path, many_partitions, key_bits
):
    index = TextIndex(spark, str(tmp_path), bucket_bytes=2000, key_bits=key_bits)
    assert count_result_rows(
        index.add(documents(spark, ROWS))
    ) == compute_expected_dedup_rows(ROWS)
    entries = index.entries().collect()
    assert len({(entry.key, entry.link) for entry in entries}) == len(entries) == 61
    assert (max(entry.link for entry in entries) > 0) == (key_bits < 63)


def test_incremental_batches_split_and_rewrite_only_affected_buckets(spark, tmp_path):
    def open_index() -> TextIndex:
        return TextIndex(spark, str(tmp_path), bucket_bytes=2000)

    open_index().add(documents(spark, ROWS[:20]))
    initial_depth = open_index().directory().depth
    assert count_result_rows(
        open_index().add(documents(spark, ROWS[20:]))
    ) == compute_expected_dedup_rows(ROWS[20:], among=ROWS)
    directory = open_index().directory()
    bucket_sizes_df = (
        open_index()
        .entries()
        .selectExpr(f"{directory.bucket_of('key')} AS bucket", "bytes")
        .groupBy("bucket")
        .sum("bytes")
    )
    assert (
        directory.depth > initial_depth
        and max(size for _, size in bucket_sizes_df.collect()) <= 2000
    )

    late_rows = [(-1, "ONE hot text")]
    assert count_result_rows(
        open_index().add(documents(spark, late_rows))
    ) == compute_expected_dedup_rows(late_rows, among=ROWS + late_rows)
    assert len(open_index().directory().writes.items() - directory.writes.items()) == 1


def test_case_folding_is_ascii_only(spark):
    rows = list(enumerate(["Élan", "élan", "ÉLAN", "élan ", "K", "k"]))
    assert sorted(
        row.doc_id for row in drop_exact_duplicates(documents(spark, rows)).collect()
    ) == [1, 2, 3, 4, 5]


def test_handles_edge_cases_and_empty_input(odd, nothing):
    assert count_result_rows(find_exact_duplicates(odd)) == compute_expected_dedup_rows(
        EDGE_CASE_ROWS
    )
    assert find_exact_duplicates(nothing).count() == 0
    deduplicated_df = drop_exact_duplicates(
        odd.filter("doc_id IS NULL OR doc_id < 100")
    )
    assert deduplicated_df.columns == odd.columns
    assert Counter(row[:4] for row in deduplicated_df.collect()) == Counter(
        set(EDGE_CASE_ROWS[1:-1])
    )
