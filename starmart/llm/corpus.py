"""Corpus table readers, and SQL helpers for texts and ids that are shared across operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.sql import array, to_ddl

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

# Composite key that identifies a document even if ids are null or duplicated. Rows with equal keys are duplicates.
# The cast matches the key's type when read back from files; a join would otherwise lose its partitioning.
DOCUMENT_KEY_EXPR = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>)"
)

# Words are delimited by ASCII whitespace, which is what \s matches in Java regular expressions.
WORD_COUNT = r"bigint(coalesce(regexp_count(text, '\\S+'), 0))"

_SAMPLED_IDS_PER_RANGE = 64


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(DOCUMENT_COLUMNS)).parquet(
        f"{folder}/documents.parquet"
    )


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def folded(text: str) -> str:
    """Lower-case the ASCII letters in ``text``, leaving other characters unchanged. Null becomes an empty string.

    ``translate`` does a lookup per character. Byte-wise replacements are about three times as fast, and ``lower`` is
    faster still for ASCII-only text.
    """
    replaced = text
    for letter in ascii_uppercase:
        replaced = f"replace({replaced}, '{letter}', '{letter.lower()}')"
    is_ascii = f"octet_length({text}) = length({text}) AND is_valid_utf8({text})"
    return f"CASE WHEN {text} IS NULL THEN '' WHEN {is_ascii} THEN lower({text}) ELSE {replaced} END"


def select_documents(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, per occurrence of its ``identity`` in ``selected_keys``."""
    aliases = [f"column_{index}" for index in range(len(docs.columns))]
    keyed_df = docs.selectExpr(DOCUMENT_KEY_EXPR, "*").toDF("identity", *aliases)
    matched_df = keyed_df.join(selected_keys.groupBy("identity").count(), "identity")
    tie_breakers = [
        alias
        for alias, column in zip(aliases, docs.columns)
        if column in ("source", "lang")
    ]
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy("identity", *tie_breakers)
    )
    deduplicated_df = matched_df.withColumn("repeat", row_number).filter("repeat = 1")
    return (
        deduplicated_df.selectExpr(*aliases, "explode(sequence(1, count))")
        .select(*aliases)
        .toDF(*docs.columns)
    )


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ``doc_id`` ranges with roughly equal row counts. Each bound is the first id of a range.

    Spark's built-in range partitioning would recompute the texts just to sample ids, and does not expose a
    row's range. This class samples only the ids, with a fixed sample size per range.
    """

    bounds: Sequence[int]

    @classmethod
    def of(cls, docs: DataFrame) -> IdRanges:
        """Compute one range per shuffle partition, or fewer if there are not enough ids."""
        ids_df = docs.select("doc_id").dropna()
        num_ranges = get_shuffle_partitions(docs)
        fraction = min(
            num_ranges * _SAMPLED_IDS_PER_RANGE / max(ids_df.count(), 1), 1.0
        )
        sample_df = ids_df.sample(fraction, seed=0).selectExpr(
            "sort_array(collect_set(doc_id)) AS ids"
        )
        is_range_start = f"place > 0 AND place * {num_ranges}L div size(ids) > (place - 1) * {num_ranges}L div size(ids)"
        return cls(
            sample_df.selectExpr(
                f"filter(ids, (id, place) -> {is_range_start})"
            ).first()[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) + 1

    @property
    def number(self) -> str:
        """SQL expression for the zero-based range index of ``doc_id``, using binary search. Null ids map to 0."""
        if not self.bounds:
            return "0"
        bounds = array(f"{bound}L" for bound in self.bounds)
        steps = array(
            str(1 << bit) for bit in reversed(range(len(self.bounds).bit_length()))
        )
        return f"aggregate({steps}, 0, (low, step) -> if(get({bounds}, low + step - 1) <= doc_id, low + step, low))"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which the user sets to reflect the size of the job."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_round_robin(
    df: DataFrame, group_id_column: str, num_groups: int
) -> DataFrame:
    """Assign ``num_groups`` equal-sized groups to partitions round-robin by id, avoiding hash partitioning skew."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df)), group_id_column
    )
