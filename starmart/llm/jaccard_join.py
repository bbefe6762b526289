"""Exact Jaccard similarity self-join on word shingles, and the connected components of its matches.

1. Documents with identical shingle sets form an equivalence class, represented by its smallest id.
2. PartEnum signatures are generated for each set and filtered to those shared between sets.
3. Each set drops as many of its most frequent signatures as the scheme allows, which removes those that come from
   boilerplate lines and passages. The sets that share a remaining signature form a candidate group.
4. Groups are split into blocks of bounded size and verified in tiles of one or two blocks.

When computing components, tiles return spanning edges instead of all pairs. Each block is first verified together
with its group's most representative member, the anchor. Members connected to the anchor need no pairwise comparison,
so a very large group of near-duplicates takes linear work; only the remaining members are compared with all blocks.

There is no cap on signatures, groups or matches. Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.blocks import TextBatch, apply_text_udf
from starmart.llm.corpus import DOCUMENT_KEY_EXPR, select_documents
from starmart.llm.partenum import PartEnum
from starmart.llm.sieve import BAND_MASK, find_shared_postings
from starmart.llm.tiles import SimilarityTile
from starmart.operators.components import connected_components
from starmart.operators.rows import with_columns, aggregate_by
from starmart.operators.skew import lookup_join
from starmart.sources.scratch import release_shuffle_files, spool

_SET_KEY_COLUMNS = ["set_key", "set_check"]
_PAIR_SCHEMA = (
    "doc_id bigint, other_id bigint, intersection_size bigint, union_size bigint"
)


def _candidate_groups(
    postings_df: DataFrame, classes_df: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Assign classes to candidate groups so that any two similar classes share at least one ``group``.

    Signatures with the same minimum ``holder`` form one group, and groups with the same minimum member hash are
    merged. A few near-duplicates that share many signatures are therefore verified only once.
    """
    signature_stats_df = aggregate_by(
        postings_df, "signature", frequency="count(1)", pivot="min(holder)"
    )
    ranked_df = with_columns(
        lookup_join(postings_df, signature_stats_df, "signature", "inner"),
        rarity="dense_rank() OVER (PARTITION BY holder ORDER BY frequency DESC, signature)",
    )
    by_pivot_df = aggregate_by(ranked_df, ["holder", "pivot"], rarity="max(rarity)")
    sizes_df = classes_df.selectExpr(
        f"set_key & {~BAND_MASK} AS member", "identity", "n_shingles"
    )
    with_sizes_df = lookup_join(
        with_columns(by_pivot_df, member=f"holder & {~BAND_MASK}"),
        sizes_df,
        "member",
        "inner",
    )
    candidates_df = spool(
        with_sizes_df.filter(f"rarity >= {scheme.overlap('n_shingles')}"), "candidates"
    )
    # A pair is matched in the band of its larger set, so skip groups whose members all come from lower bands.
    in_own_band = f"any(n_shingles >= shiftleft(1L, int(holder & {BAND_MASK}) - 1))"
    groups_df = aggregate_by(
        candidates_df,
        "pivot",
        group="min(xxhash64(member))",
        has_pairs=f"count(1) > 1 AND {in_own_band}",
    )
    members_df = lookup_join(
        candidates_df, groups_df.filter("has_pairs"), "pivot", "inner"
    )
    return aggregate_by(
        members_df,
        ["group", "identity", "n_shingles"],
        typical="max(rarity / n_shingles)",
    )


def _spanning_edges(
    members_df: DataFrame, tile_keys: list[str], scheme: PartEnum
) -> DataFrame:
    """Return each member's component ``root`` within its tile, and whether that component contains the anchor."""

    def find_tile_edges(table: pa.Table) -> pa.Table:
        roots = SimilarityTile(
            scheme.sets(TextBatch.of(table["text"])), scheme.percent
        ).roots()
        is_anchored = np.isin(roots, roots[table["is_anchor"].to_numpy()])
        edges = table.select(["group", "identity", "doc_id"]).append_column(
            "root", table["doc_id"].take(roots)
        )
        return edges.append_column("anchored", pa.array(is_anchored))

    schema = members_df.selectExpr(
        "group", "identity", "doc_id", "doc_id AS root", "is_anchor AS anchored"
    ).schema
    tiles = members_df.select(
        *tile_keys, "identity", "doc_id", "is_anchor", "text"
    ).groupBy(*tile_keys)
    return spool(tiles.applyInArrow(find_tile_edges, schema), "links")


def _similar_pairs(members_df: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return the similar pairs within each group, verifying one tile per pair of blocks."""

    def find_tile_pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        left, right, *sizes = SimilarityTile(
            scheme.sets(TextBatch.of(table["text"])), scheme.percent
        ).pairs()
        column_names = ["doc_id", "other_id", "intersection_size", "union_size"]
        return pa.table(
            [table["doc_id"].take(left), table["doc_id"].take(right), *sizes],
            column_names,
        )

    tiles_df = with_columns(
        members_df, partner="explode(sequence(0, blocks - 1))"
    ).selectExpr(
        "group",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "doc_id",
        "text",
    )
    return (
        tiles_df.groupBy("group", "low", "high")
        .applyInArrow(find_tile_pairs, _PAIR_SCHEMA)
        .distinct()
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Rows with a null text, no words or a null id never match. Other columns are ignored.

    A block is limited to roughly ``block_documents`` documents and ``block_shingles`` shingles. These settings bound
    task memory and do not affect the result.
    """

    percent: int = 75
    shingle_words: int = 5
    block_documents: int = 1000
    block_shingles: int = 500_000

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all similar pairs of equivalence classes, and the class of every row.

        The first DataFrame has ``doc_id``, ``other_id``, ``intersection_size`` and ``union_size``. Unlike
        :meth:`components`, it grows quadratically with the size of a near-duplicate group. The second has ``doc_id``,
        ``n_shingles`` and ``class_id``, which is null for rows that cannot match.
        """
        sets_df, members_df = self._candidates(docs)
        return _similar_pairs(members_df, self._scheme), sets_df.drop("identity")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``identity``, ``n_shingles`` and ``component_id``, the smallest id in the component.

        The result has one row per input row, and rows with a null id have a null component. Rows that share an id
        are treated as one vertex with the edges of all their texts.
        """
        sets_df, members_df = self._candidates(docs)
        edges_df = self._links(members_df).union(sets_df.select("doc_id", "class_id"))
        components_df = spool(
            connected_components(sets_df.drop("class_id"), "doc_id", edges_df),
            "components",
        )
        min_ids_df = aggregate_by(
            components_df, "component", component_id="min(doc_id)"
        )
        return lookup_join(components_df, min_ids_df, "component").drop("component")

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Remove near-duplicates, keeping the row with the smallest id in each component and all its columns."""
        representatives_df = self.components(docs).filter("doc_id <=> component_id")
        release_shuffle_files(docs.sparkSession)
        return select_documents(docs, representatives_df.select("identity").distinct())

    @property
    def _scheme(self) -> PartEnum:
        return PartEnum(self.percent, self.shingle_words)

    @property
    def _blocks(self) -> str:
        """SQL aggregate expression for the number of blocks needed to hold a set of members."""
        blocks_by_size = (
            f"least(ceil(sum(n_shingles) / {self.block_shingles}), count(1))"
        )
        return f"greatest(ceil(count(1) / {self.block_documents}), {blocks_by_size})"

    def _candidates(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return every row with its class, and the candidate group members with their blocks and texts."""
        spark, scheme = docs.sparkSession, self._scheme
        texts_df = docs.selectExpr(
            "bigint(doc_id) AS doc_id", f"{DOCUMENT_KEY_EXPR} AS identity", "text"
        )
        summary = apply_text_udf(
            "text",
            scheme.summary,
            "n_shingles bigint, set_key bigint, set_check bigint",
        )
        sets_df = spool(
            texts_df.withColumn("summary", summary).select(
                "doc_id", "identity", "summary.*"
            ),
            "shingle-sets",
        )
        total_shingles = sets_df.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
        postings_df = spool(
            find_shared_postings(
                texts_df.filter("doc_id IS NOT NULL"), scheme, total_shingles
            ),
            "postings",
        )

        sets_df = with_columns(
            sets_df, can_link="doc_id IS NOT NULL AND n_shingles > 0"
        )
        classes_df = spool(
            aggregate_by(
                sets_df.filter("can_link"),
                [*_SET_KEY_COLUMNS, "n_shingles"],
                identity="min(identity)",
            ),
            "classes",
        )
        release_shuffle_files(spark)
        members_df = spool(
            _candidate_groups(postings_df, classes_df, scheme), "group-members"
        )
        release_shuffle_files(spark)

        groups_df = aggregate_by(
            members_df,
            "group",
            blocks=self._blocks,
            anchor="max(struct(typical, identity)).identity",
        )
        with_blocks_df = with_columns(
            lookup_join(members_df, groups_df, "group", "inner"),
            block="pmod(xxhash64(identity), blocks)",
            is_anchor="identity = anchor",
        ).drop("typical", "anchor")
        with_texts_df = spool(
            with_blocks_df.join(texts_df, "identity").dropDuplicates(
                ["identity", "group"]
            ),
            "candidate-texts",
        )
        class_ids_df = classes_df.selectExpr(
            *_SET_KEY_COLUMNS, "identity.doc_id AS class_id"
        )
        return (
            lookup_join(sets_df, class_ids_df, _SET_KEY_COLUMNS, where="can_link").drop(
                *_SET_KEY_COLUMNS, "can_link"
            ),
            with_texts_df,
        )

    def _links(self, members_df: DataFrame) -> DataFrame:
        """Return ``(doc_id, root)`` edges with the same connectivity as the similar pairs within each group."""
        with_anchor_df = with_columns(
            members_df,
            tile="explode(if(is_anchor, sequence(0, blocks - 1), array(block)))",
        )
        edges_df = _spanning_edges(with_anchor_df, ["group", "tile"], self._scheme)
        multi_block_df = members_df.filter("blocks > 1")
        if not multi_block_df.isEmpty():
            unanchored_keys_df = edges_df.filter("NOT anchored").select(
                "group", "identity"
            )
            unanchored_df = lookup_join(
                multi_block_df, unanchored_keys_df, ["group", "identity"], "left_semi"
            )
            strip_counts_df = aggregate_by(unanchored_df, "group", strips=self._blocks)
            probe_df = with_columns(
                lookup_join(unanchored_df, strip_counts_df, "group", "inner"),
                strip="pmod(xxhash64(identity, 1), strips)",
                block="explode(sequence(0, blocks - 1))",
            )
            target_df = with_columns(
                lookup_join(multi_block_df, strip_counts_df, "group", "inner"),
                strip="explode(sequence(0, strips - 1))",
            )
            edges_df = edges_df.union(
                _spanning_edges(
                    probe_df.unionByName(target_df),
                    ["group", "strip", "block"],
                    self._scheme,
                )
            )
        return edges_df.select("doc_id", "root")
