"""Queries that run each operator, with production parameters, on the full corpus in a directory."""

from __future__ import annotations

from fractions import Fraction
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sql import is_in
from starmart.llm.corpus import read_documents, read_labels
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.jaccard_join import JaccardJoin
from starmart.llm.language import LanguageModel, identify_languages
from starmart.llm.licence_templates import BASE_PHRASES
from starmart.llm.licences import scan_licences
from starmart.llm.mixing import CorpusInventory, Mixer, Source
from starmart.llm.packing import PackingResult, pack_documents
from starmart.llm.quality import score_quality
from starmart.llm.token_files import TokenFiles
from starmart.llm.tokenizer import Encoder, get_vocabulary_path
from starmart.operators.rows import with_columns, create_literal_df, aggregate_by
from starmart.sources.scratch import scratch_folder


def _in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate selecting one deterministic fold of documents, to hold out for model evaluation."""
    return f"crc32(string(doc_id)) % {num_folds} <=> {fold}"


def standard_targets(inventory: CorpusInventory) -> dict[Source, Fraction]:
    """Return targets for 1.5 times the corpus size, with source weights cycling 3, 1, 2 and at most two epochs."""
    return inventory.targets(
        dict(zip(inventory.sizes, cycle((3, 1, 2)))), volume=1.5, max_epochs=2
    )


def standard_packing(docs: DataFrame) -> PackingResult:
    """Pack documents into sequences of 2048 byte-level BPE tokens."""
    return pack_documents(
        docs, Encoder(get_vocabulary_path("byte_bpe_50k.json"), end_id=0)
    )


def token_file_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = Encoder(get_vocabulary_path("word_bpe_49k.json"), end_id=1)
    files = TokenFiles(spark, scratch_folder(spark, "token-files")).write(
        read_documents(spark, corpus_dir), encoder
    )
    return files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def licence_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's licence labels, base phrase positions and best match coverage."""
    is_base = is_in("found.template", [template.name for template in BASE_PHRASES])
    scanned_df = with_columns(
        scan_licences(read_documents(spark, corpus_dir)),
        base=f"filter(matches, found -> {is_base})",
    )
    return scanned_df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.position) AS first_word",
        "array_max(base.position) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.coverage), 0D) AS score",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels from training."""
    is_held_out = _in_fold(1, 3)
    scored_df = score_quality(
        read_documents(spark, corpus_dir),
        read_labels(spark, corpus_dir).filter(f"NOT {is_held_out}"),
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{is_held_out} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with the smallest id in its connected component of near-duplicates."""
    return (
        JaccardJoin()
        .components(read_documents(spark, corpus_dir))
        .select("doc_id", "n_shingles", "component_id")
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix and the ``shard:position`` of each sample."""
    inventory = CorpusInventory.of(read_documents(spark, corpus_dir))
    targets = standard_targets(inventory)
    positions_expr = (
        "array_join(array_sort(collect_list(concat(shard, ':', position))), ',')"
    )
    usage_df = aggregate_by(
        Mixer().mix(inventory, targets),
        "identity",
        taken="sum(size)",
        places=positions_expr,
    )
    totals = [
        (source, size, float(targets[source]))
        for source, size in inventory.sizes.items()
    ]
    sources_df = create_literal_df(
        spark, totals, {"name": "string", "source_size": "bigint", "target": "double"}
    )
    documents = inventory.documents.join(
        F.broadcast(sources_df), F.expr("source <=> name")
    )
    return documents.join(usage_df, "identity", "left").selectExpr(
        "identity.doc_id",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0L) AS taken",
        "nvl(places, '') AS places",
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with the id of the document retained from its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, corpus_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece with its position in a training sequence."""
    return standard_packing(read_documents(spark, corpus_dir)).layout.drop("piece_key")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's predicted language, holding out a quarter of the labels from training."""
    is_held_out = _in_fold(2, 4)
    docs = read_documents(spark, corpus_dir)
    predictions_df = identify_languages(
        docs, LanguageModel.fit(docs.filter(f"NOT {is_held_out}"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score", "rejected"
    )
