"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <folder with documents.parquet> <output folder>

Each stage reads the previous stage's output. All but the last return the five columns of ``documents``; extra
columns are ignored. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.corpus import DOCUMENT_COLUMNS, select_documents, read_documents
from starmart.llm.exact_dedup import drop_exact_duplicates
from starmart.llm.jaccard_join import JaccardJoin
from starmart.llm.language import LanguageModel, drop_unidentified
from starmart.llm.mixing import CorpusInventory, Mixer
from starmart.llm.queries import standard_packing, standard_targets
from starmart.session import build_session
from starmart.sources.scratch import scratch_folder
from starmart.sources.stored import StoredTable


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identification model on the labelled documents and drop the documents it rejects.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from training.
    Duplicate rows are preserved.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_unidentified(docs, LanguageModel.fit(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents with no words or a null id never match and are kept. Duplicate rows are collapsed to one.
    """
    return JaccardJoin().drop_near_copies(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix. Each document appears zero, one or two times under the same id.

    A null source is treated as its own source. Documents with no words are excluded, and duplicate rows count once.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    inventory = CorpusInventory.of(docs)
    return select_documents(docs, Mixer().mix(inventory, standard_targets(inventory)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed sequence.

    Duplicate rows are included. Null text is treated as empty.
    """
    return standard_packing(docs).placed_pieces()


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_language),
    ("exact_dedup", remove_copies),
    ("jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is committed atomically as a Parquet table named after it under ``output`` (a scratch folder by
    default). After an interruption, the same call resumes after the last completed stage.
    """
    output_dir = output or scratch_folder(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        table = StoredTable(spark, output_dir, stage_name)
        if not table.version.number:
            table.replace(stage(spark, docs, sf_dir))
        docs = table.read()
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="the folder for the stages' results")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
