"""Turn raw documents into packed training sequences: three filters, pseudonymisation, and sequence packing.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``, with the pseudonymisation secret in the
Spark config ``spark.inventmap.pseudonyms.secret``.

Every stage processes texts without truncation and returns an empty table for empty input. All but the last
preserve every input column, regardless of its name or null values.
"""

import argparse
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from inventmap.llm.decontamination import drop_contaminated
from inventmap.llm.jobs import SECRET_CONFIG_KEY, get_session_secret
from inventmap.llm.near_duplicates import drop_near_duplicates
from inventmap.llm.packing import split_into_pieces, pack_pieces
from inventmap.llm.pseudonyms import pseudonymize_documents
from inventmap.llm.tables import read_corpus_table
from inventmap.llm.tokenizing import TokenizerFile
from inventmap.llm.toxicity import drop_toxic, fit_toxicity
from inventmap.runtime import scratch_released
from inventmap.sources.tables import input_fingerprint
from inventmap.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored like any text with no toxic terms. Duplicate rows are all kept or all dropped.
    """
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, fit_toxicity(training_docs, labels))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, null ids sort last, and identical rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Matching a one- or two-word item does not by itself count as contamination. Null and empty texts are
    kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), telling_words=3
    )


def with_pseudonyms(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms of the same length, so that ``n_chars`` remains valid.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return pseudonymize_documents(docs, get_session_secret(spark))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its position in a sequence.

    A null or empty text yields one chunk containing only the end-of-text token. Duplicate rows are packed
    separately, and ``doc_id`` is the only input column preserved.
    """
    chunks = split_into_pieces(docs, TokenizerFile.read())
    packed = pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


PIPELINE_STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("pseudonyms", with_pseudonyms),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is published as a Parquet table named after the stage, which the next stage reads.
    Input versions are stored with each table, so a rerun with the same ``output_dir`` skips up-to-date stages.
    """
    warehouse = Warehouse(spark, output_dir)
    fingerprints = _stage_input_fingerprints(spark, sf_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    docs_version = input_fingerprint(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        lineage = {"documents": docs_version, "other_inputs": fingerprints.get(name)}
        if warehouse.version(name).notes == lineage:
            log.info("Skipping %s, which is up to date", name)
        else:
            with scratch_released(spark):
                warehouse.write(name, stage(spark, docs, sf_dir), notes=lineage)
        docs = warehouse.read(name)
        docs_version = warehouse.version(name).folders
    return docs


def _stage_input_fingerprints(spark: SparkSession, sf_dir: str) -> dict[str, str]:
    """Return a fingerprint of the side inputs of each stage that has any, for change detection."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, "").encode()
    return {
        "toxicity": input_fingerprint(spark, sf_dir, "labels"),
        "decontamination": input_fingerprint(spark, sf_dir, "benchmark"),
        "pseudonyms": hashlib.pbkdf2_hmac(
            "sha256", secret, b"stage notes", 100_000, 8
        ).hex(),
        "packing": TokenizerFile.read().version(),
    }


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline CLI. A secret is required, since anyone could reverse pseudonyms made without one."""
    parser = argparse.ArgumentParser(
        description="Filter, pseudonymise and pack documents."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument(
        "output_dir", help="the folder to publish each stage's table to"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if not spark.conf.get(SECRET_CONFIG_KEY, None):
        parser.error(f"set {SECRET_CONFIG_KEY} to a secret of your own")
    run(spark, args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
