"""Jobs that run the corpus operators on the tables in a data directory, with production settings."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    lit,
    posexplode,
    size,
    xxhash64,
    zip_with,
)

from inventmap.llm.decontamination import find_benchmark_items
from inventmap.llm.hard_negatives import mine_hard_negatives
from inventmap.llm.language_id import fit_language_profiles
from inventmap.llm.learning import is_held_out
from inventmap.llm.near_duplicates import near_duplicate_classes
from inventmap.llm.packing import split_into_pieces, pack_pieces
from inventmap.llm.permutation_index import build_index
from inventmap.llm.pseudonyms import pseudonymize
from inventmap.llm.quality import fit_quality
from inventmap.llm.revisits import resolve_revisits
from inventmap.llm.tables import read_corpus_table
from inventmap.llm.token_counts import count_tokens
from inventmap.llm.tokenizing import TokenizerFile
from inventmap.llm.toxicity import fit_toxicity
from inventmap.llm.url_filter import classify_urls
from inventmap.llm.vectors import is_complete, quantize
from inventmap.llm.warc import parse_records
from inventmap.llm.whitening import fit_whitening, identity_error
from inventmap.runtime import materialize
from inventmap.sources.warehouse import Warehouse

SECRET_CONFIG_KEY = "spark.inventmap.pseudonyms.secret"
_DEMO_SECRET = "a public secret for trial runs"

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

log = logging.getLogger(__name__)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and the CRC-32 of its token ids."""
    pieces = split_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        TokenizerFile.read(tokenizer_path),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with pseudonyms and report the PII types replaced."""
    documents = read_corpus_table(spark, data_dir, "documents")
    replaced = documents.select(
        "doc_id", pseudonymize(col("text"), get_session_secret(spark)).alias("new")
    )
    return replaced.select(
        "doc_id", "new.text", size("new.kinds").alias("n_replaced"), "new.kinds"
    )


def get_session_secret(spark: SparkSession) -> str:
    """Read the secret from :data:`SECRET_CONFIG_KEY`. If unset, log a warning and use the public demo secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can turn these pseudonyms back", SECRET_CONFIG_KEY
        )
    return secret or _DEMO_SECRET


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each benchmark item to the documents that contain at least 80% of its five-word shingles."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_items(documents, benchmark)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens in each document. Runs with the same ``output_dir`` share a cache."""
    documents = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        documents, TokenizerFile.read(tokenizer_path), Warehouse(spark, output_dir)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
        "was_cached",
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` other vectors by inner product for each vector whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % query_every == 0), k
    )


def resolved_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each not-modified revisit in a crawl's ``warc_records`` to the response it refers to."""
    return resolve_revisits(
        parse_records(read_corpus_table(spark, data_dir, "warc_records"))
    )


def page_url_verdicts(
    spark: SparkSession, data_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by rule or by similarity to URLs that match a rule."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def document_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's probability of being toxic and flag the documents held out from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _predict(documents, fit_toxicity(documents, labels).score(), threshold)


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document by its fraction of high-quality lines and flag the documents held out from training."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _predict(documents, fit_quality(documents, labels).score(), threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text and flag the 25% held out when fitting the profiles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(col("doc_id"), folds=4, fold=2)
    profiles = fit_language_profiles(documents.filter(~held_out))
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), profiles.identify().alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4, steps: int = 256
) -> DataFrame:
    """Floor each complete embedding to multiples of ``1 / steps`` and return its leading whitened components.

    ``n`` is the number of distinct vectors used in the fit. ``deviation`` is n squared times the row's squared
    distance from their mean: an integer, or null on 64-bit overflow. ``identity_error`` is computed from the
    output and measures how far the covariance of those n whitened vectors is from the identity matrix.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_complete(col("embedding"))
    )
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), steps).alias("embedding")
    )
    model = fit_whitening(vectors, components=components)
    padded = zip_with(
        "embedding", lit(model.sums), lambda value, _: coalesce(value, lit(0))
    )
    annotated = vectors.withColumns(
        {"deviation": model.deviation(), "fingerprint": xxhash64(padded)}
    )
    whitened = materialize(model.transform(annotated).drop("embedding"))

    error = identity_error(
        whitened.dropDuplicates(["fingerprint"]), len(model.variances)
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained), "place").alias("explained"),
        lit(error).alias("identity_error"),
    )


def training_triplets(embeddings: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Mine five positives per anchor, each with ten hard negatives.

    Anchors are the labelled embeddings whose id is a multiple of ``anchor_every``.
    """
    return mine_hard_negatives(
        embeddings.filter(col("vec_id") % anchor_every == 0), embeddings
    )


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
