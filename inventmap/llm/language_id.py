"""Language identification by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile ranks the most frequent n-grams of a text, or of all texts in a language. The out-of-place distance
sums the absolute differences between each n-gram's rank in the text profile and in the language profile. An
n-gram missing from the language profile costs that profile's maximum size. The nearest language is predicted.

Spark counts the n-grams of all labelled texts, and only the profiles are collected to the driver. Inference
then runs map-side, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit, pmod, xxhash64

from inventmap.llm import ragged
from inventmap.llm.documents import content, make_text_udf, text_chunks
from inventmap.llm.letter_grams import LetterGrams, most_frequent
from inventmap.operators.ranking import top_k
from inventmap.runtime import materialize_and_count

UNDETERMINED = "und"

# All language profiles are broadcast to every executor, at about 40 bytes per n-gram entry.
MAX_PROFILE_ENTRIES = 4_000_000

_RANKING_BUCKETS = 256

_RESULT_SCHEMA = "struct<lang:string,score:double,distance:bigint,runner_up:string>"


@dataclass(frozen=True)
class ProfileConfig:
    """Maximum n-gram length (``longest``) and the number of n-grams in text and language profiles."""

    longest: int = 5
    text_size: int = 400
    language_size: int = 4000

    def __post_init__(self):
        if not (self.longest > 0 and 0 < self.text_size <= self.language_size):
            raise ValueError(
                "All sizes must be positive, and a text's profile no longer than a language's"
            )


@dataclass(frozen=True)
class LanguageProfiles:
    """Inverted index of language profiles, mapping each of the sorted ``grams`` to its languages and ranks."""

    shape: ProfileConfig
    languages: list[str]
    grams: np.ndarray
    offsets: np.ndarray
    listed_in: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(
        cls, table: DataFrame, config: ProfileConfig = ProfileConfig()
    ) -> "LanguageProfiles":
        """Load the output of :func:`build_profile_table`, which must have at most :data:`MAX_PROFILE_ENTRIES` rows."""
        materialized, n_entries = materialize_and_count(
            table.select("gram", "lang", "rank")
        )
        if n_entries > MAX_PROFILE_ENTRIES:
            raise ValueError(
                f"{n_entries} profile entries are too many to send to every executor: use shorter profiles"
            )
        rows = materialized.toArrow().sort_by("gram")
        grams, counts = np.unique(
            np.array(rows["gram"].to_pylist(), f"U{config.longest}"), return_counts=True
        )
        languages, lang_ids = np.unique(rows["lang"].to_numpy(), return_inverse=True)
        return cls(
            config,
            list(languages),
            grams,
            ragged.lengths_to_offsets(counts),
            lang_ids,
            rows["rank"].to_numpy(),
        )

    def identify(self, column: str = "text") -> Column:
        """Classify each full text into a struct of nearest ``lang``, ``score``, ``distance`` and ``runner_up``.

        The score is 1 - distance / maximum possible distance, so it is 0 for a text that shares no n-gram with
        any profile. Ties are broken by language sort order. Null texts and texts without letters get 'und' with
        a score of 0, as do all texts if there are no profiles. Identical texts get identical results.
        """
        # Unlike task closures, broadcasts do not serialize class definitions, so broadcast only plain data.
        config = self.shape
        index = (self.languages, self.grams, self.offsets, self.listed_in, self.ranks)
        index_bc = SparkSession.active().sparkContext.broadcast(index)
        return make_text_udf(
            lambda texts: _identify_languages(texts, config, index_bc.value),
            _RESULT_SCHEMA,
        )(content(column))


def fit_language_profiles(
    documents: DataFrame, config: ProfileConfig = ProfileConfig()
) -> LanguageProfiles:
    """Fit one profile per ``lang`` on the full ``text`` of every labelled row. See :func:`build_profile_table`."""
    return LanguageProfiles.of(build_profile_table(documents, config), config)


def build_profile_table(
    documents: DataFrame, config: ProfileConfig = ProfileConfig()
) -> DataFrame:
    """Return ``lang``, ``gram``, ``count`` and 1-based ``rank`` for each language's most frequent n-grams.

    Ties are broken by ascending length, then by code points. Duplicate rows are all counted. Rows with no
    language or no words contribute nothing, and empty input gives no profiles. Other columns are ignored.
    Counts are pre-aggregated within tasks, so a dominant language does not become a hot key.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            by_language = defaultdict(list)
            for lang, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
                by_language[lang].append(text)
            extracted = LetterGrams.of(
                [" ".join(texts) for texts in by_language.values()], config.longest
            )
            for lang, (gram_ids, counts) in zip(by_language, extracted.tallies()):
                grams = pa.array(extracted.spellings[gram_ids], pa.string())
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(gram_ids)),
                        "gram": grams,
                        "count": counts,
                    }
                )

    labelled = documents.select(
        col("lang").cast("string").alias("lang"), content().alias("text")
    )
    partial_counts = labelled.dropna(subset="lang").mapInArrow(
        count_ngrams, "lang string, gram string, count bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Spark applies a top-k limit before the shuffle only for small k, so rank each language in hash buckets first.
    order = [desc("count"), length("gram"), "gram"]
    bucket = pmod(xxhash64("gram"), lit(_RANKING_BUCKETS))
    candidates = top_k(
        totals.withColumn("lot", bucket), ["lang", "lot"], order, config.language_size
    ).drop("lot")
    return top_k(candidates, ["lang"], order, config.language_size, "rank")


def _identify_languages(
    texts: list[str], config: ProfileConfig, index: tuple
) -> pa.Array:
    languages, vocabulary, offsets, lang_ids, ranks = index
    extracted = LetterGrams.of(texts, config.longest)
    missing_penalty = config.language_size
    starts, ends = (
        offsets[np.searchsorted(vocabulary, extracted.spellings, side)]
        for side in ("left", "right")
    )
    is_alpha = np.char.isalpha(extracted.spellings)
    results = []
    for gram_ids, counts in extracted.tallies():
        if not (languages and is_alpha[gram_ids].any()):
            results.append((UNDETERMINED, 0.0, None, None))
            continue
        # Subtract from the maximum distance (all n-grams missing), so only this profile's postings are read.
        profile = most_frequent(gram_ids, counts, config.text_size)
        posting_counts = ends[profile] - starts[profile]
        max_distance = missing_penalty * len(profile)
        postings = ragged.concat_ranges(starts[profile], posting_counts)
        rank_diffs = np.abs(
            ranks[postings] - np.repeat(np.arange(1, len(profile) + 1), posting_counts)
        )
        distances = max_distance - np.bincount(
            lang_ids[postings], missing_penalty - rank_diffs, len(languages)
        )
        nearest, runner_up, *_ = [
            *(languages[i] for i in np.argsort(distances, kind="stable")[:2]),
            None,
        ]
        results.append(
            (
                nearest,
                1 - distances.min() / max_distance,
                int(distances.min()),
                runner_up,
            )
        )
    fields = {
        "lang": pa.string(),
        "score": pa.float64(),
        "distance": pa.int64(),
        "runner_up": pa.string(),
    }
    return pa.array(results, pa.struct(fields))
