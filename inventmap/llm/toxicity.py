"""Toxicity scoring from fuzzy lexicon matches, weighted by the surrounding words and punctuation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by

from inventmap.llm import ragged
from inventmap.llm.documents import content, make_text_udf, text_chunks
from inventmap.llm.learning import fit_logistic, sigmoid, sample_training_examples
from inventmap.llm.toxic_lexicon import Lexicon, learn_lexicon
from inventmap.llm.words import Words, map_code_points
from inventmap.runtime import materialize

# English, German, French and Spanish cue words that signal reported speech or direct address.
REPORTING_WORDS = """
    said says wrote writes called quoted quote reported word words term phrase slur insult
    sagte schrieb nannte zitiert wort begriff schimpfwort
    dit écrit traité cité mot terme insulte
    dijo escribió llamó citó palabra término insulto""".split()
ADDRESSING_WORDS = "you your yourself du dich dir dein deine euch tu toi vous tú eres usted ustedes".split()
QUOTATION_MARKS = '"«»“”„‹›'

# Maximum distance in words from a match to a cue word, and to the enclosing quotation marks.
CUE_WORDS, QUOTATION_WORDS = 4, 40

# Match weight multipliers for each context. Document-level labels carry too little signal to learn these.
QUOTED, REPORTED, ADDRESSED = 0.15, 0.4, 2.0

# Prior coefficients for :func:`_extract_features`: one match in a neutral context is enough to flag a short text.
_PRIOR = np.array([-4.0, 4.0, 1.0])

# Larger chunks contain more duplicate words, and each distinct word needs only one trie lookup per chunk.
_CHUNK_BYTES = 3 << 20

_HITS_SCHEMA = "array<struct<start:bigint,length:bigint,term:string,edits:bigint,weight:double,context:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text toxicity using only lexical features."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability that a text is toxic.

        Texts are never truncated, and identical texts get the same score. Null and empty texts score the
        same as any other text with no matches.
        """

        def score_batch(texts: list[str]) -> pa.Array:
            return pa.array(
                sigmoid(
                    (_extract_features(self.lexicon, texts) * self.coefficients).sum(
                        axis=1
                    )
                )
            )

        return make_text_udf(score_batch, "double", _CHUNK_BYTES)(content(column))

    def hits(self, column: str = "text") -> Column:
        """Return the lexicon matches that explain a score, with their zero-based character spans and weights."""

        def find_matches(texts: list[str]) -> pa.Array:
            words = Words.of(texts)
            positions, term_ids, edits, weights = self.lexicon.hits(words)
            matches = ragged.struct_array(
                start=words.starts[positions]
                - words.text_starts[_text_indices(words, positions)],
                length=(words.ends - words.starts)[positions],
                term=pa.array(self.lexicon.terms, pa.string()).take(term_ids),
                edits=edits,
                weight=weights,
                context=context_scores(words, positions),
            )
            return ragged.list_array(matches, np.searchsorted(positions, words.offsets))

        return make_text_udf(find_matches, _HITS_SCHEMA, _CHUNK_BYTES)(content(column))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    terms: Sequence[str] = (),
    max_examples: int = 40_000,
) -> ToxicityModel:
    """Fit a lexicon and a logistic regression on at most ``max_examples`` documents with a ``toxic`` label.

    Held-out documents are excluded. ``terms`` are treated as abusive regardless of the labels. With no labels
    they make up the whole lexicon, and with neither labels nor terms, every text scores as clean.
    """
    examples = materialize(
        _deduplicate_examples(
            sample_training_examples(documents, labels, "toxic", max_examples)
        )
    )
    lexicon = learn_lexicon(examples, terms)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            features = _extract_features(
                lexicon, chunk["text"].to_pylist(), chunk["label"].to_numpy()
            )
            feature_vectors = ragged.list_array(
                features.ravel(), np.arange(len(chunk) + 1) * len(_PRIOR)
            )
            yield chunk.select(["family", "label"]).append_column(
                "features", feature_vectors
            )

    train_data = examples.mapInArrow(
        featurize, "family bigint, label int, features array<double>"
    ).toArrow()
    train_data = train_data.sort_by([("family", "ascending"), ("label", "ascending")])
    features = (
        train_data["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(_PRIOR))
    )
    is_toxic = train_data["label"].to_numpy()
    return ToxicityModel(
        lexicon, fit_logistic(features, is_toxic, 1 - is_toxic, _PRIOR, penalty=0.5)
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns. Does not trigger a shuffle.

    Duplicate rows are either all kept or all dropped, and empty input produces no rows.
    """
    return documents.filter(model.score() < threshold)


def context_scores(words: Words, positions: np.ndarray) -> np.ndarray:
    """Return a context multiplier for each word at ``positions``: below 1 for mentions, above 1 for direct address.

    A word is quoted if opening and closing quotation marks enclose it on the same line, and reported if a
    reporting word shortly precedes it. If neither applies, a nearby second-person cue marks it as direct address.
    """
    line_ends = np.flatnonzero(words.codes == ord("\n"))
    line_indices = np.searchsorted(line_ends, words.starts[positions])
    line_start = np.concatenate(([0], line_ends))[line_indices]
    line_end = line_ends[line_indices]
    first_word = np.searchsorted(words.starts, line_start)
    end_word = np.searchsorted(words.starts, line_end)

    def has_cue(cues: list[str], after: int) -> np.ndarray:
        cue_positions = np.flatnonzero(np.isin(words.hashes, Words.of(cues).hashes))
        window = np.maximum(positions - CUE_WORDS, first_word), np.minimum(
            positions + after + 1, end_word
        )
        return np.searchsorted(cue_positions, window[1]) > np.searchsorted(
            cue_positions, window[0]
        )

    quote_offsets = np.flatnonzero(
        map_code_points(words.codes, QUOTATION_MARKS.__contains__, bool)
    )
    next_quote = np.searchsorted(quote_offsets, words.starts[positions])
    has_open_quote = (next_quote - np.searchsorted(quote_offsets, line_start)) % 2 == 1
    enclosed = np.flatnonzero(
        has_open_quote & (next_quote < np.searchsorted(quote_offsets, line_end))
    )
    opening, closing = (
        np.searchsorted(words.starts, quote_offsets[next_quote[enclosed] - shift])
        for shift in (1, 0)
    )
    is_quoted = np.zeros(len(positions), bool)
    is_quoted[enclosed] = (
        np.maximum(positions[enclosed] - opening, closing - positions[enclosed])
        <= QUOTATION_WORDS
    )

    mention_weights = np.where(is_quoted, QUOTED, 1) * np.where(
        has_cue(REPORTING_WORDS, after=0), REPORTED, 1
    )
    return np.where(
        (mention_weights == 1) & has_cue(ADDRESSING_WORDS, after=CUE_WORDS),
        ADDRESSED,
        mention_weights,
    )


def _text_indices(words: Words, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, side="right") - 1


def _extract_features(
    lexicon: Lexicon, texts: list[str], train_labels: np.ndarray | None = None
) -> np.ndarray:
    """Return each text's features: an intercept, and log1p of its match weight in total and per 100 words."""
    words = Words.of(texts)
    positions, _, _, weights = lexicon.hits(words, train_labels)
    total_weights = np.bincount(
        _text_indices(words, positions),
        weights * context_scores(words, positions),
        len(texts),
    )
    density = 100 * total_weights / (np.diff(words.offsets) + 25)
    return np.column_stack(
        (np.ones(len(texts)), np.log1p(total_weights), np.log1p(density))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash (minimum shingle hash), which near-duplicates usually share.

    Otherwise every rare word in a heavily duplicated toxic text would look like an abusive term.
    """

    def compute_min_hashes(texts: list[str]) -> pa.Array:
        shingles, offsets = Words.of(texts).shingles(5)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, ragged.owners(offsets), shingles.view(np.int64))
        return pa.array(min_hashes)

    hashed_examples = examples.withColumn(
        "family", make_text_udf(compute_min_hashes, "bigint")("text")
    )
    return hashed_examples.groupBy("family", "label").agg(
        min_by("text", "doc_id").alias("text")
    )
