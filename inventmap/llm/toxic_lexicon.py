"""A weighted lexicon of abusive terms, learned from document-level labels."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, least, when

from inventmap.llm import ragged
from inventmap.llm.documents import text_chunks
from inventmap.llm.fuzzy_trie import FuzzyTrie, max_edits_for_term
from inventmap.llm.learning import sigmoid
from inventmap.llm.words import GOLDEN_GAMMA, Words, mix64
from inventmap.runtime import materialize

# Priors: one word in a thousand is abusive, an abusive word multiplies its document's odds of being toxic
# by this ratio, and a rare word that fuzzy-matches a term is more likely than not a misspelling of it.
_TERM_LOG_ODDS = math.log(1 / 1000)
_TOXIC_ODDS_RATIO = 150
_MISSPELLING_CHANCE = 0.7
_MISSPELLING_PRIOR_WORDS = 2

# Words with lower log-odds of being abusive are excluded from the lexicon.
_MIN_LOG_ODDS = math.log(1 / 50)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus an allowlist of benign words that fuzzy-match them."""

    terms: list[str]
    trie: FuzzyTrie
    log_odds: np.ndarray  # Log-odds that each term is abusive.
    misspelling_chance: (
        np.ndarray
    )  # Probability that an unseen fuzzy match is a misspelling of the term.
    ordinary_words: np.ndarray  # Sorted hashes of the allowlisted words.
    votes: tuple[
        float, float
    ]  # Contribution of one clean and one toxic document to the log-odds of their words.

    def hits(
        self, words: Words, train_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the word position, term index, edit distance and weight of each exact or fuzzy match.

        For training texts, pass ``train_labels`` to subtract each text's own contribution (leave-one-out),
        so that the weights are comparable to those of unseen texts.
        """
        codes, unique_idx = words.distinct()
        term_ids, edits = self.trie.nearest(
            words.folded,
            words.starts[unique_idx],
            (words.ends - words.starts)[unique_idx],
        )
        matches = np.flatnonzero(term_ids >= 0)
        term_ids[
            matches[
                np.isin(
                    words.hashes[unique_idx[matches]],
                    self.ordinary_words,
                    assume_unique=True,
                )
            ]
        ] = -1

        positions = np.flatnonzero(term_ids[codes] >= 0)
        term_ids = term_ids[codes[positions]]
        edits = edits[codes[positions]]
        log_odds = self.log_odds[term_ids]
        if train_labels is not None:
            text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
            log_odds = (
                log_odds
                - (edits == 0) * np.array(self.votes)[train_labels[text_indices]]
            )
        return (
            positions,
            term_ids,
            edits,
            sigmoid(log_odds)
            * np.where(edits > 0, self.misspelling_chance[term_ids], 1),
        )


def learn_lexicon(examples: DataFrame, seed_terms: Sequence[str]) -> Lexicon:
    """Build a lexicon from ``seed_terms`` and all words that are predictive of ``label`` 1.

    Learned terms and allowlisted words come from the examples, so limiting the examples bounds the lexicon size.
    """
    counts = materialize(_document_counts(examples))
    n_toxic, n_clean = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    # Probability that a document is toxic given a benign word, and given an abusive word.
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    rate_if_abusive = (
        _TOXIC_ODDS_RATIO * base_rate / (_TOXIC_ODDS_RATIO * base_rate + 1 - base_rate)
    )
    weights = math.log((1 - rate_if_abusive) / (1 - base_rate)), math.log(
        rate_if_abusive / base_rate
    )

    scored = counts.withColumn(
        "log_odds",
        _TERM_LOG_ODDS + col("clean") * weights[0] + col("toxic") * weights[1],
    )
    candidates = scored.where(col("log_odds") >= _MIN_LOG_ODDS)
    log_odds = dict.fromkeys(_normalize_terms(seed_terms), math.inf)
    for row in sorted(candidates.collect(), key=lambda row: (-row.log_odds, row.text)):
        log_odds.setdefault(row.text, row.log_odds)
    terms = list(log_odds)
    # Low-confidence terms require an exact match.
    trie = FuzzyTrie(
        {term: max_edits_for_term(term) if log_odds[term] > 0 else 0 for term in terms}
    )

    variants = materialize(_find_term_variants(counts, terms, trie))
    # Good-Turing estimation: use words seen once as a proxy for unseen words (Good, 1953).
    rare_counts = np.zeros((2, len(terms)))
    rare_variants = variants.where(col("toxic") + col("clean") == 1)
    for term, toxic_count, total_count in (
        rare_variants.groupBy("term").agg(F.sum("toxic"), count("*")).collect()
    ):
        rare_counts[:, term] = (toxic_count - base_rate * total_count) / (
            1 - base_rate
        ), total_count
    probs = (rare_counts[0] + _MISSPELLING_CHANCE * _MISSPELLING_PRIOR_WORDS) / (
        rare_counts[1] + _MISSPELLING_PRIOR_WORDS
    )

    benign_variants = variants.where(
        (col("clean") >= 2) & (col("clean") > col("toxic"))
    )
    benign_hashes = np.unique(
        Words.of(benign_variants.select("text").toArrow()["text"].to_pylist()).hashes
    )
    return Lexicon(
        terms,
        trie,
        np.array(list(log_odds.values())),
        probs.clip(0, 1),
        benign_hashes,
        weights,
    )


def _normalize_terms(terms: Sequence[str]) -> list[str]:
    words = Words.of(list(terms))
    if (np.diff(words.offsets) != 1).any():
        raise ValueError("Each term must be one word of letters and digits")
    return words.spelled(np.arange(len(terms)))


def _document_counts(examples: DataFrame) -> DataFrame:
    """Return the document frequency of each word (column ``text``) in ``clean`` and ``toxic`` examples.

    A passage duplicated across toxic examples should count only once. Each word's contexts (previous and
    next word) in toxic examples are therefore hashed into a 64-bit bitmap. If fewer than half of the bits
    are set, the toxic count is capped at the number of set bits.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, labels = (
                Words.of(chunk["text"].to_pylist()),
                chunk["label"].to_numpy(),
            )
            (codes, unique_idx), text_indices = words.distinct(), ragged.owners(
                words.offsets
            )
            code, text_idx = np.divmod(
                pd.unique(codes * len(chunk) + text_indices), len(chunk)
            )
            clean, toxic = (
                np.bincount(code[labels[text_idx] == label], minlength=len(unique_idx))
                for label in (0, 1)
            )
            context_bitmaps = np.zeros(len(unique_idx), np.int64)
            np.bitwise_or.at(
                context_bitmaps,
                codes,
                labels[text_indices] << (_neighbour_hashes(words) & 63),
            )

            vocabulary = pa.array(words.spelled(unique_idx), pa.string())
            yield pa.record_batch(
                {
                    "text": vocabulary,
                    "clean": clean,
                    "toxic": toxic,
                    "settings": context_bitmaps,
                }
            )

    schema = "text string, clean bigint, toxic bigint, settings bigint"
    bits = bit_count(bit_or("settings"))
    by_word = (
        examples.select("text", "label").mapInArrow(count_words, schema).groupBy("text")
    )
    return by_word.agg(
        F.sum("clean").alias("clean"),
        least(F.sum("toxic"), when(bits < 32, bits)).alias("toxic"),
    )


def _neighbour_hashes(words: Words) -> np.ndarray:
    """Return a hash of each word's previous and next word, without crossing text boundaries."""
    prev_hashes = np.append(np.uint64(0), words.hashes)
    next_hashes = np.append(words.hashes, np.uint64(0))
    prev_hashes[words.offsets] = next_hashes[words.offsets] = 0
    return mix64(prev_hashes[:-1] * GOLDEN_GAMMA + next_hashes[1:]).view(np.int64)


def _find_term_variants(
    counts: DataFrame, terms: list[str], trie: FuzzyTrie
) -> DataFrame:
    """Return the words in ``counts`` that fuzzy-match a ``term`` but are not terms themselves."""

    def match_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_hashes = Words.of(terms).hashes
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"].to_pylist())
            term_ids, _ = trie.nearest(
                words.folded, words.starts, words.ends - words.starts
            )
            yield chunk.append_column("term", pa.array(term_ids)).filter(
                (term_ids >= 0) & ~np.isin(words.hashes, term_hashes)
            )

    return counts.mapInArrow(
        match_variants, "text string, clean bigint, toxic bigint, term bigint"
    )
