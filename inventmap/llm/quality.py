"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from inventmap.llm import ragged
from inventmap.llm.chain_crf import ChainCrf
from inventmap.llm.documents import content, make_text_udf, text_chunks
from inventmap.llm.learning import sample_training_examples
from inventmap.llm.line_features import FEATURES, Lines
from inventmap.llm.words import mix64

# Training documents are randomly split into passages of a few lines. Each chain concatenates several passages.
USUAL_PASSAGE_LINES = 4
MAX_PASSAGE_LINES = 16
CHAIN_PASSAGES = 3

_LINES_SCHEMA = (
    "array<struct<start:bigint,length:bigint,good_probability:double,is_good:boolean>>"
)


@dataclass(frozen=True)
class QualityModel:
    """Scores text quality using only line-level features. Blank lines are skipped."""

    crf: ChainCrf

    def score(self, column: str = "text") -> Column:
        """Return the expected fraction of a text's characters that are in good lines. Null or blank texts score 0.

        Texts are never truncated. Identical texts get the same score, and empty input produces no scores.
        """

        def score_batch(texts: list[str]) -> pa.Array:
            lines = Lines.of(texts)
            text_indices = ragged.owners(lines.offsets)
            good_probs = self.crf.marginals(lines.features, lines.offsets)
            char_counts = np.bincount(text_indices, lines.lengths, len(texts))
            return pa.array(
                np.bincount(text_indices, lines.lengths * good_probs, len(texts))
                / np.maximum(char_counts, 1)
            )

        return make_text_udf(score_batch, "double")(content(column))

    def lines(self, column: str = "text") -> Column:
        """Return each line's zero-based character span, marginal probability and predicted label."""

        def label_lines(texts: list[str]) -> pa.Array:
            lines = Lines.of(texts)
            probs = self.crf.marginals(lines.features, lines.offsets)
            fields = {
                "start": lines.starts,
                "length": lines.lengths,
                "good_probability": probs,
                "is_good": probs >= 0.5,
            }
            return ragged.list_array(ragged.struct_array(**fields), lines.offsets)

        return make_text_udf(label_lines, _LINES_SCHEMA)(content(column))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_passages: int = 20_000,
) -> QualityModel:
    """Fit the CRF on at most ``max_passages`` from at most ``max_examples`` documents with a ``quality`` label.

    Held-out documents are excluded. Lines inherit their document's label, so a single document contains no
    label transitions. To let the CRF learn transitions between good and bad lines, documents are split into
    short passages, and each training chain concatenates randomly sampled passages. With no training
    examples, every line has a 0.5 probability of being good.
    """
    examples = sample_training_examples(documents, labels, "quality", max_examples)
    passages = examples.mapInArrow(
        _extract_passages,
        "doc_id bigint, line bigint, label int, features array<double>",
    )
    sampled = (
        passages.orderBy(xxhash64("line", "doc_id"), "doc_id", "line")
        .limit(max_passages)
        .toArrow()
    )

    values = sampled["features"].combine_chunks()
    lengths = values.value_lengths().to_numpy() // len(FEATURES)
    passage_offsets = ragged.lengths_to_offsets(lengths)
    chain_offsets = np.append(passage_offsets[:-1:CHAIN_PASSAGES], passage_offsets[-1])
    features = values.flatten().to_numpy().reshape(-1, len(FEATURES))
    return QualityModel(
        ChainCrf.fit(
            features, np.repeat(sampled["label"].to_numpy(), lengths), chain_offsets
        )
    )


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        lines = Lines.of(chunk["text"].to_pylist())
        text_indices = ragged.owners(lines.offsets)
        line_nums = ragged.concat_ranges(0, np.diff(lines.offsets))
        line_hashes = mix64(
            mix64(chunk["doc_id"].to_numpy()[text_indices].view(np.uint64))
            + line_nums.view(np.uint64)
        )
        starts = np.flatnonzero(
            (line_hashes % USUAL_PASSAGE_LINES == 0)
            | (line_nums % MAX_PASSAGE_LINES == 0)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(text_indices[starts]),
                "line": line_nums[starts],
                "label": chunk["label"].take(text_indices[starts]),
                "features": ragged.list_array(
                    lines.features.ravel(),
                    np.append(starts, len(line_nums)) * len(FEATURES),
                ),
            }
        )
