"""Synthetic text generators and reference implementations of the metrics that the operators compute."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import input_rows, records

# Column names that collide with the operators' intermediate and output columns, or are not simple identifiers.
CLASHING_COLUMNS = (
    *(
        "row_key",
        "_row_key",
        "node",
        "digest",
        "size",
        "count",
        "label",
        "score",
        "item",
        "length",
        "component",
        "ids",
    ),
    *("content-type", "crawl date", "meta.url", "write", "_change"),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds rarely share a word 5-gram."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mir",
        "en",
        "tu",
        "sa",
        "ré",
        "vol",
        "ni",
        "da",
        "ör",
        "pe",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def documents(spark, rows, clashing: bool = False) -> DataFrame:
    """Create a (doc_id, text) DataFrame, optionally adding columns whose names collide with the operators' own."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return with_extra_columns(df, *CLASHING_COLUMNS) if clashing else df


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_shingles(text: str | None, width: int = 5) -> Counter:
    words = plain_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / max((left | right).total(), 1)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def held_out_confusion_counts(
    predictions_df: DataFrame, data_dir: str, label_col: str, threshold: float
) -> Counter:
    """Assert that every document is scored, then count the (label, prediction) pairs in the held-out set."""
    predictions = {row["doc_id"]: row for row in records(predictions_df)}
    assert predictions.keys() == {
        row["doc_id"] for row in input_rows(data_dir, "documents")
    }
    for doc_id, row in predictions.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
        assert row["held_out"] == held_out(doc_id)
    labels = [
        row
        for row in input_rows(data_dir, "labels")
        if held_out(row["doc_id"]) and row[label_col] is not None
    ]
    return Counter(
        (row[label_col], predictions[row["doc_id"]]["predicted"]) for row in labels
    )
