"""Test the containment search against a brute-force comparison of every document with every benchmark item."""

import random

import numpy as np
import pytest

from inventmap.llm import bloom
from inventmap.llm.decontamination import drop_contaminated, find_benchmark_items
from inventmap.llm.jobs import benchmark_leaks
from tests.llm.support import (
    documents,
    replace_random_words,
    reference_shingles,
    plain_words,
    generate_text,
)
from tests.support import assert_same_rows, input_rows, sorted_tuples


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def brute_force_contamination(docs, items, threshold=0.8):
    widths = {item: min(len(plain_words(item[1])), 5) for item in items}
    item_shingles = {
        item: reference_shingles(item[1]).keys()
        for item, width in widths.items()
        if width
    }
    for doc_id, text in docs:
        doc_shingles = {
            width: reference_shingles(text, width).keys()
            for width in set(widths.values())
        }
        for item, shingles in item_shingles.items():
            overlap = len(shingles & doc_shingles[widths[item]])
            if overlap / len(shingles) >= threshold:
                yield doc_id, item[0], overlap, len(shingles), overlap / len(
                    shingles
                ), len(plain_words(item[1]))


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_finds_items_of_any_length_at_or_above_threshold(spark, threshold):
    rng = random.Random(4)
    items = [
        (i, generate_text(1000 + i, num_words))
        for i, num_words in enumerate([3, 4, 5, 6, 9, 14, 20, 37, 70, 300])
    ]
    docs = []
    for doc_id in range(200):
        item = rng.choice(items)[1]
        leaked_text = replace_random_words(
            item, doc_id, rng.randint(0, 1 + len(item) // 100)
        )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randint(0, 300))} {leaked_text.upper()}\n{generate_text(-doc_id, 20)}",
            )
        )
    matches_df = find_benchmark_items(
        documents(spark, docs), benchmark(spark, items), threshold=threshold
    )
    expected = list(brute_force_contamination(docs, items, threshold))
    assert 40 < len(expected) < 200
    assert_same_rows(matches_df, expected)


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 14)
    words = item.split(" ")
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, generate_text(2, 30)),
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, "Ka"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (None, item),
        (None, "clean"),
        (3, item),
        (3, item),
        (3, "clean under the same id"),
    ]
    docs += [
        (4, f"{generate_text(5, 60_000)} {generate_text(2, 30)}"),
        (5, " ".join(words[:12])),
        (6, " ".join(words[:11])),
    ]
    input_df = documents(spark, docs, clashing=True)

    matches = sorted_tuples(find_benchmark_items(input_df, benchmark(spark, items)))
    assert (5, 1, 8, 10, 0.8, 14) in matches
    assert_same_rows(matches, list(brute_force_contamination(docs, items)))
    clean_df = drop_contaminated(input_df, benchmark(spark, items), telling_words=2)
    assert clean_df.columns == input_df.columns
    assert sorted_tuples(clean_df, "doc_id", "text") == sorted_tuples(
        [docs[i] for i in (0, 1, 3, 6, 9)]
    )


def test_short_items_are_reported_and_count_as_contamination_by_default(spark):
    docs_df = documents(
        spark, [(1, "It is Forty-two, I think"), (2, "two forty"), (3, "yes")]
    )
    items_df = benchmark(spark, [(7, "forty two"), (8, "Yes!")])
    assert sorted_tuples(
        find_benchmark_items(docs_df, items_df), "doc_id", "item_id", "item_words"
    ) == [(1, 7, 2), (3, 8, 1)]
    assert sorted_tuples(drop_contaminated(docs_df, items_df), "doc_id") == [(2,)]


def test_empty_tables(spark):
    assert sorted_tuples(
        drop_contaminated(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == [(1, "text")]
    assert (
        sorted_tuples(
            drop_contaminated(
                documents(spark, []), benchmark(spark, [(1, generate_text(1, 9))])
            )
        )
        == []
    )


def test_undersized_bloom_filter_has_more_false_positives_but_no_false_negatives(spark):
    members, non_members = np.random.default_rng(1).integers(0, 2**63, (2, 20_000))
    hashes_df = spark.createDataFrame(
        [(int(member),) for member in members], "hash bigint"
    )
    well_sized = bloom.build_filter(hashes_df, len(members))
    undersized = bloom.build_filter(hashes_df, 1)
    assert (
        len(bloom.probe_filter(well_sized, members))
        == len(bloom.probe_filter(undersized, members))
        == len(members)
    )
    assert (
        len(bloom.probe_filter(well_sized, non_members))
        < 20
        < len(bloom.probe_filter(undersized, non_members))
    )


def test_benchmark_leaks_matches_brute_force(spark, data_dir):
    docs = [(row["doc_id"], row["text"]) for row in input_rows(data_dir, "documents")]
    items = [(row["item_id"], row["text"]) for row in input_rows(data_dir, "benchmark")]
    assert_same_rows(
        benchmark_leaks(spark, data_dir), list(brute_force_contamination(docs, items))
    )
