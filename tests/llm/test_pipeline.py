"""The pipeline on a small corpus with planted cases. Its insults and personal data are made up for the test."""

import zlib

import numpy as np
import pytest

import corpus_pipeline
from inventmap.llm.jobs import SECRET_CONFIG_KEY
from inventmap.llm.tables import SCHEMAS
from inventmap.sources.tables import table_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import (
    records,
    session_settings,
    stopped_before_publishing,
    sorted_tuples,
)

BENCHMARK_ITEM = generate_text(900, 25)


@pytest.fixture
def corpus(spark, tmp_path):
    """Return a function that writes documents, labels and a single-item benchmark to a data directory."""

    def write_corpus(rows, toxic_ids=()) -> str:
        corpus_dir = str(tmp_path / "corpus")
        labels = [
            (doc_id, 1, int(doc_id in toxic_ids))
            for doc_id, _ in rows
            if doc_id is not None and doc_id < 200
        ]
        documents(spark, rows, clashing=True).write.parquet(
            table_path(corpus_dir, "documents")
        )
        spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
            table_path(corpus_dir, "labels")
        )
        spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], SCHEMAS["benchmark"]
        ).write.parquet(table_path(corpus_dir, "benchmark"))
        return corpus_dir

    return write_corpus


def test_each_stage_processes_previous_stage_output(
    spark, corpus, warehouse, plain_ids
):
    toxic_rows = [
        (n, f"{generate_text(n, 30)} nitwit dunce nitwit") for n in [*range(30), 200]
    ]
    clean_rows = [(n, generate_text(n, 60)) for n in range(30, 200)] + [
        (201, None),
        (None, generate_text(202, 2000)),
    ]
    duplicate_rows = [
        (30, generate_text(30, 60)),
        (210, generate_text(31, 60)),
        (211, replace_random_words(generate_text(32, 60), 1, 1)),
        (212, ""),
    ]
    contaminated_row = (220, f"{generate_text(220, 300)} {BENCHMARK_ITEM}")
    pii_row = (221, "Write to jo.doe@example.com today.")
    corpus_dir = corpus(
        [*toxic_rows, *clean_rows, *duplicate_rows, contaminated_row, pii_row],
        range(30),
    )
    packed_rows = records(corpus_pipeline.run(spark, corpus_dir, warehouse.root))

    def read_stage_output(stage: str) -> list[tuple]:
        assert warehouse.read(stage).columns == ["doc_id", "text", *CLASHING_COLUMNS]
        return sorted_tuples(warehouse.read(stage), "doc_id", "text")

    assert read_stage_output("toxicity") == sorted_tuples(
        [*clean_rows, *duplicate_rows, contaminated_row, pii_row]
    )
    assert read_stage_output("near_duplicates") == sorted_tuples(
        [*clean_rows, contaminated_row, pii_row]
    )
    assert read_stage_output("decontamination") == sorted_tuples([*clean_rows, pii_row])
    final_texts = dict(read_stage_output("pseudonyms"))
    assert (
        final_texts.items() - dict(clean_rows).items() == {(221, final_texts[221])}
        and "jo.doe" not in final_texts[221]
    )

    assert {row["doc_id"] for row in packed_rows} == final_texts.keys()
    assert sum(row["length"] for row in packed_rows) == sum(
        len(plain_ids(text)) + 1 for text in final_texts.values()
    )
    checksum = zlib.crc32(np.array([*plain_ids(final_texts[221]), 0], "<u4").tobytes())
    assert [row["ids_crc32"] for row in packed_rows if row["doc_id"] == 221] == [
        checksum
    ]


def test_empty_corpus_passes_through_all_stages(spark, corpus):
    assert sorted_tuples(corpus_pipeline.run(spark, corpus([]))) == []


def test_restart_skips_completed_stages_and_new_secret_reruns_only_last_two(
    spark, corpus, warehouse
):
    def get_stage_versions() -> list[int]:
        return [
            warehouse.version(name).number
            for name, _ in corpus_pipeline.PIPELINE_STAGES
        ]

    corpus_dir = corpus([(1, "Write to jo.doe@example.com today.")])
    with stopped_before_publishing("packing"):
        corpus_pipeline.run(spark, corpus_dir, warehouse.root)
    assert (
        corpus_pipeline.run(spark, corpus_dir, warehouse.root).count() == 1
        and get_stage_versions() == [1] * 5
    )
    with session_settings(spark, {SECRET_CONFIG_KEY: "made up for the test"}):
        corpus_pipeline.main([corpus_dir, warehouse.root])
    assert get_stage_versions() == [1, 1, 1, 2, 2]


def test_cli_requires_secret(spark, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["corpus", "prepared"])
    assert SECRET_CONFIG_KEY in capsys.readouterr().err
