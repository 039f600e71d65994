"""Tests for the command-line interface."""

import inspect

from inventmap import catalog
from inventmap.cli import build_parser, main
from tests.support import publication_row, sorted_tuples


def test_every_job_has_subcommand_with_matching_defaults():
    parser = build_parser()
    assert "national_trend" in parser.format_help()
    for name, job in catalog.jobs().items():
        options = vars(parser.parse_args([name, "folder"]))
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            assert options[parameter.name] == parameter.default


def test_passes_options_to_job_and_saves_result(spark, data, tmp_path):
    data.add(
        "publications",
        [
            publication_row(str(year), ["F02K9/00"], grant_date=year * 10_000)
            for year in (2019, 2020)
        ],
    )
    options = [
        "--years",
        "2020",
        "2021",
        "--subclasses",
        '{"F02K": ["Jets", "Engines"]}',
    ]
    assert (
        main(
            ["subclass_trend", data.path, "--save-to", str(tmp_path / "out"), *options]
        )
        == 0
    )
    assert sorted_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (2020, "F02K", "Jets", "Engines", 1)
    ]
