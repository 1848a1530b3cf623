"""Tests that the CLI passes typed options to a query and writes its result."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from martwright.cli import build_parser, main
from martwright.registry import QUERIES


@pytest.mark.parametrize(
    ("arguments", "option", "value"),
    [
        ("vacancy_count data --start 2020-01-02", "start", date(2020, 1, 2)),
        ("fare_update_where data --surcharge 0.10", "surcharge", Decimal("0.10")),
        ("film_feature_tests data --wanted a b", "wanted", ["a", "b"]),
        (
            "salary_floor_raise data --as-of 2020-01-02T03:04",
            "as_of",
            datetime(2020, 1, 2, 3, 4),
        ),
        ("salary_floor_raise data --as-of now", "as_of", None),
        ("check_film_rules data", "strict", False),
    ],
)
def test_option_types_are_inferred_from_defaults(arguments, option, value):
    assert getattr(build_parser().parse_args(arguments.split()), option) == value


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_writes_result_to_output_path(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "delays")
    main(["top_departure_delays", sample_dir, "--count", "3", "--output", output_path])
    assert spark.read.parquet(output_path).count() == 3


def test_strict_audit_fails_without_writing_output(spark, sample_dir, tmp_path):
    output_path = tmp_path / "violations"
    with pytest.raises(SystemExit, match="Violations in film"):
        main(["check_film_rules", sample_dir, "--strict", "--output", str(output_path)])
    assert not output_path.exists()
