"""Tests that the CLI exposes each job with its own options."""

import pytest

from staycourse import cli


def run_cli(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(args))


@pytest.mark.parametrize(
    "words", [["gain_importance", ".", "--seed", "1"], ["score_arrivals", "."]]
)
def test_rejects_unsupported_and_missing_options(words):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(words)
