"""Test the command-line interface."""

import pytest

from lanewise.catalog import JOBS
from lanewise.cli import build_parser, run


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


@pytest.mark.parametrize(
    "command",
    [
        ["volume_by_peak", "data", "--interval", "1 second"],
        ["volume_by_peak", "data", "--conf", "no-value"],
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command)
