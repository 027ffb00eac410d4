"""Test the command-line interface."""

import re
from pathlib import Path

import pytest

from ratinglab.cli import main
from ratinglab.registry import JOBS


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_describe_shows_job_options(capsys):
    main(["describe", "movie_effect"])
    assert "--set penalty=" in capsys.readouterr().out
