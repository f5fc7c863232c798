"""Options of the command line."""

import argparse

import pytest

from longdoc.__main__ import JOBS, job_options, main


def test_given_options_become_parameters():
    args = argparse.Namespace(job="curate_text_files", tables="t", show=20, cap=100, k=None, seed=7)
    assert job_options(JOBS[args.job], args) == {"cap": 100, "seed": 7}


def test_an_option_the_job_lacks_is_refused():
    with pytest.raises(SystemExit, match="id_counts has no option cap"):
        main(["id_counts", "--tables", "unused", "--cap", "5"])
