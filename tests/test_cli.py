"""The command-line runner lists every job and rejects unknown ones."""

from __future__ import annotations

import pytest

from rivulet.cli import jobs, main


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"order_window_report", "cdc_mirror", "stream_retract_sum", "word_count",
            "interval_join", "generated_stream", "retract_sum_changelog"} <= names
    assert "score_changes" not in names  # a reader, not a job


def test_list_and_unknown_job(capsys):
    assert main(["--list"]) == 0
    assert "order_window_report" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["no_such_job", "/nowhere"])
