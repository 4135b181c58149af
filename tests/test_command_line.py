"""Settings of the streaming applications on the command line."""

import pytest

from logsift.__main__ import split_settings


def test_settings_follow_plain_arguments():
    args = ["broker:1", "raw", "/checkpoints", "--starting-offsets", "latest", "--max-offsets-per-trigger", "500"]
    assert split_settings(args) == (["broker:1", "raw", "/checkpoints"], {"starting_offsets": "latest", "max_offsets_per_trigger": 500})
    assert split_settings(["a"]) == (["a"], {})


@pytest.mark.parametrize("args", [["a", "--starting-offsets"], ["a", "--x", "1", "b", "2"]])
def test_incomplete_settings_are_refused(args):
    with pytest.raises(SystemExit, match="--name value"):
        split_settings(args)
