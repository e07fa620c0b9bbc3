"""Tests for the command-line interface."""

import pytest

from freshet import cli


@pytest.mark.parametrize("function", cli.COMMANDS)
def test_every_command_prints_help(function, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([function.__name__.replace("_", "-"), "--help"])
    assert function.__doc__.split()[0] in capsys.readouterr().out
