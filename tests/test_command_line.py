import pytest

from tabulon import __main__ as command_line


def test_lists_jobs_and_reports_missing_arguments(capsys):
    command_line.main([])
    assert "rental_clean(data_dir)" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        command_line.main(["rental_clean"])
    assert "data_dir" in capsys.readouterr().err
