import pytest
from claimloom.cli import main


def test_list_describes_each_job(capsys):
    assert main(["list"]) == 0
    assert "readmission_chains" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, message",
    [
        ("build in out --only pmpm_mart", "switched off"),
        ("build in out --record-type both", "record_type must be"),
        ("run core_patient in out --batch 1", "takes no batch"),
        ("run refresh_spend in out", "needs --batch"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, command, message):
    with pytest.raises(SystemExit):
        main(command.split())
    assert message in capsys.readouterr().err
