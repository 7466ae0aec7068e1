"""The command-line runner lists every job with its one-line description and
rejects unknown jobs before starting Spark."""

import subprocess
import sys

import pytest

from rivulet.__main__ import main
from rivulet.plans import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in out] == sorted(JOBS)
    assert all(line.split(": ", 1)[1] for line in out)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["no_such_job", "/tmp", "/tmp/out"])


def test_module_entry_point():
    r = subprocess.run([sys.executable, "-m", "rivulet", "--list"], capture_output=True, text=True, timeout=120)
    assert r.returncode == 0 and "keyword_rule_matches" in r.stdout
