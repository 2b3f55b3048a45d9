import os
import subprocess
import sys
from pathlib import Path

import pytest

import wardlens
from tests.helpers import read_csv_lines
from wardlens import cli

PROJECT_ROOT = Path(wardlens.__file__).parent.parent


def test_passes_options_to_job_and_writes_result(
    spark, tiny_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["item_profile", tiny_dir, str(tmp_path), "--top", "1"])
    assert spark.read.parquet(
        str(tmp_path / "results" / "item_profile.parquet")
    ).count() in (1, 2)
    assert len(read_csv_lines(tmp_path / "completeness_curve.csv")[1]) == 100


def test_streaming_job_requires_arrivals_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["track_daily_values", "in", "out"])
    assert "--arrivals-dir" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (PROJECT_ROOT / "README.md").read_text()
    assert [name for name in cli.find_jobs() if f"`{name}`" not in readme] == []


def test_models_run_without_package_on_executor_pythonpath(tiny_dir, tmp_path):
    script = f"import sys; sys.path.append({str(PROJECT_ROOT)!r}); from wardlens.cli import main; main()"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script, "stateful_shap", tiny_dir, "out"]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert (
        tmp_path / "out" / "results" / "stateful_shap.parquet" / "_SUCCESS"
    ).exists()
