import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet

import tillworks


def test_query_runs_without_package_installed_on_workers(corpus, tmp_path):
    script = (
        f"import sys; sys.path.insert(0, {str(Path(tillworks.__file__).parents[1])!r});"
        "from tillworks.llm.__main__ import main; main()"
    )
    args = ["top_inner_products", corpus, "found", "--cores", "2"]
    isolated_env = os.environ | {"PYTHONPATH": "", "TMPDIR": str(tmp_path)}
    command = [sys.executable, "-c", script, *args]
    subprocess.run(command, cwd=tmp_path, env=isolated_env, check=True, timeout=300)
    assert pyarrow.parquet.read_table(tmp_path / "found").num_rows == 50
