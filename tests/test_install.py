"""A base install includes all dependencies of the graph jobs."""

from __future__ import annotations

import re
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent
SCRIPT = """
import sys
from importlib.metadata import packages_distributions

folder, *declared = sys.argv[1:]
sys.modules.update(dict.fromkeys(packages_distributions().keys() - declared - sys.stdlib_module_names))

from kithgraph import build_session, cli, settings

spark = build_session(settings={"spark.master": "local[2]", settings.HOT_KEY_ROWS.key: "50"})
print(cli.all_queries()["friend_age_summary"](spark, folder).count())
"""


def test_report_runs_with_only_declared_dependencies(small_data_dir):
    dependencies = re.search(
        r"^dependencies = (.*)", (ROOT / "pyproject.toml").read_text(), re.MULTILINE
    )[1]
    allowed_packages = ["kithgraph", "py4j", *re.findall(r'"(\w+)', dependencies)]
    result = subprocess.run(
        [sys.executable, "-c", SCRIPT, small_data_dir, *allowed_packages],
        cwd=ROOT,
        capture_output=True,
    )
    assert result.returncode == 0, result.stderr.decode()
    assert int(result.stdout.split()[-1]) > 0
