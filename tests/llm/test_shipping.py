"""Code is pickled by value for executors, but broadcasts pickle classes by reference, so they must hold plain data."""

import os
import subprocess
import sys
from pathlib import Path

import escheat

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from escheat import build_session
from escheat.llm import queries
from escheat.session import side_by_side

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2", "spark.checkpoint.dir": sys.argv[2]})
jobs = [queries.benchmark_overlap, queries.source_mix, queries.quality_scores]
jobs += [queries.token_alignments, queries.benchmark_search]
assert all(side_by_side(spark, lambda job: job(spark, sys.argv[3]).collect(), jobs))
"""


def test_queries_run_on_executors_that_cannot_import_the_package(sample, tmp_path):
    args = (
        Path(escheat.__file__).parents[1],
        tmp_path,
        Path(sample).with_name("sf0.001"),
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", SCRIPT, *args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )
