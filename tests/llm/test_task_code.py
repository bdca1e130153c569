import os
import subprocess
import sys

from pyspark import cloudpickle

from graphweave.llm import (conversation_repair, importance_resampling, near_duplicates,
                            quality_classifier, substring_duplicates)


def test_task_code_loads_where_the_package_is_not_installed(tmp_path):
    code = cloudpickle.dumps([near_duplicates.fingerprint, near_duplicates.code_keys,
                              near_duplicates.links_by_key, substring_duplicates.Repeats,
                              substring_duplicates.keep_first_copies,
                              quality_classifier.WordCodes, conversation_repair.turn_edits,
                              importance_resampling.weigher([0], 2)])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", "import pickle, sys; pickle.load(sys.stdin.buffer)"],
                   input=code, cwd=tmp_path, env=env, check=True)
