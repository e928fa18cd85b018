"""Functions sent to Python workers must load where this package is not installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from shelfwise.llm import html_text, language, packing, token_alignment, toxicity, words
from shelfwise.session import ship_package


@pytest.mark.parametrize("function", [
    words.run_hashes, words.Words, words.runs, words.slices, packing.WordIds, packing.best_two_fit, html_text.main_text, language.word_ngrams,
    language.mixture, token_alignment.Aligner, token_alignment.shared_cuts, toxicity.ngrams], ids=lambda f: f.__name__)
def test_loads_without_the_package(spark, tmp_path, function):
    ship_package(spark)
    (tmp_path / "function").write_bytes(cloudpickle.dumps(function))
    code = "import pickle, sys; sys.path = [p for p in sys.path if p]; pickle.load(open('function', 'rb')); assert 'shelfwise' not in sys.modules"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env={"PATH": ""}, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr
