"""Python code of tasks loads on executors that have no copy of the package."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from stocklake.plans import indicators, portfolios, research, risk
from stocklake.sources import html_tables


@pytest.mark.parametrize("function", [indicators._recursive, portfolios._amounts, research._replay, risk._closest, html_tables._extract])
def test_function_travels_with_its_task(function, tmp_path):
    load = "import pickle, sys; assert callable(pickle.load(sys.stdin.buffer)); assert 'stocklake' not in sys.modules"
    subprocess.run([sys.executable, "-I", "-c", load], input=cloudpickle.dumps(function), cwd=tmp_path, check=True)
