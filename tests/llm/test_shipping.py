"""Test that broadcast models can be loaded on executors without the library installed."""

import subprocess
import sys

from nextread.llm.minhash import MinHashSettings
from nextread.llm.shipping import broadcast_model


def test_broadcast_model_loads_without_importing_library(spark):
    broadcast = broadcast_model(spark, MinHashSettings())
    script = f"import pickle, sys; sys.modules['nextread'] = None; print(pickle.load(open({broadcast._path!r}, 'rb')).bands)"
    assert (
        subprocess.check_output([sys.executable, "-c", script], text=True).strip()
        == "32"
    )
