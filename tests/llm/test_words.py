"""Memory of text helpers.  The texts are made up for the test."""

import subprocess
import sys

HELD = """
import re, sys
import numpy as np, pyarrow as pa, pyarrow.compute as pc
from unitflow.llm import words

def held():
    return sum(map(int, re.findall(r"Pss_Anon:\\s+(\\d+)", open("/proc/self/smaps_rollup").read()))) / 1024

draw = np.random.default_rng(1)
texts = pa.array([" ".join(map(str, draw.integers(0, 99999, 300))) for _ in range(8000)])
batch = pa.RecordBatch.from_arrays([texts], names=["text"])
before = held()
for part in words.slices(batch, "text", 4 << 20):
    found = pc.ascii_split_whitespace(words.folded(part.column("text")))
    del found
print(held() - before)
"""


def test_slices_leave_no_memory_behind():
    grown = subprocess.run([sys.executable, "-c", HELD], capture_output=True, text=True, check=True).stdout
    assert float(grown) < 12
