"""Cutting texts into tables that a task can hold."""

import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm.words import chunks


def held_mb() -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


@pytest.mark.skipif(not sys.platform.startswith("linux"), reason="reads memory from /proc")
def test_chunks_give_back_what_work_on_earlier_tables_freed():
    batch = pa.RecordBatch.from_pydict({"text": ["one text", "another text"]})
    tables = chunks(iter([batch]), "text", 1)
    assert next(tables)["text"].to_pylist() == ["one text"]
    blocks = [np.ones(4_000) for _ in range(4_000)]
    last = blocks[-1]
    full = held_mb()
    # the last block, still in use, keeps the C library from returning the others by itself
    del blocks
    assert next(tables)["text"].to_pylist() == ["another text"]
    assert held_mb() < full - 80
    assert last.sum() == 4_000
