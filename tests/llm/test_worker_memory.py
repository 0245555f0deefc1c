"""Python workers hold little memory while they read large batches of text, and less after them."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from delayscope.llm.pieces import text_slices
from delayscope.llm.staging import settled


def _held() -> int:
    """MB of this process without mapped files."""
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10


@pytest.mark.skipif(not Path("/proc/self/status").exists(), reason="needs /proc")
def test_freed_memory_goes_back_after_the_last_slice():
    batch = pa.RecordBatch.from_arrays([pa.array(["some text"] * 10)], ["text"])
    before = _held()
    for _ in text_slices([batch]):
        blocks = [np.ones(12_000) for _ in range(2_000)]  # 96 KB each, which the allocator keeps when they are freed
        last = np.ones(12_000)  # lies above them
        del blocks
    assert _held() - before < 60
    assert len(last) == 12_000


def test_batches_are_bounded_by_bytes_while_a_table_is_written(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    texts = spark.range(0, 9_000, 1, 1).selectExpr("repeat('text ', 400) AS text")  # 18 MB
    found = [r.size for r in settled(texts.mapInArrow(sizes, "size long"), "batch-sizes").select("size").toLocalIterator()]
    assert sum(found) > 17_000_000 and max(found) < 5_000_000
    assert spark.conf.get(key) == before
