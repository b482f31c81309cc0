"""What a Python worker still holds after a task."""

import multiprocessing
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from ugraph.llm.near_duplicates import summarise_sets


class Captured:
    """Stands in for a table and hands back the function that its tasks would run."""
    schema = {"doc_id": SimpleNamespace(dataType=SimpleNamespace(simpleString=lambda: "long"))}

    def select(self, *_):
        return self

    def mapInArrow(self, run, _):
        return run


def made_up_batches(count):
    """Texts of random numbers, some 20 MB a batch."""
    rng = np.random.default_rng(1)
    for i in range(count):
        words = rng.integers(10**5, 10**6, (8000, 350)).astype("S6")
        yield pa.RecordBatch.from_pydict({"doc_id": range(i * 8000, (i + 1) * 8000),
                                          "text": [b" ".join(row).decode() for row in words]})


def own_megabytes():
    with open("/proc/self/smaps_rollup") as f:
        return int(re.search(r"\nPss_Anon:\s+(\d+)", f.read())[1]) / 1024


def held_after_a_task(result):
    for _ in made_up_batches(1):
        pass
    pa.default_memory_pool().release_unused()
    before = own_megabytes()
    for _ in summarise_sets(Captured())(made_up_batches(4)):
        pass
    result.put(own_megabytes() - before)


def test_workers_give_memory_back():
    context = multiprocessing.get_context("spawn")
    result = context.Queue()
    worker = context.Process(target=held_after_a_task, args=(result,))
    worker.start()
    held = result.get(timeout=120)
    worker.join()
    assert held < 40
