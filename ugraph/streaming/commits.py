"""A write-once commit log for the tables maintained by streaming jobs.

A micro-batch writes its output into a fresh attempt folder and then a
small marker ``_commits/<batch id>.json`` naming that folder.  Readers only
trust folders named by markers, so

* a batch replayed after a crash (Structured Streaming re-runs the last
  uncommitted batch with the same id) finds its marker and does nothing, or
  finds none and writes a new attempt;
* a half-written attempt is never read, and nothing is ever overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ugraph.sources import fs

COMMITS = "_commits"


class CommitLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _marker(self, batch_id: int) -> str:
        return f"{self.root}/{COMMITS}/{batch_id:012d}.json"

    def committed(self, batch_id: int) -> bool:
        return fs.exists(self.spark, self._marker(batch_id))

    def latest(self) -> dict | None:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/{COMMITS}") if n.endswith(".json")]
        if not names:
            return None
        return json.loads(fs.read_text(self.spark, f"{self.root}/{COMMITS}/{max(names)}"))

    def all(self) -> list[dict]:
        names = sorted(n for n in fs.list_names(self.spark, f"{self.root}/{COMMITS}") if n.endswith(".json"))
        return [json.loads(fs.read_text(self.spark, f"{self.root}/{COMMITS}/{n}")) for n in names]

    def new_folder(self, batch_id: int, name: str) -> str:
        return f"{self.root}/{name}/batch-{batch_id:012d}-{uuid.uuid4().hex}"

    def commit(self, batch_id: int, tables: dict[str, str | None]) -> None:
        fs.write_text(self.spark, self._marker(batch_id), json.dumps({"batch_id": batch_id, "tables": tables}))

    def read_latest(self, name: str, schema) -> DataFrame:
        """The table ``name`` as of the latest commit (empty before the first)."""
        last = self.latest()
        path = last["tables"].get(name) if last else None
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, name: str, schema) -> DataFrame:
        """The union of every committed batch's ``name`` output (an append-only table)."""
        paths = [c["tables"][name] for c in self.all() if c["tables"].get(name)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
