"""The list of finished parts of a stored table.

A part is written to a folder of its own and then named in the list, in one small file that appears
as a whole. Readers take only listed parts, so a write that fails midway is never seen, and what was
there before stays readable. Nothing that is listed is changed or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LIST_SCHEMA = "kind string, number long, folder string"


class CommitList:
    """Parts of the table stored under ``path``, each with a ``kind`` and a ``number``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.list_path = f"{self.path}/parts"
        self._rows([("", -1, "")]).where("number >= 0").write.mode("ignore").parquet(self.list_path)

    def _rows(self, parts: list[tuple[str, int, str]]) -> DataFrame:
        fields = [F.array(*[F.lit(value) for value in values]).alias(name) for name, values in zip(("kind", "number", "folder"), zip(*parts))]
        return self.spark.range(1, numPartitions=1).select(F.inline(F.arrays_zip(*fields))).select(
            "kind", F.col("number").cast("long"), "folder")

    def parts(self) -> list[Row]:
        """All listed parts in order of their numbers; of parts listed twice, one."""
        rows = self.spark.read.schema(LIST_SCHEMA).parquet(self.list_path).collect()
        return sorted({(row.kind, row.number): row for row in rows}.values(), key=lambda row: (row.number, row.kind))

    def new_folder(self, kind: str) -> str:
        """A folder for a part that is not listed yet."""
        return f"{self.path}/{kind}/part={uuid.uuid4().hex}"

    def read(self, kind: str, folders: list[str], schema: str | StructType) -> DataFrame:
        """The rows of some folders of one kind; no rows for no folders."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{kind}").parquet(*folders).drop("part")

    def add(self, *parts: tuple[str, int, str]) -> None:
        """List finished parts (kind, number, folder), all or none of them."""
        self._rows(list(parts)).write.mode("append").parquet(self.list_path)

    def write(self, part: DataFrame, kind: str, number: int) -> None:
        """Write a part and list it."""
        folder = self.new_folder(kind)
        part.write.parquet(folder)
        self.add((kind, number, folder))
