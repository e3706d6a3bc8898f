"""Intermediate tables written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfx.session import fresh_dir


class Scratch:
    """Tables of one run below the folder named by ``spark.checkpoint.dir``.

    A saved table cuts the lineage: a lost executor costs a reread, not a
    recomputation.  ``drop`` removes a table this object wrote once nothing
    reads it any more; tables behind a returned DataFrame stay.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_dir(spark, purpose)
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count:03d}"
        df.write.option("compression", "zstd").parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        table.scratch_path = path
        return table

    def drop(self, table: DataFrame) -> None:
        """Delete a table that :meth:`save` of this object returned."""
        path = table.scratch_path
        if not path.startswith(self.root + "/"):
            raise ValueError("not a table of this run")
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hpath.getFileSystem(conf).delete(hpath, True)
