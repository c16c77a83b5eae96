"""Fully overwritten datasets that stay readable during a write and after a failed one."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barlake.sources import files
from barlake.sources.scratch import write_and_read


@dataclass(frozen=True)
class BlueGreenDataset:
    """Two Parquet directories, ``blue`` and ``green``, and a ``_current`` pointer file.

    Each write goes to the inactive directory, and the pointer is switched once it completes.
    """

    spark: SparkSession
    path: str

    def location(self) -> str | None:
        """Return the path of the current version, or None if nothing has been written."""
        current = self._current()
        return f"{self.path}/{current}" if current else None

    def read(self) -> DataFrame:
        """Read the current version."""
        if location := self.location():
            return self.spark.read.parquet(location)
        raise FileNotFoundError(f"No dataset has been written at {self.path}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the current version and return it as read back from storage."""
        inactive = "green" if self._current() == "blue" else "blue"
        written_df = write_and_read(
            df, f"{self.path}/{inactive}", "overwrite", compact=True
        )
        files.write_text(self.spark, f"{self.path}/_current", inactive)
        return written_df

    def _current(self) -> str | None:
        return files.read_text(self.spark, f"{self.path}/_current")
