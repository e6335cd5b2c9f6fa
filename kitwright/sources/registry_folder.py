"""Storage for the saved watchlist as a directory of JSON files."""

from pyspark.sql import DataFrame, SparkSession

from kitwright.sources.folders import VersionedFolder
from kitwright.sources.inputs import MissingInputError, read_documents


class RegistryFolder(VersionedFolder):
    """A versioned registry with one document per file.

    Args:
        seed: Path to external registry documents, as JSON files or a table. They serve as the saved watchlist
            until the first version is published here, and are never modified.
    """

    def __init__(self, spark: SparkSession, path: str, seed: str | None = None) -> None:
        super().__init__(spark, path)
        self._seed = seed

    def read(self) -> DataFrame:
        """Read the saved watchlist documents as ``file_name`` and ``body`` columns."""
        source_path = self.current_paths()[0] if self.exists() else self._seed
        if source_path is None:
            raise MissingInputError(
                f"{self.path} holds no registry, and no seed was given"
            )
        return read_documents(self.spark, source_path, "watch_registry")

    def replace(self, documents_df: DataFrame) -> None:
        """Publish rows of ``data``, ``kits`` and ``serials`` as the new registry."""
        self.publish(documents_df.write.option("maxRecordsPerFile", 1).json)
