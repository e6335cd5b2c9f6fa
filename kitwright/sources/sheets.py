"""Publish tables as spreadsheet-friendly CSV files with a header row."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kitwright.sources.folders import VersionedFolder

# Use spreadsheet-compatible quoting, and preserve whitespace and line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class SortedCsvTable(VersionedFolder):
    """A CSV table sorted by its first column in ascending order, both within and across files."""

    def replace(self, df: DataFrame) -> None:
        sorted_df = df.orderBy(df[0].asc_nulls_last())
        self.publish(sorted_df.write.options(**_CSV_OPTIONS, quoteAll="true").csv)

    def read(self, schema: StructType) -> DataFrame:
        """Read the published rows. Blank cells in string columns become empty strings."""
        return (
            self.spark.read.schema(schema)
            .options(**_CSV_OPTIONS)
            .csv(self.current_paths())
            .fillna("")
        )
