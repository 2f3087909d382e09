"""Read and write delimited text files. All values round-trip except empty strings, which are read back as null."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CsvDialect:
    """A UTF-8 CSV dialect that escapes quotes by doubling them, as in RFC 4180.

    Fields may contain line breaks, which makes a file non-splittable; reads are then parallelized
    across files, and Spark writes many. If ``line_end`` is None, the line separator is detected per
    file, which suits files produced by other tools. These can be very large, so a parallel scan first
    checks whether every line is a complete record and, if so, the files are split across tasks as usual.
    """

    separator: str
    header: bool
    line_end: str | None = "\n"

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the DataFrame to a folder that must not already exist, one file per partition."""
        df.write.csv(folder, emptyValue="", **self._options())

    def read(
        self, spark: SparkSession, path: str | list[str], schema: StructType | str
    ) -> DataFrame:
        """Read files or folders, matching columns by position. Malformed lines yield nulls instead of failing."""
        multi_line = self.line_end is not None or not self._has_one_row_per_line(
            spark, path
        )
        return spark.read.csv(
            path, schema, multiLine=multi_line, mode="PERMISSIVE", **self._options()
        )

    def _has_one_row_per_line(self, spark: SparkSession, path: str | list[str]) -> bool:
        separator = re.escape(self.separator)
        field_re = f'(?:(?:"[^"]*+")++|[^"{separator}]*+)'
        return (
            spark.read.text(path)
            .filter(~col("value").rlike(rf"\A{field_re}(?:{separator}{field_re})*+\z"))
            .isEmpty()
        )

    def _options(self) -> dict:
        return {
            "sep": self.separator,
            "header": self.header,
            "lineSep": self.line_end,
            "encoding": "UTF-8",
            "escape": '"',
            # Defaults to U+0000, which the parser would then drop from quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


PIPE_DELIMITED = CsvDialect("|", header=True)
COMMA_SEPARATED = CsvDialect(",", header=True)
HEADERLESS_CSV = CsvDialect(",", header=False)
SPREADSHEET_CSV = CsvDialect(",", header=True, line_end=None)
