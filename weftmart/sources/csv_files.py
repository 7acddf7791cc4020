"""CSV exports for dashboard tools, written so that every value can be read back."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weftmart.sources.folders import Folder

# Values may contain line breaks, so files are not splittable. Limit the rows per file instead.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, export_dir: Folder, name: str) -> None:
    """Write CSV to ``export_dir/name``, replacing any previous export once the write completes.

    Nulls and empty strings are both written as empty fields.
    """
    temp_dir = export_dir.draft()
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
        temp_dir.path, emptyValue=""
    )
    export_dir.swap_in(name, temp_dir)


def read_csv(export_dir: Folder, name: str, schema: StructType | str) -> DataFrame:
    """Read ``export_dir/name`` with an explicit schema, failing on malformed records."""
    reader = export_dir.spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv((export_dir / name).path, multiLine=True, mode="FAILFAST")
