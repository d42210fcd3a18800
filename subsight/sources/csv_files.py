"""CSV exports that round-trip losslessly.

The files follow RFC 4180. A null is written as an empty field and an empty string as ``""``, so no
string, including ``NA`` or ``NULL``, is ever parsed as null.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subsight.sources.files import replacing

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, location: str) -> None:
    """Replace the export at ``location`` with a folder of CSV part files, each with a header."""
    with replacing(df.sparkSession, location) as staging_dir:
        df.write.options(**_CSV_OPTIONS).csv(staging_dir)


def read_csv(spark: SparkSession, location: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on a header or value that does not match ``schema``."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        location,
        schema=schema,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        # Spark reads a quoted empty string as null unless nullValue is set to another string.
        nullValue=uuid4().hex,
    )
