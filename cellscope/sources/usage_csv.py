"""Usage files as CSV with a header line, every column read as text."""

from pyspark.sql import DataFrame, SparkSession

from cellscope.schemas import USAGE_SCHEMA

# Reader options: the header is checked against the 36 expected names, quoted
# fields may hold commas, doubled quotes and line breaks, and surrounding
# spaces are kept.  Types are never inferred.
USAGE_CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def read_usage_csv(spark: SparkSession, path: str, keep_empty_strings: bool = False,
                   multi_line: bool = True) -> DataFrame:
    """Read usage CSV files (a file, folder or glob) with the all-string usage schema.

    ``multi_line`` allows line breaks inside quoted fields; each file is then
    parsed by one task, so deliveries should come as many files.  Pass False
    for feeds known to hold no line breaks: files are then split across tasks.
    Empty fields come back null.  With ``keep_empty_strings``, a quoted empty
    field (``""``) is read as the empty string and only an unquoted empty field
    is null, so a delivered ``''`` stays distinct from a missing value.
    """
    reader = spark.read.schema(USAGE_SCHEMA).options(**USAGE_CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if keep_empty_strings:
        # NUL never occurs in delivered text, so it can stand for "no value" while
        # quoted empty fields come back as ''.
        reader = reader.option("nullValue", "\u0000").option("emptyValue", "")
    return reader.csv(path)
