"""Typed, positional CSV scans of the raw extracts.

The header line is skipped and fields bind to the fixed schema by position.  A
malformed line (wrong field count, a non-integer in an integer field) fails the
scan (FAILFAST) rather than being dropped or nulled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A value that never occurs in the extracts, used as the CSV null token so that
# a quoted empty field reads as '' and only an empty unquoted field reads as NULL.
_NO_NULL_TOKEN = "\u0000"


def csv_options(quoted: bool, multiline: bool = False, line_sep: str | None = "\n") -> dict:
    """Reader options for the two extract dialects.

    quoted=False: quote characters are ordinary data and an empty field is NULL.
    quoted=True: fields may be enclosed in double quotes with inner quotes doubled;
    an empty unquoted field is NULL and a quoted empty field is ''.

    Lines end at LF only (line_sep), so a CR inside a value is kept as data.
    multiline=True allows line feeds inside quoted values but makes each file a
    single task, so keep it off for large extracts.
    """
    opts = {
        "header": "true",
        "mode": "FAILFAST",
        "enforceSchema": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
        "multiLine": "true" if multiline else "false",
        # Parse whole lines even when few columns are read, so that a malformed line always fails.
        "columnPruning": "false",
    }
    if line_sep is not None:
        opts["lineSep"] = line_sep
    if quoted:
        opts.update({"quote": '"', "escape": '"', "nullValue": _NO_NULL_TOKEN, "emptyValue": ""})
    else:
        opts.update({"quote": "", "nullValue": ""})
    return opts


def read_csv(spark: SparkSession, path: str, schema: StructType, quoted: bool = False,
             multiline: bool = False, line_sep: str | None = "\n") -> DataFrame:
    """Read a headed comma-separated file (or a folder of such files) with a fixed schema."""
    return (spark.read.schema(schema)
            .options(**csv_options(quoted, multiline, line_sep))
            .csv(path))
