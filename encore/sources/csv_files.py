"""CSV event files, read either from storage or from a table of their lines.

Cells split at commas outside double quotes; a quoted cell loses its quotes
and doubled quotes inside become one; an empty cell is NULL while ``NA`` and
every other text stay as given. No types are inferred: ids and timestamps
stay text, which is what the publisher must forward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from encore.functions.payloads import EVENT_FIELDS

EVENT_CSV_SCHEMA = StructType([StructField(n, StringType()) for n in EVENT_FIELDS])

_CSV_OPTIONS = {"escape": '"', "quote": '"', "nullValue": "", "mode": "PERMISSIVE"}

# A comma and the cell after it: quoted parts, in which commas count as text,
# and plain parts. Nothing is tried twice, so cells of any length are safe.
_CELL = r',((?:"[^"]*+"|[^,"]++|")*+)'


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV event files that start with a header; every field as text."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .schema(EVENT_CSV_SCHEMA)
        .csv(path)
    )


def _cells(line: Column) -> Column:
    """The cells of a CSV line as an array of text; an empty cell is NULL."""

    def unquoted(cell: Column) -> Column:
        quoted = (F.length(cell) > 1) & cell.startswith('"') & cell.endswith('"')
        inner = F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))
        text = F.when(quoted, inner).otherwise(cell)
        return F.when(text != "", text)

    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), F.lit(1)), unquoted)


def _with_headers(lines: DataFrame, file_col: str, line_no_col: str, line_col: str) -> DataFrame:
    """Data lines with the cells of their own and of their file's header."""
    headers = lines.where(F.col(line_no_col) == 1).select(F.col(file_col).alias("_file"), _cells(F.col(line_col)).alias("_header"))
    data = lines.where(F.col(line_no_col) > 1).select(file_col, line_no_col, _cells(F.col(line_col)).alias("_cells"))
    return data.join(headers, data[file_col] == headers["_file"], "left")


def csv_line_objects(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Each data line as a JSON object (``value``) with one member per header field.

    Cells are strings and empty ones ``null``. Of header fields with the same
    name the first counts; a field without a name is left out.
    """
    named = F.filter(
        F.transform("_header", lambda name, k: F.struct(name.alias("name"), F.get("_cells", k).alias("cell"), k.alias("k"))),
        lambda x: x["name"].isNotNull() & (F.array_position("_header", x["name"]) == x["k"] + 1),
    )
    members = F.map_from_entries(F.transform(named, lambda x: F.struct(x["name"], x["cell"])))
    rows = _with_headers(lines, file_col, line_no_col, line_col)
    return rows.select(file_col, line_no_col, F.to_json(members, {"ignoreNullFields": "false"}).alias("value"))


def parse_csv_lines(
    lines: DataFrame,
    fields: tuple[str, ...] = EVENT_FIELDS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Split the data lines of CSV files given one row per physical line.

    Line 1 of each file is its header. Each requested field takes the cell at
    the position its name has in that file's header (NULL when the header
    lacks it). The result also carries ``cell_count`` and ``header_cells`` so
    that callers can spot malformed lines.
    """
    joined = _with_headers(lines, file_col, line_no_col, line_col)
    picked = [
        F.get("_cells", F.array_position("_header", name).cast("int") - 1).alias(name)
        for name in fields
    ]
    return joined.select(file_col, line_no_col, *picked, F.size("_cells").alias("cell_count"), F.size("_header").alias("header_cells"))
