"""CSV files: declared-schema reads with a quarantine, and writes."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def _lines_are_rows(spark: SparkSession, path: str, sep: str, quote: str) -> bool:
    """Whether every line of the files is a row of its own: no quoted field runs on into the next line.

    True only if all quotes enclose whole fields or stand doubled inside them. Carriage returns inside lines and
    lines of white space alone also count as doubtful.
    """
    line = F.col("value")
    field = f"(^|{re.escape(sep)}){re.escape(quote)}[^{re.escape(quote)}]*{re.escape(quote)}(?={re.escape(sep)}|\\r?$)"
    rest = F.regexp_replace(F.replace(line, F.lit(2 * quote), F.lit("")), field, "$1")
    doubtful = rest.contains(quote) | line.rlike(r"\r(?!$)|^[\x00-\x20]*[\x00-\x0C\x0E-\x20]\r?$")
    return spark.read.text(path, lineSep="\n").where(doubtful).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True,
             sep: str = ",", quote: str = '"', header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rows that fit ``schema``, and the quarantined lines that do not, with their raw text.

    Empty fields are null; leading and trailing spaces inside fields are kept.
    ``multi_line`` allows quoted fields with line breaks. Only input that may have
    some is read one task per file; other files are read in pieces.
    """
    multi_line = multi_line and not (quote and _lines_are_rows(spark, path, sep, quote))
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = spark.read.schema(with_corrupt).options(
        header=header, sep=sep, quote=quote, escape=quote, multiLine=multi_line, mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
        nullValue="", emptyValue="").csv(path)
    raw = raw.checkpoint(eager=True)
    good = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = raw.where(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("raw_line"))
    return good, bad


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write a new CSV folder with a header; a path that exists is an error. Nulls and empty texts are empty fields,
    spaces are kept, and quotes inside fields are doubled. ``compression`` may be gzip, for example."""
    out = df.coalesce(1) if single_file else df
    out.write.options(header=True, compression=compression, quote='"', escape='"', nullValue="", emptyValue="",
                      ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


# Positions and names of the columns kept from a headerless, tab-separated
# gazetteer dump: id, name, latitude, longitude, admin1 code.
GAZETTEER_COLUMNS = {0: "geonameid", 1: "name", 4: "latitude", 5: "longitude", 10: "admin1_code"}


def read_gazetteer_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated gazetteer dump: the id kept as text, name,
    coordinates as doubles (unparsable values null) and the admin1 code as text,
    so codes such as '05' keep their leading zero. Quotes are not special."""
    raw = spark.read.options(sep="\t", quote="", header=False, inferSchema=False, mode="PERMISSIVE").csv(path)
    cols = []
    for pos, name in GAZETTEER_COLUMNS.items():
        c = F.col(f"_c{pos}")
        cols.append(c.try_cast("double").alias(name) if name in ("latitude", "longitude") else c.alias(name))
    return raw.select(*cols)
