"""Read and write the external partner's order and customer CSV files.

Files are UTF-8 with a header and RFC 4180 quoting. An empty field is null and ``""`` is an empty
string. Quoted values may span lines, so files are not splittable and each is read by a single
task. Deliveries should contain many files so they can be read in parallel.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.schemas import TEXT, TableSpec
from stallbook.scratch import materialize
from stallbook.session import run_concurrently
from stallbook.sources.feeds import PARTNER_SOURCE, conform
from stallbook.sources.tables import publish

CONFORMED_TABLE = "partner_orders"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would then be stripped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory in the partner's CSV format.

    Uses LF line endings, because Spark would also write any other line separator inside values.
    """
    rows.write.options(**_CSV_OPTIONS, lineSep="\n", nullValue="", emptyValue='""').csv(
        path
    )


def parse_csv(
    spark: SparkSession, path: str, spec: TableSpec, line_end: str = "\n"
) -> DataFrame:
    """Parse partner CSVs, adding the source ``file`` and, for malformed records, ``raw_record``.

    The job fails if a header does not match the columns in ``spec``.
    """
    reader = spark.read.schema(spec.schema.add("raw_record", TEXT)).options(
        **_CSV_OPTIONS,
        lineSep=line_end,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord="raw_record",
        # Spark reads any string equal to nullValue as null, even when quoted. Empty fields are
        # null regardless, so a sentinel that never occurs in the data preserves every string.
        nullValue=uuid.uuid4().hex,
        emptyValue="",
    )
    return reader.csv(path).withColumn("file", F.col("_metadata.file_path"))


def _load_valid_records(
    spark: SparkSession, delivery: str, output: str, spec: TableSpec, line_end: str
) -> DataFrame:
    # Spark only validates the columns a query reads, so materialize to parse them all up front.
    records = materialize(parse_csv(spark, f"{delivery}/{spec.name}", spec, line_end))
    malformed = records.where(F.isnotnull("raw_record")).select("file", "raw_record")
    publish(malformed, output, f"{spec.name}_malformed")
    return records.where(F.isnull("raw_record")).select(*spec.columns)


def ingest_partner_files(
    spark: SparkSession, delivery: str, output: str, line_end: str = "\n"
) -> DataFrame:
    """Conform the files in ``delivery/s4_orders`` and ``delivery/s4_customers`` to the feed schema.

    Writes the deduplicated rows to ``partner_orders`` in ``output`` and returns them. Records that
    do not match their schema are written to ``<table>_malformed`` in the same directory.
    """
    specs = PARTNER_SOURCE.tables
    load_table = partial(
        _load_valid_records, spark, delivery, output, line_end=line_end
    )
    valid_dfs = run_concurrently(spark, *(partial(load_table, spec) for spec in specs))
    extracts = {spec.name: df for spec, df in zip(specs, valid_dfs)}
    return publish(
        conform(extracts, PARTNER_SOURCE).distinct(), output, CONFORMED_TABLE
    )
