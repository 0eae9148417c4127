"""Ingest delivered files into typed tables, quarantining invalid lines instead of failing the load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.ordering import add_row_number
from starcast.session import run_concurrently
from starcast.sources import json_files
from starcast.sources.csv_files import parse_pair_lines, parse_rating_lines
from starcast.sources.scratch import materialize
from starcast.sources.versions import KeyedTable

_LINE_KEY = ["file_name", "line_id"]
_CSV_FIELDS = ["user_id", "business_id", "stars"]
_CSV_PARSERS = {"train": parse_rating_lines, "pairs": parse_pair_lines}

KINDS = (*_CSV_PARSERS, *json_files.SCHEMAS)


class Warehouse:
    """Stores one typed table and one quarantine table per file kind under ``path``.

    The kinds are ``train`` and ``pairs`` (CSV) and ``user``, ``business``, ``checkin``, ``photo`` and
    ``tip`` (JSON Lines). Rows are keyed by file and line, so loading a file is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def load(self, lines: DataFrame, *kinds: str) -> None:
        """Load complete files of the given kinds from rows of ``line_id, file_name, file_kind, raw_line``."""
        run_concurrently(
            self._spark, *(partial(self._load, lines, kind) for kind in kinds)
        )

    def records(self, kind: str) -> DataFrame:
        """Return the accepted records.

        Pairs include their row number within the file as ``pair_no``. JSON records keep ``delivery`` if present.
        """
        return self._table("records", kind).read()

    def quarantine(self, kind: str) -> DataFrame:
        """Return the rejected lines with their raw text and the rejection reason in ``outcome``."""
        return self._table("quarantine", kind).read()

    def outcomes(self, kind: str) -> DataFrame:
        """Return every loaded line with its ``outcome``. Parsed fields are null for rejected lines."""
        rejected = self.quarantine(kind).drop("raw_line")
        return (
            self.records(kind)
            .selectExpr("*", "'ok' AS outcome")
            .unionByName(rejected, allowMissingColumns=True)
        )

    def _load(self, lines: DataFrame, kind: str) -> None:
        if kind in _CSV_PARSERS:
            parsed = _CSV_PARSERS[kind](lines.filter(lines.file_kind == kind))
            fields = _CSV_FIELDS
        else:
            parsed = json_files.parse_lines(lines, kind)
            fields = json_files.columns_of(kind)
            fields += [name for name in lines.columns if name == "delivery"]
        projected = parsed.selectExpr(
            *_LINE_KEY,
            *fields,
            "outcome",
            "if(outcome = 'ok', NULL, raw_line) AS raw_line",
        )
        parse_results = materialize(projected, "parsed")

        accepted = parse_results.filter("outcome = 'ok'").select(*_LINE_KEY, *fields)
        if kind == "pairs":
            accepted = add_row_number(accepted, ["file_name"], ["line_id"], "pair_no")
        rejected = parse_results.filter("outcome <> 'ok'").select(
            *_LINE_KEY, "outcome", "raw_line"
        )
        run_concurrently(
            self._spark,
            partial(self._table("records", kind).upsert, accepted),
            partial(self._table("quarantine", kind).upsert, rejected),
        )

    def _table(self, subdir: str, kind: str) -> KeyedTable:
        return KeyedTable(self._spark, f"{self._folder}/{subdir}/{kind}", _LINE_KEY)
