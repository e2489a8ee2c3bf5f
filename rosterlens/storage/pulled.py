"""Persisted records for one service, updated incrementally from its responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.frames import require_columns
from rosterlens.operators.ordering import filter_newer_records
from rosterlens.schema import SERVICE_HEADERS, column_name
from rosterlens.sources.responses import PULL_ORDER, ValidatedResponses
from rosterlens.storage.scratch import materialize
from rosterlens.storage.table import StoredTable

_REQUEST_COLUMN_ALIASES = {"katedra": "asked_katedra", "rok": "asked_rok"}
_KEY_COLUMNS = tuple(_REQUEST_COLUMN_ALIASES.values())


class PulledTable:
    """A table in which the latest pull for a (department, year) key replaces all rows for that key.

    The source pull is tracked for each key, even if it returned no records. This makes merges
    idempotent and order-independent.

    With ``rekey``, each record's ``katedra`` and ``rok`` are overwritten with the request's values.
    """

    def __init__(
        self, spark: SparkSession, path: str, service: str, rekey: bool = False
    ):
        self._table = StoredTable(spark, path, _KEY_COLUMNS, by_year=True)
        self._service = service
        self._columns = [column_name(header) for header in SERVICE_HEADERS[service]]
        self._rekey = rekey

    def start_from(self, seed_rows: DataFrame) -> None:
        """Initialize the table if it does not exist. Any pull supersedes its key's seed rows."""
        require_columns(seed_rows, self._columns, self._service)
        if not self._table.exists():
            self._table.replace(
                seed_rows.selectExpr(
                    "bigint(NULL) AS response_id",
                    "CAST(NULL AS TIMESTAMP_NTZ) AS fetched_at",
                    *(
                        f"{name} AS {alias}"
                        for name, alias in _REQUEST_COLUMN_ALIASES.items()
                    ),
                    "bigint(NULL) AS record_no",
                    *self._columns,
                )
            )

    def merge(self, responses: ValidatedResponses) -> None:
        """Atomically upsert the pulls that are newer than the stored ones."""
        pulls = responses.current(self._service).withColumnsRenamed(
            _REQUEST_COLUMN_ALIASES
        )
        pulls = pulls.select(*PULL_ORDER, *_KEY_COLUMNS)
        if self._table.exists():
            existing_pulls = self._table.read().filter("record_no = 0")
            pulls = materialize(
                filter_newer_records(pulls, existing_pulls, _KEY_COLUMNS, PULL_ORDER)
            )
            if pulls.isEmpty():
                return
        records = responses.parse(self._service, pulls, SERVICE_HEADERS[self._service])
        if self._rekey:
            records = records.withColumns(
                {name: F.col(alias) for name, alias in _REQUEST_COLUMN_ALIASES.items()}
            )
        self._table.merge(records)

    def read(self, year: int | None = None) -> DataFrame:
        """Read the records. Seed rows have null ``response_id``, ``fetched_at`` and ``record_no``."""
        return self._table.read(year).filter("NOT record_no <=> 0").drop(*_KEY_COLUMNS)
