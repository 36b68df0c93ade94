"""The landed tables of one run, read once and shared by every job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from deskpulse.operators import staging
from deskpulse.session import prepare_session
from deskpulse.settings import Settings
from deskpulse.sources.readers import union_sources


class SourceTables:
    """Lazily read, staged source tables for a set of connections.

    ``connections`` maps an account name to a folder of ``<table>.parquet``
    datasets; a single folder may also hold several accounts already tagged
    with ``source_relation``. Frames are built once per instance, so jobs
    composed in one run share their scans and Spark can reuse exchanges.
    """

    def __init__(self, spark: SparkSession, connections: Mapping[str, str] | str, settings: Settings | None = None):
        self.spark = prepare_session(spark)
        if isinstance(connections, str):
            connections = {"default": connections}
        self.connections = dict(connections)
        self.settings = settings or Settings()
        self._cache: dict[str, DataFrame] = {}

    def override(self, table: str, df: DataFrame) -> "SourceTables":
        """Use ``df`` as the landed rows of ``table`` (for builds over a
        filtered or externally prepared copy of a source)."""
        self._cache[f"raw:{table}"] = df
        for derived in ("tickets", "users", "comments", "organizations"):
            self._cache.pop(derived, None)
        return self

    def use(self, name: str, df: DataFrame) -> None:
        """Serve the derived frame ``name`` (tickets, users, comments or
        organizations) from ``df``, for example a stored copy of it."""
        self._cache[name] = df

    def _memo(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def raw(self, table: str) -> DataFrame:
        extra: tuple[str, ...] = ()
        specs = {
            "ticket": self.settings.ticket_passthrough,
            "users": self.settings.user_passthrough,
            "organization": self.settings.organization_passthrough,
        }.get(table, ())
        if specs:
            extra = tuple(s.name for s in specs)
        return self._memo(f"raw:{table}", lambda: union_sources(self.spark, self.connections, table, extra))

    # Staged views used across jobs.
    @property
    def changes(self) -> DataFrame:
        return self.raw("ticket_field_history")

    @property
    def tickets(self) -> DataFrame:
        return self._memo("tickets", lambda: staging.ticket_context(self.raw("ticket")))

    @property
    def users(self) -> DataFrame:
        return self._memo("users", lambda: staging.user_context(self.raw("users"), self.settings.internal_user_criteria))

    @property
    def comments(self) -> DataFrame:
        return self._memo("comments", lambda: staging.stage_comments(self.raw("ticket_comment")))

    @property
    def organizations(self) -> DataFrame:
        return self._memo(
            "organizations",
            lambda: staging.stage_organizations(self.raw("organization")).dropDuplicates(
                ["source_relation", "organization_id"]
            ),
        )
