"""Warehouse namespaces and storage layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.files import Folder
from playmart.sources.schemas import RAW_TABLES
from playmart.sources.scratch import new_folder
from playmart.sources.tables import Table

# Tables that grow with the number of plays, games or players are partitioned by season.
_SEASON_PARTITIONED_TABLES = {
    "pbp",
    "pbp_landed",
    "pbp_revisions",
    "fct_player_game",
    "fct_team_game",
    "passer_totals",
}


class Warehouse:
    """Three namespaces under one root, so that ingestion and modelling never write to the same location.

    ``raw`` holds the sources as delivered, ``analytics`` the marts, and ``live`` the streaming
    tables. Without a root, a new, empty warehouse is created in the shared scratch directory.

    Each instance represents one run. It tracks the files it wrote and never deletes any others.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_folder(spark, "warehouse")
        self._opened: dict[str, Table] = {}

    def raw(self, name: str) -> Table:
        """Return a raw source table."""
        return self._table("raw", name)

    def mart(self, name: str) -> Table:
        """Return a fact or dimension table."""
        return self._table("analytics", name)

    def live(self, name: str) -> Table:
        """Return a table maintained by a streaming query."""
        return self._table("live", name)

    def read_raw(self) -> dict[str, DataFrame]:
        """Read the four raw tables, keyed by name."""
        return {name: self.raw(name).read() for name in RAW_TABLES}

    def tables(
        self, namespaces: Sequence[str] = ("raw", "analytics", "live")
    ) -> list[Table]:
        """List every table in ``namespaces`` that has been written to."""
        root = Folder(self.spark, self.root)
        return [
            self._table(namespace, name)
            for namespace in namespaces
            for name in root.list(namespace)
        ]

    def expire(self, keep_versions: int) -> None:
        """Retain only the latest versions of each raw table and mart. Streams handle their own tables' retention."""
        for table in self.tables(["raw", "analytics"]):
            table.expire(keep_versions)

    def _table(self, namespace: str, name: str) -> Table:
        path = f"{self.root}/{namespace}/{name}"
        if path not in self._opened:
            self._opened[path] = Table(
                self.spark, path, by_season=name in _SEASON_PARTITIONED_TABLES
            )
        return self._opened[path]


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view, without materializing it, and return it."""
    df.createOrReplaceTempView(name)
    return df
