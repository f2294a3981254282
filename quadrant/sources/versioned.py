"""Versioned Parquet tables with atomic commits, for upserts and streaming sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quadrant.sources.storage import Location
from quadrant.sources.workspace import unique_name

MAX_CHANGE_FOLDERS = 16
READABLE_VERSIONS = 32

_VERSION = "commit_version"


class VersionedTable:
    """A table with increasing version numbers, each published by a small commit file.

    Each write goes to a new folder and becomes visible only once its commit file exists, so an
    interrupted write has no effect. Writing an existing version is a no-op, so using the
    micro-batch ID as the version gives exactly-once delivery. Only one job may write at a time.

    Rows are upserted if ``keys`` is set, and appended otherwise. Only changed rows are written,
    and small writes are periodically compacted. An instance deletes only folders that it wrote;
    use ``find_unused_folders`` to list those left behind by other runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self._commits_unused: dict[str, int] = {}

    def next_version(self) -> int:
        return Location(self.spark, f"{self.path}/commits").next_number()

    def has_version(self, version: int) -> bool:
        return self._commit_file(version).exists()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the latest version earlier than ``before`` if given."""
        version = self.next_version() if before is None else before
        return self._combine(*self._folders(version - 1))

    def write(self, df: DataFrame, version: int) -> None:
        """Upsert or append ``df``, which must not contain duplicate keys."""
        if self.has_version(version):
            return
        snapshot, changes = self._folders(version - 1)
        changes = [*changes, self._save(df, version)]
        if not snapshot:
            snapshot, changes = changes, []
        elif len(changes) > MAX_CHANGE_FOLDERS and self.keys:
            snapshot = [self._save(self._combine(snapshot, changes), version)]
            changes = []
        elif len(changes) > MAX_CHANGE_FOLDERS:
            snapshot = [*snapshot, self._save(self._scan(changes), version)]
            changes = []
        self._commit(version, snapshot, changes)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the entire table with ``df``."""
        if not self.has_version(version):
            self._commit(version, [self._save(df, version)], [])

    def _combine(self, snapshot: list[str], changes: list[str]) -> DataFrame:
        if not (self.keys and changes):
            return self._scan(snapshot + changes).drop(_VERSION)
        join_key = F.struct(*self.keys)
        version_window = Window.partitionBy(*self.keys).orderBy(F.desc(_VERSION))
        changed_df = self._scan(changes)
        unchanged_df = self._scan(snapshot).join(
            changed_df.select(join_key.alias("_changed")),
            join_key == F.col("_changed"),
            "anti",
        )
        if len(changes) > 1:
            changed_df = changed_df.withColumn(
                "_age", F.row_number().over(version_window)
            )
            changed_df = changed_df.where("_age = 1").drop("_age")
        return unchanged_df.unionByName(changed_df).drop(_VERSION)

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(_VERSION, LongType())])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )

    def _save(self, df: DataFrame, version: int) -> str:
        folder = unique_name(f"data/{version}")
        df = df.to(self.schema).withColumn(_VERSION, F.lit(version).cast("bigint"))
        df.write.parquet(f"{self.path}/{folder}")
        self._commits_unused[folder] = 0
        return folder

    def _commit_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{version}")

    def _folders(self, version: int) -> tuple[list[str], list[str]]:
        if not self.has_version(version):
            earlier_versions = (
                v for v in _list_versions(self.spark, self.path) if v < version
            )
            version = max(earlier_versions, default=-1)
        if version < 0:
            return [], []
        commit = self._commit_file(version).read_json()
        return commit["snapshot"], commit["changes"]

    def _commit(self, version: int, snapshot: list[str], changes: list[str]) -> None:
        self._commit_file(version).publish_json(
            {"snapshot": snapshot, "changes": changes}
        )
        self._expire_own_folders({*snapshot, *changes})

    def _expire_own_folders(self, in_use: set[str]) -> None:
        """Delete folders written by this instance that no retained version references."""
        for folder, age in list(self._commits_unused.items()):
            self._commits_unused[folder] = 0 if folder in in_use else age + 1
            if self._commits_unused[folder] >= READABLE_VERSIONS:
                Location(self.spark, f"{self.path}/{folder}").remove()
                del self._commits_unused[folder]


def find_unused_folders(spark: SparkSession, table: str) -> list[str]:
    """List the table's data folders that no retained version or in-progress write can need."""
    versions = _list_versions(spark, table)[-READABLE_VERSIONS:]
    commits = (
        Location(spark, f"{table}/commits/{version}").read_json()
        for version in versions
    )
    in_use = {
        folder
        for commit in commits
        for folder in commit["snapshot"] + commit["changes"]
    }
    return [
        f"{table}/data/{name}"
        for name in Location(spark, f"{table}/data").names()
        if f"data/{name}" not in in_use
        and int(name.partition("-")[0]) <= max(versions, default=-1)
    ]


def _list_versions(spark: SparkSession, table: str) -> list[int]:
    names = Location(spark, f"{table}/commits").names()
    return sorted(int(name) for name in names if name.isdigit())
