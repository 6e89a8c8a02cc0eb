"""A merge-on-read Parquet table that supports upserts without a full rewrite.

Each upsert writes a numbered version to its own folder, containing only the changed keys. A version becomes
visible once Spark commits the write, so an interrupted job leaves the table unchanged. Readers resolve each key
to its latest version.

To keep reads cheap, the versions since the base are periodically compacted into one digest of the changed keys.
The base is only rewritten once the cumulative cost of the digests matches that of a full rewrite, which limits
write amplification when a large table receives small updates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.joins import join_null_safe
from tillbook.operators.sparse import sparse_join
from tillbook.sources import files
from tillbook.sources.literal import create_dataframe
from tillbook.sources.scratch import Workspace

BASE = "base"
DIGEST = "digest"
CHANGES = "changes"

Combine = Callable[[DataFrame], DataFrame]


class Layer(NamedTuple):
    """One folder of a table: the base, a digest (compacted changes) or the changes of a single version."""

    kind: str
    version: int


class KeyedTable:
    """A versioned table in which each version replaces all rows for the keys it contains.

    A key may have multiple rows, but their number must stay small.

    There are no hard deletes: a removed key keeps a tombstone row that readers filter out, and folders superseded
    by a newer base remain available to long-running readers until the storage retention policy expires them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        fold_after: int = 24,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.fold_after = fold_after

    def version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max((layer.version for layer in self._layers()), default=None)

    def has(self, version: int) -> bool:
        """Return whether the latest committed version is at least ``version``."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        layers = self._layers(version)
        df = self._written(layers[:1])
        if len(layers) > 1:
            changed_df = self._written(layers[1:])
            unchanged_df = join_null_safe(
                df, changed_df.select(self.key), self.key, "anti"
            )
            df = unchanged_df.unionByName(
                self._newest(changed_df) if len(layers) > 2 else changed_df
            )
        return df.select(self.schema.names)

    def movements(self, version: int) -> DataFrame:
        """Return a version's changelog: written rows with ``sign`` +1 and rows recorded as replaced with -1."""
        return self._load([Layer(CHANGES, version)]).select(*self.schema.names, "sign")

    def create(self, version: int, df: DataFrame) -> None:
        """Write the initial base layer, unless the table already has a committed version."""
        if self.version() is None:
            self._store(BASE, version, df.withColumn("sign", F.lit(1)))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Insert or replace the rows for the keys in ``df``. Writing an existing version overwrites it."""
        self._store(CHANGES, version, df.withColumn("sign", F.lit(1)))
        self._fold_if_due(version)

    def merge_backlog(
        self,
        backlog_df: DataFrame,
        version_filters: Mapping[int, Column],
        combine: Combine,
    ) -> None:
        """Write each missing version from the rows of a materialized backlog that match its filter.

        ``combine`` merges the incoming rows with the existing rows for the same keys, and the replaced rows are
        recorded for :meth:`movements`. A single table lookup serves all versions.
        """
        with Workspace() as workspace:
            keys_df = backlog_df.select(self.key)
            matched_df = workspace.store(
                sparse_join(
                    self._written(self._layers()),
                    keys_df,
                    self.key,
                    "semi",
                    null_safe=True,
                )
            )
            pending = [
                version for version in sorted(version_filters) if not self.has(version)
            ]
            for index, version in enumerate(pending):
                stored_df = matched_df.unionByName(
                    self._written([Layer(CHANGES, v) for v in pending[:index]])
                )
                incoming_df = schemas.conform_to_schema(
                    backlog_df.filter(version_filters[version]),
                    self.schema,
                    self.folder,
                )
                existing_df = join_null_safe(
                    stored_df, incoming_df.select(self.key), self.key, "semi"
                )
                input_df = self._newest(
                    existing_df.unionByName(incoming_df, allowMissingColumns=True)
                )
                replaced_df = input_df.filter("version IS NOT NULL").withColumn(
                    "sign", F.lit(-1)
                )
                df = (
                    combine(input_df)
                    .withColumn("sign", F.lit(1))
                    .unionByName(replaced_df, allowMissingColumns=True)
                )
                self._store(CHANGES, version, df)
                self._fold_if_due(version)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the rows of each key's latest version, plus any unversioned rows."""
        latest_version = F.max("version").over(Window.partitionBy(self.key))
        return (
            df.withColumn("newest", latest_version)
            .filter("version IS NULL OR version = newest")
            .drop("newest")
        )

    def _fold_if_due(self, version: int) -> None:
        oldest_layer, *newer_layers = self._layers()
        if len(newer_layers) < self.fold_after:
            return
        # These counts are read from the Parquet footers.
        digests = list(self._committed(DIGEST, after=oldest_layer.version))
        rewritten_count = self._load(digests).count() + self._load(newer_layers).count()
        if (
            oldest_layer.kind == BASE
            and rewritten_count < self._load([oldest_layer]).count()
        ):
            kind = DIGEST
            compacted_df = self._newest(self._written(newer_layers))
        else:
            kind = BASE
            compacted_df = self.read(version).withColumn("sign", F.lit(1))
        self._store(kind, version, compacted_df.orderBy(self.key))

    def _layers(self, through: int | None = None) -> list[Layer]:
        """Return the active layers, oldest first: the latest base, the latest digest after it and later changes."""
        layers, last_version = [], None
        for kind in (BASE, DIGEST):
            layers += islice(self._committed(kind, last_version, through), 1)
            last_version = layers[-1].version if layers else None
        return layers + sorted(self._committed(CHANGES, last_version, through))

    def _committed(
        self, kind: str, after: int | None, through: int | None = None
    ) -> Iterator[Layer]:
        """Yield committed layers of one kind in ``(after, through]``, newest first, without opening older ones."""
        versions = map(
            int,
            files.list_partition_values(
                self.spark, f"{self.folder}/layer={kind}", "version"
            ),
        )
        for version in sorted(versions, reverse=True):
            in_range = (after is None or version > after) and (
                through is None or version <= through
            )
            if (
                in_range
                and files.finished_at(self.spark, self._path(kind, version)) is not None
            ):
                yield Layer(kind, version)

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/layer={kind}/version={version}"

    def _written(self, layers: list[Layer]) -> DataFrame:
        return self._load(layers).filter("sign = 1")

    def _load(self, layers: list[Layer]) -> DataFrame:
        schema = schemas.struct(
            self.schema, sign=schemas.INT, layer=schemas.STRING, version=schemas.BIGINT
        )
        if not layers:
            return create_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*(self._path(*layer) for layer in layers))

    def _store(self, kind: str, version: int, df: DataFrame) -> None:
        df = schemas.conform_to_schema(
            df, schemas.struct(self.schema, sign=schemas.INT), self.folder
        )
        df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            self._path(kind, version)
        )


class AdditiveTable(KeyedTable):
    """A table of additive deltas, so writes need no lookup. ``add_up`` aggregates them on read and compaction."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        add_up: Combine,
    ):
        super().__init__(spark, folder, schema, key)
        self.add_up = add_up

    def read(self, version: int | None = None) -> DataFrame:
        return self._newest(self._written(self._layers(version))).select(
            self.schema.names
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return self.add_up(df).withColumn("sign", F.lit(1))
