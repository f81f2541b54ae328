"""A folder of Parquet tables with versioned, staged publishing.

Each table is a folder of version folders (``v000001``, ``v000002``, ...). A version is complete
once Spark's job commit has written its ``_SUCCESS`` marker; readers only ever read the newest
complete version, so a half-written replacement is never seen and a failed write leaves the
previous version in place. This is what makes replacing a table that the same query reads
possible on plain Parquet: the new version is written beside the one being read.

An append is a folder of its own beside its version (``v000001-000001``, ...), with its own marker: a
write stopped halfway adds nothing, and doing it again doubles nothing. Old versions and unfinished
folders are kept; retention belongs to whoever owns the storage.

A table can also be kept in buckets, by a hash of some columns. Each write is then a step folder
(``s000002-add``, ``s000003-put``, ...) that holds only the buckets it touches: it adds rows to them
or puts new contents in their place. A merge into a large table so reads and writes few buckets, and
all of them change at once when the step is complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.operators.incremental import cdc_new_by_content, first_landed_contents, null_safe_semi_join, upsert_rows
from crease.session import written


#: The folder of each bucket in a step is named after this column and the bucket's number.
BUCKET = "bucket_no"
#: Rows equal in these two columns of :meth:`TableStore.dealt` lie in one task.
DEALT = [BUCKET, "_share"]


def bucket_number(columns: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


class TableStore:
    """Named Parquet tables under one root folder (any Hadoop-compatible file system)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ----- layout -------------------------------------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        """Version numbers present (complete or not), newest first: one directory listing."""
        base = self._Path(self.table_dir(name))
        if not self._fs.exists(base):
            return []
        nums = [int(st.getPath().getName()[1:]) for st in self._fs.listStatus(base)
                if st.isDirectory() and st.getPath().getName().startswith("v") and st.getPath().getName()[1:].isdigit()]
        return sorted(nums, reverse=True)

    def _parts(self, name: str) -> list[str]:
        """Folders that make up the table now: its newest complete version, then that version's complete appends."""
        found = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/v*/_SUCCESS")) or []
        complete = sorted(st.getPath().getParent().getName() for st in found)
        versions = [folder for folder in complete if folder[1:].isdigit()]
        return [folder for folder in complete if folder.split("-")[0] == versions[-1]] if versions else []

    def _next_version(self, name: str) -> int:
        versions = self._versions(name)
        return (versions[0] if versions else 0) + 1

    def current_paths(self, name: str, buckets: Sequence[int] | None = None) -> list[str]:
        """The folders that hold the table's rows now; of a table in buckets, those of some ``buckets`` only, if given."""
        folders = self._bucket_folders(name, buckets) or self._parts(name)
        return [f"{self.table_dir(name)}/{folder}" for folder in folders]

    def exists(self, name: str) -> bool:
        return bool(self.current_paths(name))

    def _steps(self, name: str) -> list[str]:
        """Complete step folders of a table in buckets, oldest first."""
        found = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/s*/_SUCCESS")) or []
        return sorted(st.getPath().getParent().getName() for st in found)

    def _bucket_folders(self, name: str, buckets: Sequence[int] | None) -> list[str]:
        steps = self._steps(name)
        if not steps:
            return []
        found = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/s*/{BUCKET}=*")) or []
        held: dict[int, list[str]] = {}
        for step, folder in sorted((st.getPath().getParent().getName(), st.getPath().getName()) for st in found):
            number = int(folder.partition("=")[2])
            if step in steps and (buckets is None or number in buckets):
                held[number] = ([] if step.split("-")[1] == "put" else held.get(number, [])) + [f"{step}/{folder}"]
        # The first step holds no rows, but the table's columns.
        return [steps[0], *(folder for number in sorted(held) for folder in held[number])]

    # ----- reads --------------------------------------------------------------------------------
    def read(self, name: str, schema: StructType | None = None, buckets: Sequence[int] | None = None) -> DataFrame:
        """The newest complete version with its appends; an empty frame of ``schema`` when the table is missing.

        Of a table in buckets, only the given ``buckets`` are read, if any are given.
        """
        paths = self.current_paths(name, buckets)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} does not exist under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def row_count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    # ----- writes -------------------------------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> str:
        """Write ``df`` as a new version; it becomes the table only when completely written."""
        path = f"{self.table_dir(name)}/v{self._next_version(name):06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append(self, df: DataFrame, name: str, label: str = "") -> str:
        """Add rows to the current version, all at once, creating the table on first use.

        Columns are matched to the table's by name, ignoring case, whatever their order; a
        missing column is an error rather than a silent NULL. Rows with a ``label`` (letters and
        digits) that the version already holds are not added again.
        """
        parts = self._parts(name)
        if not parts:
            if not label:
                return self.overwrite(df, name)
            self.truncate(name, df.schema)
            parts = self._parts(name)
        if label:
            done = [folder for folder in parts[1:] if folder.split("-")[2:] == [label]]
            if done:
                return f"{self.table_dir(name)}/{done[0]}"
        existing = self.spark.read.parquet(f"{self.table_dir(name)}/{parts[0]}").columns
        by_lower = {c.lower(): c for c in df.columns}
        missing = [c for c in existing if c.lower() not in by_lower]
        if missing:
            raise ValueError(f"rows for {name!r} lack columns {missing}")
        begun = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/{parts[0]}-*")) or []
        number = max([int(st.getPath().getName().split("-")[1]) for st in begun], default=0) + 1
        path = f"{self.table_dir(name)}/{parts[0]}-{number:06d}" + (f"-{label}" if label else "")
        df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in existing]).write.mode("errorifexists").parquet(path)
        return path

    def truncate(self, name: str, schema: StructType) -> str:
        """Empty the table, keeping its schema (a new, empty version)."""
        return self.overwrite(self.spark.createDataFrame([], schema), name)

    def rebuild(self, df: DataFrame, name: str) -> str:
        """Replace rows and schema with a query result."""
        return self.overwrite(df, name)

    def incremental_append(self, df: DataFrame, name: str) -> str:
        """Keyless incremental write: create on the first run, then append."""
        return self.append(df, name)

    def merge_upsert(self, batch: DataFrame, name: str, keys: Sequence[str]) -> str:
        """Replace rows whose key (NULL-safe) is in the batch, insert the rest, delete nothing.

        The merged table is staged as a new version and published when complete.
        """
        if not self.exists(name):
            return self.overwrite(batch, name)
        target = self.read(name)
        return self.overwrite(upsert_rows(target, batch.select(*target.columns), keys), name)

    # ----- tables in buckets ----------------------------------------------------------------------
    def touched_buckets(self, df: DataFrame, name: str, by: Sequence[str]) -> list[int]:
        """Numbers of the buckets of an existing table that the rows of ``df`` belong to."""
        number = bucket_number(by, self._bucket_count(name))
        return sorted(r[0] for r in df.select(number).distinct().collect())

    def _bucket_count(self, name: str, default: int = 0) -> int:
        steps = self._steps(name)
        return int(steps[0].rpartition("-")[2]) if steps else default

    def dealt(self, df: DataFrame, name: str, by: Sequence[str], buckets: int = 64, rows_per_task: int = 250_000) -> DataFrame:
        """``df`` as its buckets will lie, with the columns ``DEALT``: rows equal in ``by`` meet in one task.

        A task has one bucket or a share of it (several buckets, if they are small). What is then computed among such rows
        can be written to the table without another shuffle.
        """
        buckets, tasks = self._bucket_count(name, buckets), df.count() // rows_per_task + 1
        shares = -(-tasks // buckets)
        number = bucket_number(by, buckets * shares)
        shared = df.withColumns({BUCKET: number % buckets, DEALT[1]: number})
        return shared.repartitionById(buckets * shares if shares > 1 else tasks, DEALT[1])

    def add_to_buckets(self, df: DataFrame, name: str, by: Sequence[str], label: str = "", buckets: int = 64) -> None:
        """Add rows to a table in buckets, all at once, creating it on first use with that number of ``buckets``.

        Rows with a ``label`` (letters and digits) that the table already holds are not added again.
        """
        if not (label and any(step.split("-")[2:] == [label] for step in self._steps(name))):
            self._write_step(df, name, by, "add" + f"-{label}" * bool(label), buckets)

    def capture_contents(self, rows: DataFrame, name: str, columns: Sequence[str], by: Sequence[str], ts: str, hash_col: str = "row_hash_id", label: str = "") -> None:
        """Add the contents (``columns``) that a table in buckets lacks, each with its hash and the ``ts`` that first brought it.

        ``by`` names columns that decide the bucket and the start of the hashed text. Rows are compared only with stored ones
        that are equal in these, and no rows write nothing, unless the table is new. ``label`` is as in :meth:`add_to_buckets`.
        """
        deal, within = lambda some: self.dealt(some, name, by), [*DEALT, *by]
        if not self.exists(name):
            new = first_landed_contents(deal(rows), columns, ts, hash_col, within)
        else:
            groups = written(rows.select(*by).distinct(), f"{name}_groups")
            touched = self.touched_buckets(groups, name, by)
            if not touched:
                return
            stored = null_safe_semi_join(self.read(name, buckets=touched), groups, by)
            new = cdc_new_by_content(rows, stored, columns, ts, hash_col, within, deal)
        self.add_to_buckets(new.select(hash_col, *columns, ts, *DEALT), name, by, label)

    def merge_into_buckets(self, batch: DataFrame, name: str, keys: Sequence[str], by: Sequence[str], buckets: int = 64) -> None:
        """As ``merge_upsert``, but reads and rewrites only the buckets that the batch touches.

        ``by`` names the columns that decide the bucket; they must be among the ``keys``. The batch is computed twice, so it
        should be cheap to read.
        """
        if self._steps(name):
            target = self.read(name, buckets=self.touched_buckets(batch, name, by))
            batch = upsert_rows(target, batch.select(*target.columns), keys)
        self._write_step(batch, name, by, "put", buckets)

    def _write_step(self, df: DataFrame, name: str, by: Sequence[str], kind: str, buckets: int) -> None:
        def next_step(ending: str) -> str:
            begun = self._fs.globStatus(self._Path(f"{self.table_dir(name)}/s*")) or []
            return f"{self.table_dir(name)}/s{max([int(st.getPath().getName()[1:7]) for st in begun], default=0) + 1:06d}-{ending}"

        if not self._steps(name):
            self.spark.createDataFrame([], df.drop(*DEALT).schema).write.parquet(next_step(f"columns-{buckets}"))
        if not set(DEALT) <= set(df.columns):
            # Large buckets are split over tasks and small ones joined, by their measured sizes.
            df = df.withColumn(BUCKET, bucket_number(by, self._bucket_count(name))).hint("rebalance", F.col(BUCKET))
        df.drop(DEALT[1]).write.partitionBy(BUCKET).option("compression", "zstd").parquet(next_step(kind))

    # ----- publishing -----------------------------------------------------------------------------
    def publish_by_name(self, stage: str, name: str, columns: Sequence[str]) -> str:
        """Replace ``name``'s rows with the staged rows, matching columns by name (ignoring case).

        When the staged columns already are ``columns`` in order and one folder holds all staged
        rows (an append to an emptied stage), that folder is renamed into place as the table's next
        version: one metadata operation on file systems with atomic rename, which leaves the stage
        empty. Otherwise the rows are rewritten with their columns matched by name.
        """
        staged = self.read(stage)
        by_lower = {c.lower(): c for c in staged.columns}
        missing = [c for c in columns if c.lower() not in by_lower]
        if missing:
            raise ValueError(f"stage {stage!r} lacks columns {missing}")
        paths = self.current_paths(stage)
        if len(paths) == 2 and self.spark.read.parquet(paths[0]).isEmpty():
            paths = paths[1:]
        if list(staged.columns) == list(columns) and len(paths) == 1 and self._fs.getScheme() in ("file", "hdfs"):
            source = self._Path(paths[0])
            target = self._Path(f"{self.table_dir(name)}/v{self._next_version(name):06d}")
            self._fs.mkdirs(target.getParent())
            if self._fs.rename(source, target):
                return target.toString()
        return self.overwrite(staged.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns]), name)
