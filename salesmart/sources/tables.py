"""Reading and writing layer tables.

Tables are addressed by path (any Hadoop filesystem URI).  Writes replace the
whole table; Spark's commit protocol publishes a write only when every task
has succeeded, so a failed write never leaves a half-written table behind.
Gold tables default to Parquet; any format Spark can load (Delta, when its
package is on the classpath) can be passed instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# What follows a table's path in the names of its next version while it is written, and of its last one.
STAGED, SUPERSEDED = ".staged-", ".superseded-"

# Most bytes of a file that one task reads, unless the session says otherwise.
SPLIT_BYTES = "16m"
# Bytes of a table for each part that shuffles start with; Spark joins small neighbours.
PART_BYTES = 4 << 20


class SchemaMismatchError(ValueError):
    """An overwrite would change the stored schema of a table."""


class SelfOverwriteError(ValueError):
    """A write would replace a table that the same plan is still reading."""


def table_path(data_dir: str, name: str) -> str:
    """Path of a landed table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def keep_tasks_small(spark: SparkSession, path: str) -> None:
    """Keep what one task holds from growing with the table at ``path``.

    Invoice lines compress to a few bytes each.  Spark's usual split has some
    twenty million of them, and a task that groups whole lines holds them all.
    So a task reads :data:`SPLIT_BYTES` at most, unless the session has its own limit.
    A task that merges such groups holds one part of a shuffle, so shuffles
    start with more parts if the table needs more than the session has; a table of
    a few megabytes changes nothing.
    """
    if spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    parts = _stored_bytes(spark, path) // PART_BYTES
    if parts > int(spark.conf.get(initial, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(initial, str(parts))


def _stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files at ``path``, which may be a pattern."""
    folder, files = _folder(spark, path)
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(folder) or [])


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from a folder of Parquet tables."""
    path = table_path(data_dir, name)
    keep_tasks_small(spark, path)
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header line.

    With a schema the files are read once; without one Spark infers the types,
    which costs an extra pass over the data.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path)


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Current contents of a table written by :func:`overwrite_table` or :func:`replace_table`."""
    if format != "delta":
        table_exists(spark, path)
    keep_tasks_small(spark, path)
    return spark.read.load(path, format=format)


def _folder(spark: SparkSession, path: str):
    """The folder at ``path`` and the filesystem it is on."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``, after finishing a replacement of it that was stopped."""
    folder, files = _folder(spark, path)
    return files.exists(folder) or _resumed(spark, path)


def _resumed(spark: SparkSession, path: str) -> bool:
    """Finish a replacement that was stopped after the old table had moved away; whether there was one."""
    folder, files = _folder(spark, path)
    if any(c in path for c in "*?[{"):
        return False
    for old in files.globStatus(folder.suffix(f"{SUPERSEDED}*")) or []:
        staged = folder.suffix(STAGED + old.getPath().getName().rpartition(SUPERSEDED)[2])
        if files.exists(staged):
            return files.rename(staged, folder)
    return False


def _plan_root_paths(df: DataFrame) -> list[str]:
    """Root folders of the file tables a plan reads (one entry per table, not per file)."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    roots = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            continue
        relation = leaf.relation()
        if relation.getClass().getSimpleName() != "HadoopFsRelation":
            continue
        paths = relation.location().rootPaths()
        roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if ":" in path.split("/", 1)[0] else path.lstrip("/")


def _guard_self_overwrite(df: DataFrame, path: str) -> None:
    target = _strip_scheme(path).rstrip("/")
    for root in _plan_root_paths(df):
        source = _strip_scheme(root).rstrip("/")
        if source == target or source.startswith(target + "/") or target.startswith(source + "/"):
            raise SelfOverwriteError(f"refusing to overwrite {path}: the plan reads {root}")


def _replace(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Write ``df`` in place of what ``path`` holds, which stays as it was if ``df`` fails.

    The rows are written once, beside the table.  Then the old table is renamed
    to ``<path>.superseded-<id>`` and the new one takes its place.  Readers of
    this module finish a replacement that was stopped between the two, so there
    is always a whole table.  Superseded tables are left for the operator to
    remove.  Delta tables do all this by themselves.
    """
    spark = df.sparkSession
    if format == "delta":
        df.write.format(format).mode("overwrite").option("overwriteSchema", "true").save(path)
    elif not table_exists(spark, path):
        df.write.format(format).save(path)
    else:
        run = uuid.uuid4().hex[:12]
        folder, files = _folder(spark, path)
        df.write.format(format).save(f"{path.rstrip('/')}{STAGED}{run}")
        for source, target in ((folder, folder.suffix(SUPERSEDED + run)), (folder.suffix(STAGED + run), folder)):
            if not files.rename(source, target):
                raise OSError(f"could not rename {source.toString()} to {target.toString()}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with the rows of ``df``."""
    _guard_self_overwrite(df, path)
    _replace(df, path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the rows of a table, keeping its stored schema.

    When the table exists, ``df`` must have the stored columns and types; new
    or retyped columns raise :class:`SchemaMismatchError` and the table stays
    as it was.  Stored columns missing from ``df`` are written as NULL.
    """
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.load(path, format=format).schema
        have = {f.name.lower(): f for f in df.schema.fields}
        want = {f.name.lower(): f for f in stored.fields}
        extra = sorted(set(have) - set(want))
        changed = sorted(
            n for n in set(have) & set(want)
            if have[n].dataType.simpleString() != want[n].dataType.simpleString()
        )
        if extra or changed:
            raise SchemaMismatchError(
                f"overwrite of {path} would change its schema: new columns {extra}, changed types {changed}"
            )
        df = df.select(
            *[
                (F.col(have[f.name.lower()].name) if f.name.lower() in have else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in stored.fields
            ]
        )
    _guard_self_overwrite(df, path)
    _replace(df, path, format)


def replace_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace both the rows and the schema of a table."""
    _guard_self_overwrite(df, path)
    _replace(df, path, format)


def write_sample(df: DataFrame, path: str, n: int = 10, order_by: list[str] | None = None) -> None:
    """Write ``n`` rows of ``df`` as a small marker table.

    Without ``order_by`` the first ``n`` rows found are taken, which as a rule
    reads one split; with it the first ``n`` in that order, which makes the
    marker repeatable.
    """
    sample = df.orderBy(*order_by).limit(n) if order_by else df.sparkSession.createDataFrame(df.take(n), df.schema)
    write_parquet(sample, path)


def work_root(spark: SparkSession) -> str:
    """The shared folder that the session names for checkpoints.

    Jobs that publish tables on behalf of a report write under it, so every
    executor sees them.  A local-mode session without one gets a fresh
    temporary folder (its only machine is the driver); on a cluster the
    setting is required.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="salesmart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/salesmart/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint_dir(spark: SparkSession) -> str | None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return spark.conf.get("spark.checkpoint.dir", None)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the session's checkpoint folder and cut its lineage.

    Used before a result is read several times (a fit, then scoring): the
    plan above runs once, and a lost executor re-reads the checkpoint files
    instead of recomputing the whole chain.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(work_root(spark))
    return df.checkpoint(eager=True)
