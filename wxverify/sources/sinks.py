"""Writers: append-only history, per-day partition replacement and the keyed score upsert.

Plain Parquet has no transactions, so every replacement is staged: the new
content is written completely to a fresh folder first, and only then copied
over the live partitions with dynamic partition overwrite.  A failure before
that point leaves the live table untouched; a replay writes the same content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxverify.schemas import SCORE_KEY, SCORES
from wxverify.session import scratch_path

#: Every replaced row is written twice, so smaller files are worth more than the time to compress them.
COMPRESSION = "zstd"

#: Files that one task holds open at a time, and the most bytes of rows that each of them keeps in memory.
OPEN_FILES, ROW_GROUP_BYTES = 64, 16 << 20
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p)


def in_ranges(df: DataFrame, *cols: str) -> DataFrame:
    """``df`` dealt out in sorted ranges of ``cols``.

    A large date is then written by many tasks, each a range of its rows, and
    small dates share one; files stay few and well ordered.
    """
    return df.repartitionByRange(*cols).sortWithinPartitions(*cols)


def replace_partitions(df: DataFrame, path: str, partition_col: str, sort_cols: tuple[str, ...] = ()) -> None:
    """Replace exactly the partitions present in ``df``; others stay.

    Writes nothing for an empty result (the caller decides whether that is an
    error).  Without ``sort_cols`` each task writes its rows as they come, with
    a file for every partition it meets.  So a large table is neither shuffled
    nor sorted; tables of many small partitions are better put in order.
    """
    if sort_cols:
        return _overwrite(in_ranges(df, partition_col, *sort_cols), path, partition_col)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING, None)
    conf.set(OPEN_FILES_SETTING, OPEN_FILES)
    try:
        _overwrite(df, path, partition_col, {"parquet.block.size": ROW_GROUP_BYTES})
    finally:
        conf.unset(OPEN_FILES_SETTING) if before is None else conf.set(OPEN_FILES_SETTING, before)


def _overwrite(df: DataFrame, path: str, partition_col: str, options: dict[str, int] | None = None) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
    writer.options(**(options or {})).partitionBy(partition_col).parquet(path)


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written completely to a fresh shared folder, and read from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_replace_partitions(
    df: DataFrame, path: str, partition_col: str, sort_cols: tuple[str, ...] = ()
) -> int:
    """Write ``df`` to a staging folder first, then replace its partitions in ``path``.

    Returns the number of staged rows; with none, nothing is replaced.
    """
    staged = stage(df)
    n = staged.count()
    if n:
        replace_partitions(staged, path, partition_col, sort_cols)
    return n


def replace_keys(new: DataFrame, path: str, partition_col: str, key: tuple[str, ...]) -> None:
    """Put ``new`` into the table at ``path`` in place of all stored rows that share a ``key`` with it.

    A key may have many rows, such as a snapshot with its target hours.  Only partitions that ``new`` touches are read
    and rewritten, from a completed staged copy, so a replay after a failure gives the same table.
    """
    spark = new.sparkSession
    new = stage(new, "replacing-rows")
    if path_exists(spark, path):
        # The rows of one run lie in few partitions; a literal list prunes the stored table to them.
        touched = [r[0] for r in new.select(partition_col).distinct().collect()]
        stored = spark.read.schema(new.schema).parquet(path).where(F.col(partition_col).isin(touched))
        # Once the keys are stored, Spark knows their size. It copies them to all tasks if they are few, and stored rows stay where they are.
        keys = stage(new.select(*key).distinct(), "replaced-keys")
        new = stage(stored.join(keys, list(key), "left_anti").select(new.columns).unionByName(new), "replaced-rows")
    replace_partitions(new, path, partition_col)


def not_stored(new: DataFrame, stored: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """The rows of ``new`` whose ``key`` no row of ``stored`` has.

    Both sides are put in order and merged.  Sorted keys take little room in a file but a lot in memory, so Spark would
    take a large ``stored`` for a small one, and send it through the driver to all tasks.
    """
    return new.join(stored.select(*key).hint("merge"), list(key), "left_anti")


def append_partitions(df: DataFrame, path: str, partition_col: str, sort_cols: tuple[str, ...] = ()) -> None:
    """Append rows, partitioned by ``partition_col`` (never rewrites existing files)."""
    out = in_ranges(df, partition_col, *sort_cols)
    out.write.mode("append").option("compression", COMPRESSION).partitionBy(partition_col).parquet(path)


def merge_scores(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Keyed merge: every new row, plus every stored row whose key no new row has.

    A stored key present twice stays twice; keys a re-score no longer yields
    stay.  Merging again with the same new rows gives the same table.  Both
    inputs are read once: their union is grouped by score key (a handful of
    rows per key) and stored rows are dropped where their key has a new row.
    """
    cols = [f.name for f in SCORES.fields]
    both = stored.select(*cols, F.lit(False).alias("_new")).unionByName(new.select(*cols, F.lit(True).alias("_new")))
    key_has_new = F.max(F.col("_new").cast("int")).over(Window.partitionBy(*SCORE_KEY))
    return both.withColumn("_key_new", key_has_new).filter(F.col("_new") | (F.col("_key_new") == 0)).select(*cols)


def read_partitions(spark: SparkSession, path: str, schema: StructType, partition_col: str, values: list[str]) -> DataFrame:
    """Rows of the table at ``path`` in the partitions of ``values``; no other folder is listed."""
    folders = [f for f in (f"{path}/{partition_col}={v}" for v in values) if path_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """The stored score table, typed and empty when nothing was scored yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCORES)
    return spark.read.schema(SCORES).parquet(path).select(*[f.name for f in SCORES.fields])


def upsert_scores(spark: SparkSession, path: str, new: DataFrame) -> int:
    """Merge ``new`` into the score table at ``path`` (partitioned by ``asos_date``).

    Only the dates ``new`` touches are rewritten, from a completed staged
    copy.  Empty input is a no-op.  Returns the rows written.
    """
    # The new rows are computed once into a staged copy; the dates they touch are few (one per
    # scored day), so only their folders are read.
    new = stage(new.select(*[f.name for f in SCORES.fields]), "new-scores")
    touched = [r.asos_date for r in new.select("asos_date").distinct().collect()]
    if not touched:
        return 0
    merged = merge_scores(read_partitions(spark, path, SCORES, "asos_date", touched), new)
    return staged_replace_partitions(merged, path, "asos_date", ("zone", "source", "bucket"))
