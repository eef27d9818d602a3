"""Output folders, text sinks and atomic publication on the cluster file system.

Paths are handled through Hadoop's ``FileSystem`` of the running session, so
the same code works on HDFS, object stores and local disks.  Jobs write only
into folders they are given or into fresh folders under the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster names
shared storage.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlog.sources.saved_counts import INTEGER_TEXT


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail before any work if an output folder or file already exists."""
    for path in paths:
        if path_exists(spark, path):
            raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(jpath))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, in one listing call."""
    fs, jpath = _hadoop(spark, pattern)
    found = fs.globStatus(jpath)
    return [] if found is None else sorted(str(st.getPath().toString()) for st in found)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Every file below ``path`` (recursively), from one streaming listing."""
    fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def total_bytes(spark: SparkSession, paths: Sequence[str] | str) -> int:
    """Size of all files under ``paths``, which may hold glob patterns."""
    total = 0
    for pattern in [paths] if isinstance(paths, str) else paths:
        for path in glob_paths(spark, pattern):
            fs, jpath = _hadoop(spark, path)
            total += fs.getContentSummary(jpath).getLength()
    return total


def rename_all(spark: SparkSession, moves: list[tuple[str, str]], threads: int = 32) -> None:
    """Rename many files concurrently (metadata operations only)."""
    with ThreadPoolExecutor(max_workers=threads) as pool:
        for _ in pool.map(lambda m: rename(spark, *m), moves):
            pass


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Atomic rename on file systems that support it (HDFS, local)."""
    fs, jsrc = _hadoop(spark, src)
    _, jdst = _hadoop(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(jsrc, jdst):
        raise OSError(f"could not rename {src} to {dst}")


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file; fails if it exists (used as a commit marker)."""
    fs, jpath = _hadoop(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created earlier in the same run."""
    fs, jpath = _hadoop(spark, path)
    fs.delete(jpath, True)


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local-mode session without one gets a private temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="visitlog-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under :func:`work_root` for one job run."""
    return f"{work_root(spark)}/visitlog/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan
    only once (an eager checkpoint of an unpersisted plan computes it twice),
    and the result survives the loss of any executor.  :func:`source_path`
    gives the folder back, for removal once nothing reads it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def source_path(df: DataFrame) -> str:
    """The folder a DataFrame made by :func:`materialize` reads."""
    files = df.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else ""


def stage_count_text(counts: DataFrame, staging: str, files: int | None = None) -> str:
    """Write a count table as ``key<TAB>n`` text into ``staging``, split by tab-holding keys.

    Rows go to ``staging/_tab=false`` or ``staging/_tab=true``; with ``files``
    the table is hash-sharded into at most that many files, each sorted by
    key bytes.  If any key holds a tab the staging folder is removed and
    ``ValueError`` is raised.  Returns the folder holding the clean text.
    """
    spark = counts.sparkSession
    flagged = counts.select("key", "n", F.col("key").contains("\t").alias("_tab"))
    if files is not None:
        flagged = flagged.repartition(files, "key").sortWithinPartitions("_tab", "key")
    text = flagged.select(F.concat_ws("\t", F.col("key"), F.col("n").cast("string")).alias("value"), "_tab")
    text.write.partitionBy("_tab").option("lineSep", "\n").text(staging)
    if path_exists(spark, f"{staging}/_tab=true"):
        delete_own(spark, staging)
        raise ValueError("a key holds a tab; nothing written")
    return f"{staging}/_tab=false"


def same_file_system(spark: SparkSession, a: str, b: str) -> bool:
    fs_a, _ = _hadoop(spark, a)
    fs_b, _ = _hadoop(spark, b)
    return str(fs_a.getUri().toString()) == str(fs_b.getUri().toString())


def publish_staged(spark: SparkSession, clean: str, target: str) -> None:
    """Move staged text into ``target``, or create it empty.

    On the same file system this is one rename (metadata only).  Across file
    systems the staged files are copied by Spark: each small staged file is
    read as one partition, so line order within every file is kept.
    """
    staging = clean.rsplit("/", 1)[0]
    if not path_exists(spark, clean):
        spark.createDataFrame([], "value string").write.text(target)
    elif same_file_system(spark, clean, target):
        rename(spark, clean, target)
    else:
        spark.read.option("lineSep", "\n").text(clean).write.option("lineSep", "\n").text(target)
    delete_own(spark, staging)


def write_key_count_text(
    counts: DataFrame, path: str, files: int | None = None, sort_by_key: bool = False, checked: bool = False
) -> None:
    """Store a count table as unquoted ``key<TAB>n`` lines.

    With ``files`` the table is hash-sharded into at most that many files; with
    ``sort_by_key`` each file is sorted by key bytes.  A key holding a tab
    would make the stored text ambiguous, so the write is refused (nothing is
    written) when one exists; ``checked`` skips that test for rows already
    checked.  An existing ``path`` is an error.
    """
    if not checked and counts.where(F.col("key").contains("\t")).limit(1).count() > 0:
        raise ValueError("a key holds a tab; refusing to write " + path)
    out = counts
    if files is not None:
        out = out.repartition(files, "key")
    if sort_by_key:
        out = out.sortWithinPartitions("key")
    out.select(F.concat_ws("\t", F.col("key"), F.col("n").cast("string")).alias("value")).write.option(
        "lineSep", "\n"
    ).text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ``key<TAB>count`` table strictly: ``key, n``.

    Every line must hold exactly one tab followed by an optional ``-`` and
    decimal digits fitting 64 bits; the first damaged line raises
    ``ValueError``.  Keys are kept as stored (possibly empty).
    """
    value = F.col("value")
    tabs = F.octet_length(value) - F.octet_length(F.replace(value, F.lit("\t"), F.lit("")))
    count_text = F.substring_index(value, "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(path)
    parsed = lines.select(
        F.substring_index(value, "\t", 1).alias("key"),
        F.when((tabs == 1) & count_text.rlike(INTEGER_TEXT), count_text.try_cast("bigint")).alias("n"),
        value,
    )
    bad = parsed.where(F.col("n").isNull()).select("value").limit(1).collect()
    if bad:
        raise ValueError(f"damaged count line in {path}: {bad[0].value!r}")
    return parsed.select("key", "n")


def read_key_count_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back a count table written by :func:`write_key_count_text`: ``key, n``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.substring_index("value", "\t", -1).cast("bigint").alias("n"),
    )
