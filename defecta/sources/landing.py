"""The price drop folder: listing, pending files and the newest one."""

from __future__ import annotations

import datetime as dt
import fnmatch
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from defecta import schemas
from defecta.config import DEFAULT_CONFIG, MartConfig
from defecta.functions.columns import date_lit, file_name
from defecta.sources import sinks

FILE_KEY = ["path", "modificationTime", "length"]
# Spark lists files as file:/..., hdfs://host/...; a folder may be given with or without it.
_STORE = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _hidden_files(spark: SparkSession, folder: str, glob: str) -> list[tuple]:
    """Files whose names start with '_' or '.', which Spark's own listing leaves out, with their bytes.

    Such names are rare among people's files, so the driver reads them.
    """
    fs, root = sinks._fs_path(spark, folder)
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isFile() and name[0] in "_." and fnmatch.fnmatchcase(name, glob):
            stream = fs.open(status.getPath())
            try:
                content = bytes(stream.readAllBytes())
            finally:
                stream.close()
            changed = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            found.append((status.getPath().toString(), changed, status.getLen(), content))
    return found


def landing_scan(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List a folder (no recursion) as ``path, modificationTime, length, content``.

    A missing or empty folder gives no rows, meaning "nothing to load".
    Zero-length files may not be listed. ``content`` is read only for the
    rows a later step selects.
    """
    try:
        df = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "false").load(folder))
        df.schema  # resolving the relation lists the folder and raises when it is missing
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schemas.LANDING_FILES)
        raise
    listed = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.LANDING_FILES.fields])
    hidden = _hidden_files(spark, folder, glob)
    return listed.unionByName(spark.createDataFrame(hidden, schemas.LANDING_FILES)) if hidden else listed


def pending_workbooks(files: DataFrame, ledger: DataFrame | None, run_date: dt.date,
                      cfg: MartConfig = DEFAULT_CONFIG) -> DataFrame:
    """Workbooks a run for ``run_date`` may load.

    A file is pending when it lies directly in the landing folder, its name
    ends in the workbook suffix exactly (case-sensitive) and is not an
    editor lock file, it is not empty, and the ledger has not recorded the
    same (path, modificationTime, length) under another run date. Ledger
    rows of ``run_date`` itself do not count, so a rerun picks the same file.
    """
    folder = re.sub(_STORE, "", cfg.landing_folder).rstrip("/") + "/"
    name = file_name(F.col("path"))
    place = F.regexp_replace("path", _STORE, "")
    direct = place.startswith(folder) & ~F.substr(place, F.lit(len(folder) + 1)).contains("/")
    candidates = files.where(direct & name.endswith(cfg.workbook_suffix)
                             & ~name.startswith(cfg.lock_prefix) & (F.col("length") > 0))
    candidates = candidates.select(*FILE_KEY)
    if ledger is None:
        return candidates
    done = ledger.where(F.col("run_date") != date_lit(run_date)).select(*FILE_KEY).distinct()
    return candidates.join(done, FILE_KEY, "left_anti")


def latest_file(pending: DataFrame, count: int = 1) -> DataFrame:
    """The newest pending file, or the ``count`` newest; a tie goes to the greatest path. No row when none is pending."""
    return pending.orderBy(F.desc("modificationTime"), F.desc("path")).limit(count)


def file_content(files: DataFrame, chosen: DataFrame) -> DataFrame:
    """The listing rows (bytes included) of the chosen files."""
    return files.join(chosen.select(*FILE_KEY), FILE_KEY, "left_semi")
