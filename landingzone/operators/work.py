"""Working storage shared by the jobs.

Staging copies, landing folders and stream checkpoints live under the
checkpoint folder the cluster names in ``spark.checkpoint.dir``: it is shared
by every executor and survives the loss of any one of them.  When a session
names none, the jobs fall back to a folder inside the session's warehouse
directory, which is shared storage as well.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_UNSAFE = re.compile(r"[^A-Za-z0-9_.=-]+")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, stable across applications.

    Spark puts RDD checkpoints in a new sub-folder per application; the jobs
    need paths that a later run finds again (load manifests, stream state),
    so they use the configured folder itself.  When only a runtime
    ``setCheckpointDir`` was made, its parent is that folder; when nothing is
    set, a folder inside the warehouse directory is used and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Spark Connect) sessions expose no SparkContext; use the settings.
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if context is not None:
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A stable path under the checkpoint folder for the given name parts.

    Paths are kept apart per warehouse, since the same table name in two
    warehouses names two tables.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    space = "wh_" + hashlib.sha1(warehouse.encode()).hexdigest()[:10]
    safe = [_UNSAFE.sub("_", p) for p in parts if p]
    return "/".join([checkpoint_root(spark), "landingzone", space, *safe])


def _file_system(spark: SparkSession, path: str):
    """The file system that a path names, and the path as that system takes it."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), jvm_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that its path names."""
    files, jvm_path = _file_system(spark, path)
    return files.exists(jvm_path)


def read_note(spark: SparkSession, path: str) -> str | None:
    """The text of a small file written by :func:`write_note`; None if there is none, or if another run removes it meanwhile."""
    files, jvm_path = _file_system(spark, path)
    try:
        stream = files.open(jvm_path)
    except Py4JJavaError as error:
        if not is_instance_of(spark.sparkContext._gateway, error.java_exception, "java.io.FileNotFoundException"):
            raise
        return None
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file. It appears under its name only when it is complete."""
    files, jvm_path = _file_system(spark, path)
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(path + ".unfinished")
    stream = files.create(unfinished, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not files.rename(unfinished, jvm_path):
        raise OSError(f"{path} can't be written")


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, jvm_path = _file_system(spark, folder)
    return [found.getPath().getName() for found in files.listStatus(jvm_path)] if files.exists(jvm_path) else []


@contextmanager
def claim(spark: SparkSession, folder: str, taken: Callable[[], set[int]]) -> Iterator[int]:
    """A number that is not ``taken`` and that no other run claims in ``folder`` meanwhile.

    Runs that claim the same number see each other's claims; each then tries another. A run that is killed leaves its claim,
    so its number isn't used again.
    """
    owner, start = uuid.uuid4().hex, 0

    def unavailable() -> set[int]:
        # Claims are read first: a run that ends in between has taken its number by then.
        claimed = {int(name.split("-")[0]) for name in file_names(spark, folder) if owner not in name and name[0].isdigit()}
        return claimed | taken()

    while True:
        used = unavailable()
        number = next(k for k in itertools.count(start) if k not in used)
        mine = f"{folder}/{number}-{owner}"
        write_note(spark, mine, "")
        try:
            if number not in unavailable():
                yield number
                return
        finally:
            files, jvm_path = _file_system(spark, mine)
            files.delete(jvm_path, False)
        start = random.randrange(8)


def move_data_files(spark: SparkSession, source: str, target: str, prefix: str, flat: bool = False) -> None:
    """Move all data files below ``source`` to the same folders below ``target``; ``prefix`` leads their names there.

    With ``flat`` all go into ``target`` itself, and a digest of the folder they were in keeps their names apart.
    Nothing is copied or rewritten. A call that stopped on the way is finished by the next one: it moves what is left.
    """
    files, root = _file_system(spark, source)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    start = len(files.makeQualified(root).toString()) + 1
    found, listed = [], files.listFiles(root, True)
    while listed.hasNext():
        found.append(listed.next().getPath())
    made = set()

    def move(path) -> None:
        folder, _, name = files.makeQualified(path).toString()[start:].rpartition("/")
        if name.startswith(("_", ".")):
            return
        if flat:
            folder, name = "", f"{hashlib.sha1(folder.encode()).hexdigest()[:16]}-{name}"
        to = new_path("/".join(part for part in (target, folder, f"{prefix}-{name}") if part))
        if folder not in made:
            files.mkdirs(to.getParent())
            made.add(folder)
        if not files.rename(path, to):
            raise OSError(f"{path.toString()} can't be moved to {to.toString()}")

    # A storage answers many requests at a time, and there may be a file for each of many thousand uploads.
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(move, found))
