"""Small numbered files by which runs on different machines agree.

A folder holds one file for each entry, named by rising numbers.  An entry is made
by creating its file, which fails if another run has just taken the number.  So
the highest complete entry always holds, and none is ever changed.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def last_entry(spark: SparkSession, folder: str) -> tuple[int, str]:
    """Number and text of the newest complete entry; 0 and an empty text if there is none."""
    path, files = _file_system(spark, folder)
    if not files.exists(path):
        return 0, ""
    names = sorted((int(f.getPath().getName()) for f in files.listStatus(path) if f.getPath().getName().isdigit()), reverse=True)
    for number in names:
        stream = files.open(_file_system(spark, f"{folder}/{number:08d}")[0])
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        # A run that stopped while writing leaves no closing line end.
        if text.endswith("\n"):
            return number, text[:-1]
    return 0, ""


def add_entry(spark: SparkSession, folder: str, number: int, text: str) -> bool:
    """Write entry ``number``; False if it is there already."""
    path, files = _file_system(spark, f"{folder}/{number:08d}")
    files.mkdirs(path.getParent())
    if files.getUri().getScheme() == "file":
        # Hadoop's local file system checks and creates in two steps.
        try:
            with open(path.toUri().getPath(), "x", encoding="utf-8") as file:
                file.write(text + "\n")
        except FileExistsError:
            return False
        return True
    try:
        stream = files.create(path, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    stream.write(bytearray(text.encode() + b"\n"))
    stream.close()
    return True
