"""File utilities for any file system supported by the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM to fetch a listing of any size in a single Py4J call.
        jvm = self._spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def signature(self) -> str:
        """Return a fingerprint that changes when files here are added, removed or rewritten.

        It covers each file's path, size and modification time. Spark lists directories without
        reading file contents.
        """
        status = self._system.getFileStatus(self._path)
        if status.isFile():
            return f"{self.uri()}:{status.getLen()}:{status.getModificationTime()}"
        files = self._spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def copy_to(self, target: SharedPath, overwrite: bool = False) -> None:
        """Copy this file; unless ``overwrite`` is set, the target must not exist yet."""
        delete_source = False
        copy_args = self._system, self._path, target._system, target._path
        getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, delete_source, overwrite, self._system.getConf()
        )

    def rename(self, target: SharedPath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.location} to {target.location}")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file to a temporary path and rename it, so it is never seen incomplete."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"Could not create {self.location}")
