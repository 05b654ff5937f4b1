"""Live folders as a stream: every file that is there or appears, by any name.

Spark's own file source skips names that start with ``_`` or ``.`` and never
reads a path twice.  This source lists its folders itself.  It tells a file that
was deleted and created anew from the one before, so both are read, and it
ignores later changes to a file that it has read.

What each listing found is written to a log.  The stream's offsets are numbers
of log entries, so a restarted or replayed batch reads the same files again, and
files that arrived while the stream was stopped are found by the next listing.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SOURCE_NAME = "live_folders"
SCHEMA = (
    "file_id bigint, folder string, file_name string, content binary, landed_at timestamp, modified_at timestamp, source string"
)
# A task reads about so many bytes, or one longer file.
TASK_BYTES = 64 << 20


def _filesystem(path: str):
    """``(filesystem, path in it, whether it is local)`` of a path or URI."""
    from pyarrow.fs import FileSystem, LocalFileSystem

    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    fs, inner = FileSystem.from_uri(path)
    return fs, inner, isinstance(fs, LocalFileSystem)


def list_folder(folder: str) -> dict[str, dict]:
    """The files in a folder by name, hidden ones included; none if it doesn't exist.

    ``version`` differs between a file and one created later under its name.  On a
    local or mounted file system that is the file's number, which stays when the
    file changes; a file moved into place over another has a different one.  (A
    file written in place right after the old one was deleted can be given the old
    number again; it is then new only if a listing came between the two.)  Object
    stores replace whole objects, so there it is the time of writing.
    """
    from pyarrow.fs import FileSelector, FileType

    fs, inner, local = _filesystem(folder)
    found = {}
    for info in fs.get_file_info(FileSelector(inner, allow_not_found=True)):
        if info.type != FileType.File:
            continue
        version = info.mtime_ns
        if local:
            try:
                version = os.stat(info.path).st_ino
            except FileNotFoundError:
                continue
        found[info.base_name] = {"version": version, "size": info.size, "modified": info.mtime_ns}
    return found


class FilesPartition(InputPartition):
    """Files that one task reads."""

    def __init__(self, files: list[dict]):
        self.files = files


class LiveFoldersReader(DataSourceStreamReader):
    """Lists the folders for new files; tasks read them."""

    def __init__(self, options: dict):
        self.folders = json.loads(options["folders"])
        self.log_path = options["log"]
        self.new_only = options.get("new_only", "false") == "true"
        self.present: dict[str, dict[str, int]] | None = None  # versions by folder and name
        self.last = 0

    def _entry(self, number: int) -> dict:
        fs, inner, _ = _filesystem(self.log_path)
        with fs.open_input_stream(f"{inner}/{number:012d}.json") as f:
            return json.loads(f.read())

    def _resume(self) -> None:
        """Bring back what earlier runs have seen."""
        self.present = {}
        names = [n for n in list_folder(self.log_path) if n.endswith(".json")]
        for number in range(1, len(names) + 1):
            self._remember(number, self._entry(number))

    def _remember(self, number: int, entry: dict) -> None:
        for folder, name in entry["gone"]:
            del self.present[folder][name]
        for folder in entry["started"]:
            self.present[folder] = {}
        for file in entry["files"]:
            self.present[file["folder"]][file["name"]] = file["version"]
        self.last = number

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        if self.present is None:
            self._resume()
        files, gone, started = [], [], [f for f in self.folders if f not in self.present]
        for folder in self.folders:
            known, found = self.present.get(folder, {}), list_folder(folder)
            source = "listing" if folder in started else "creation"
            files += [{"folder": folder, "name": n, "source": source, **f} for n, f in sorted(found.items()) if known.get(n) != f["version"]]
            gone += [(folder, name) for name in known if name not in found]
        if files or gone or started:
            entry = {"at": dt.datetime.now(dt.UTC).timestamp(), "files": files, "gone": gone, "started": started}
            fs, inner, _ = _filesystem(self.log_path)
            fs.create_dir(inner)
            # Moved into place, so that a stopped run never leaves half an entry.
            with fs.open_output_stream(f"{inner}/{self.last + 1:012d}.part") as f:
                f.write(json.dumps(entry).encode())
            fs.move(f"{inner}/{self.last + 1:012d}.part", f"{inner}/{self.last + 1:012d}.json")
            self._remember(self.last + 1, entry)
        return {"entry": self.last}

    def partitions(self, start: dict, end: dict) -> list[FilesPartition]:
        tasks, size = [[]], 0
        for number in range(start["entry"] + 1, end["entry"] + 1):
            entry = self._entry(number)
            for place, file in enumerate(entry["files"]):
                if self.new_only and file["source"] == "listing":
                    continue
                if size + file["size"] > TASK_BYTES and tasks[-1]:
                    tasks.append([])
                    size = 0
                tasks[-1].append({**file, "id": number << 32 | place, "at": entry["at"]})
                size += file["size"]
        return [FilesPartition(files) for files in tasks]

    def read(self, partition: FilesPartition) -> Iterator[tuple]:
        for file in partition.files:
            fs, inner, local = _filesystem(file["folder"])
            try:
                with open(f"{inner}/{file['name']}", "rb") if local else fs.open_input_stream(f"{inner}/{file['name']}") as f:
                    # A file replaced since the listing is in the next entry.
                    if local and os.fstat(f.fileno()).st_ino != file["version"]:
                        continue
                    content = f.read()
            except FileNotFoundError:
                continue
            landed, modified = (dt.datetime.fromtimestamp(t, dt.UTC) for t in (file["at"], file["modified"] / 1e9))
            yield file["id"], file["folder"], file["name"], content, landed, modified, file["source"]

    def commit(self, end: dict) -> None:
        """Entries stay in the log: a restart learns from them what was read."""


class LiveFolders(DataSource):
    """The streaming source ``live_folders``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> LiveFoldersReader:
        return LiveFoldersReader(self.options)


def stream_live_folders(spark: SparkSession, folders: list[str], log_path: str, new_only: bool = False) -> DataFrame:
    """Files of ``folders`` as a streaming landed-files frame with a column ``source``.

    The first listing of a folder gives the files with source ``listing``, later
    ones those with source ``creation``.  With ``new_only`` the former are left out.
    ``log_path`` belongs to one stream: use it again to resume, with the same
    checkpoint.  A file deleted before it could be read is skipped.  Move finished
    files into place, so that none is read half written.
    """
    spark.dataSource.register(LiveFolders)
    reader = spark.readStream.format(SOURCE_NAME).option("folders", json.dumps(folders)).option("log", log_path)
    return reader.option("new_only", str(new_only).lower()).load()
