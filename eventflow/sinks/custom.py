"""Handing rows to user code with per-task open and close hooks."""

from __future__ import annotations

import json

from pyarrow import fs


class JsonLinesWriter:
    """A row writer for ``writeStream.foreach``: one JSON-lines file per (partition, epoch).

    ``open`` creates the file of this task and micro-batch, ``process``
    appends a row, ``close`` finishes it.  A replayed epoch rewrites the same
    file, so the folder holds every row once.  ``folder`` is a path or URI on storage that all
    workers share (a mounted folder, ``hdfs:``, ``s3:``, ``gs:``).
    """

    def __init__(self, folder: str):
        self.folder = "file://" + folder[len("file:"):] if folder.startswith("file:/") and not folder.startswith("file://") else folder

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.storage, root = fs.FileSystem.from_uri(self.folder)
        self.storage.create_dir(root)
        self.partition_id, self.epoch_id = partition_id, epoch_id
        self.unfinished, self.final = (f"{root}/{mark}part-{epoch_id}-{partition_id}.jsonl" for mark in (".", ""))
        self.handle = self.storage.open_output_stream(self.unfinished)
        return True

    def process(self, row) -> None:
        record = row.asDict()
        record.update(partition_id=self.partition_id, epoch_id=self.epoch_id)
        self.handle.write((json.dumps(record, ensure_ascii=False, default=str) + "\n").encode())

    def close(self, error) -> None:
        self.handle.close()
        if error is None:
            self.storage.move(self.unfinished, self.final)


def custom_sink(stream, writer, checkpoint: str, output_mode: str = "update"):
    """Start a stream that hands every output row to ``writer`` (open/process/close)."""
    return (
        stream.writeStream.outputMode(output_mode)
        .foreach(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
