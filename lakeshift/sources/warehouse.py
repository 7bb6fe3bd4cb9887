"""A connector to warehouse tables that a load replaces whole or not at all.

A table is a folder with a subfolder of Parquet files for each load, and a list of the files that
count. A load writes its files first and then, in one step, the new list; readers follow the list
alone. A load that fails deletes the subfolder it made, and a task that runs twice leaves a file
that no list names.

    spark.dataSource.register(WarehouseSource)
    df.write.format("warehouse").mode("overwrite").option("table", "sales").save(folder)
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from lakeshift.functions.stores import store_of

CURRENT = "current.json"


@dataclass
class Written(WriterCommitMessage):
    """The files that one task wrote."""

    files: list[str] = field(default_factory=list)


def _read(store, path: str) -> dict:
    from pyarrow import fs

    if store.get_file_info(f"{path}/{CURRENT}").type != fs.FileType.File:
        return {"schema": None, "files": []}
    with store.open_input_stream(f"{path}/{CURRENT}") as listed:
        return json.loads(listed.readall())


class WarehouseWriter(DataSourceArrowWriter):
    """Writes each task's rows to a file of its own; see the module."""

    def __init__(self, folder: str, schema: StructType, overwrite: bool):
        self.folder, self.schema, self.overwrite, self.load = folder, schema.json(), overwrite, f"load-{uuid.uuid4().hex}"
        store, path = store_of(folder)
        store.create_dir(f"{path}/{self.load}", recursive=True)

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        (store, path), name, writer = store_of(self.folder), f"{self.load}/{uuid.uuid4().hex}.parquet", None
        for batch in batches:
            if writer is None:
                writer = pq.ParquetWriter(f"{path}/{name}", batch.schema, filesystem=store)
            writer.write_batch(batch)
        if writer:
            writer.close()
        return Written([name] if writer else [])

    def commit(self, messages: list[Written | None]) -> None:
        store, path = store_of(self.folder)
        kept = [] if self.overwrite else _read(store, path)["files"]
        files = kept + [name for message in messages if message for name in message.files]
        new = f"{path}/{self.load}.json"
        with store.open_output_stream(new) as out:
            out.write(json.dumps({"schema": self.schema, "files": files}).encode())
        store.move(new, f"{path}/{CURRENT}")

    def abort(self, messages: list[Written | None]) -> None:
        store, path = store_of(self.folder)
        store.delete_dir(f"{path}/{self.load}")


@dataclass
class File(InputPartition):
    name: str


class WarehouseReader(DataSourceReader):
    """Reads the files of the last load that was completed, one task for each."""

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.columns = folder, schema.names

    def partitions(self) -> list[File]:
        return [File(name) for name in _read(*store_of(self.folder))["files"]] or [File("")]

    def read(self, partition: File) -> Iterator[pa.RecordBatch]:
        if partition.name:
            store, path = store_of(self.folder)
            yield from pq.ParquetFile(store.open_input_file(f"{path}/{partition.name}")).iter_batches(columns=self.columns)


class WarehouseSource(DataSource):
    """Format ``warehouse``: option ``table`` names a table below the path given."""

    @classmethod
    def name(cls) -> str:
        return "warehouse"

    def _folder(self) -> str:
        return f"{self.options['path'].rstrip('/')}/{self.options['table']}"

    def schema(self) -> StructType:
        found = _read(*store_of(self._folder()))["schema"]
        if found is None:
            raise ValueError(f"no load of {self._folder()} has been completed")
        return StructType.fromJson(json.loads(found))

    def reader(self, schema: StructType) -> WarehouseReader:
        return WarehouseReader(self._folder(), schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarehouseWriter:
        return WarehouseWriter(self._folder(), schema, overwrite)
