"""Token ids in flat binary files that training jobs memory-map.

A dataset is a folder. Each partition of the documents, in ascending order of their keys, gives three files without any header:
``tokens`` (unsigned 16-bit ids, or 32-bit ones for larger vocabularies), ``offsets`` (for each document the 64-bit
number of tokens up to its end) and ``keys`` (64-bit, the lowest number standing for null). The Parquet table
``files`` names them and says how many documents and tokens lie before each partition. Numbers are little-endian.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from ratewise.llm.bpe_transducer import load_transducer
from ratewise.llm.storage import saved
from ratewise.llm.text_buffer import slices
from ratewise.llm.token_counts import word_tokenizer
from ratewise.session import new_work_dir

NULL_KEY = np.iinfo(np.int64).min


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, key: str = "doc_id", text: str = "text") -> None:
    """Encode each text, close it with ``end_id`` and write all ids to a new dataset in ``folder``, which all executors share.

    Keys are integers; null ones come first, and rows with the same key lie side by side. Null and empty texts have
    the end id alone. Without rows there are no files but an empty table ``files``. A task that is repeated writes new files, and only those of the attempt
    that succeeded are named in the table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, name, files = load_transducer(tokenizer), uuid.uuid4().hex, []
        kind = "<u2" if len(transducer.lengths) <= 1 << 16 else "<u4"
        documents = tokens = 0
        for batch in batches:
            for first, texts in slices(batch.column(1), 1 << 20):
                if not files:
                    system, path = fs.FileSystem.from_uri(folder)
                    system.create_dir(path, recursive=True)
                    files = [system.open_output_stream(f"{path}/{name}.{part}") for part in ("tokens", "offsets", "keys")]
                ids = [np.append(found, end_id) for found in transducer.encode(texts)]
                ends = tokens + np.cumsum([len(x) for x in ids])
                keys = batch.column(0).slice(first, len(texts)).fill_null(int(NULL_KEY))
                for file, values in zip(files, (np.concatenate(ids).astype(kind), ends.astype("<i8"), keys.to_numpy().astype("<i8"))):
                    file.write(values.tobytes())
                documents, tokens = documents + len(texts), int(ends[-1])
        for file in files:
            file.close()
        if documents:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist([dict(part=part, name=name, kind=kind, documents=documents, tokens=tokens)])

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    written = saved(ordered.mapInArrow(write, "part long, name string, kind string, documents long, tokens long"), "written_files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    written.select("*", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("documents", "tokens"))) \
        .write.parquet(f"{folder}/files")


def _open(folder: str, name: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped to memory where the folder is mounted, else read."""
    system, path = fs.FileSystem.from_uri(folder)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", kind, "r")
    with system.open_input_file(f"{path}/{name}") as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str, rows_per_batch: int = 2000) -> DataFrame:
    """``key``, ``start`` (tokens of all documents before it) and ``token_ids`` (32-bit, as binary) of every document of a dataset."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                tokens, ends, keys = (_open(folder, f"{file['name']}.{part}", kind)
                                      for part, kind in (("tokens", file["kind"]), ("offsets", "<i8"), ("keys", "<i8")))
                for first in range(0, len(keys), rows_per_batch):
                    own = np.asarray(keys[first:first + rows_per_batch])
                    bounds = np.append(ends[first - 1] if first else 0, ends[first:first + len(own)])
                    ids = tokens[bounds[0]:bounds[-1]].astype("<u4").tobytes()
                    places = (4 * (bounds - bounds[0])).tolist()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NULL_KEY), pa.array(bounds[:-1] + file["tokens_before"]),
                         pa.array([ids[a:b] for a, b in zip(places, places[1:])], pa.binary())], ["key", "start", "token_ids"])

    files = spark.read.parquet(f"{folder}/files")
    # as many partitions as files, so that each can be read by a task of its own
    return files.select("name", "kind", "tokens_before").repartition(max(1, files.count())) \
        .mapInArrow(read, "key long, start long, token_ids binary")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files: where each begins, its tokens and their checksum, read back from the files."""
    folder = new_work_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder, word_tokenizer())
    return read_token_files(spark, folder).select(
        F.col("key").alias("doc_id"), "start", F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))
