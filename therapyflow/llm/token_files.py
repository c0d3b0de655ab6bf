"""Store token ids as Arrow files of fixed-length sequences that training jobs can memory-map.

Files use the Arrow IPC file format, whose footer indexes the record batches. Rows are sequences:

- `input_ids` and `attention_mask` are fixed-size lists, so that any row is a slice of one buffer;
- `doc_ids` and `doc_offsets` record which documents start in the sequence, and at what offsets.

Documents are packed contiguously in ascending id order. A document never spans files, and only the
last sequence of a file is padded. A Parquet manifest lists the files in order. Each task attempt
writes unique file names, so the manifest never references files orphaned by a lost executor.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from therapyflow.llm import tasks
from therapyflow.llm.ranks import with_exclusive_prefix_sums
from therapyflow.llm.text import Runs
from therapyflow.llm.tokenizing import Encoder, sanitize_documents, pack_token_ids
from therapyflow.sources.files import COMMIT_MARKER, Location

BATCH_SEQUENCES = 256
WRITTEN_FILES_SCHEMA = (
    "part int, number int, file string, documents long, tokens long, sequences long"
)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFile:
    """Reader for a single token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        file_system, path = _resolve(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        source = pa.memory_map(path) if is_local else file_system.open_input_file(path)
        self._reader = pa.ipc.open_file(source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __len__(self) -> int:
        return int(self._reader.schema.metadata[b"sequences"])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and its attention mask, which is false for padding."""
        batch_idx, row_idx = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_idx)
        return (
            batch["input_ids"][row_idx].values.to_numpy(),
            batch["attention_mask"][row_idx].values,
        )

    def documents(self) -> tuple[pa.ChunkedArray, np.ndarray, Runs]:
        """Return the document ids, the flattened token ids, and one run per document."""
        table = self._reader.read_all()
        ids, offsets = tasks.flatten_list_columns(table, "input_ids", "doc_offsets")
        num_tokens = pc.sum(pc.list_flatten(table["attention_mask"])).as_py()
        sequence_idx = pc.list_parent_indices(table["doc_offsets"]).to_numpy()
        starts = sequence_idx * table["input_ids"].type.list_size + offsets
        return (
            pc.list_flatten(table["doc_ids"]),
            ids[:num_tokens],
            Runs(np.append(starts, num_tokens)),
        )


@dataclass(frozen=True)
class _PartitionWriter:
    folder: str
    encoder: Encoder
    length: int
    pad_id: int
    file_tokens: int

    def __call__(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tasks.ColumnBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_idx, encoded_batches in enumerate(self._files(batches)):
            doc_ids, ids, sizes = zip(*encoded_batches)
            doc_runs = Runs.of_sizes(np.concatenate(sizes))
            table = self._sequences(pa.concat_arrays(doc_ids), ids, doc_runs)
            file_name = (
                f"tokens-{partition_id:07}-{file_idx:04}-{uuid.uuid4().hex}.arrow"
            )
            self._write(table, file_name)
            yield {
                "part": [partition_id],
                "number": [file_idx],
                "file": [file_name],
                "documents": [len(doc_runs.sizes)],
                "tokens": doc_runs.bounds[-1:],
                "sequences": [len(table)],
            }

    def _files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        """Encode and buffer batches, flushing whenever the buffer reaches `file_tokens` tokens."""
        id_dtype = (
            np.uint16 if max(self.encoder.max_id, self.pad_id) < 2**16 else np.uint32
        )
        encoded_batches, num_tokens = [], 0
        for batch in tasks.split_batches(
            batches, min(tasks.BATCH_BYTES, self.file_tokens)
        ):
            ids, doc_runs = self.encoder(batch["text"])
            # Copy the doc ids: a slice of the batch would keep all its texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            encoded_batches.append((doc_ids, ids.astype(id_dtype), doc_runs.sizes))
            num_tokens += len(ids)
            if num_tokens >= self.file_tokens:
                yield encoded_batches
                encoded_batches, num_tokens = [], 0
        if encoded_batches:
            yield encoded_batches

    def _sequences(
        self, doc_ids: pa.Array, ids: tuple[np.ndarray], doc_runs: Runs
    ) -> pa.Table:
        num_tokens = doc_runs.bounds[-1]
        padded = np.concatenate(
            [*ids, np.full(-num_tokens % self.length, self.pad_id, ids[0].dtype)]
        )
        mask = np.repeat([True, False], [num_tokens, len(padded) - num_tokens])
        num_sequences = len(padded) // self.length
        sequence_idx, offsets = np.divmod(doc_runs.bounds[:-1], self.length)
        doc_start_runs = Runs.of_sizes(
            np.bincount(sequence_idx, minlength=num_sequences)
        )
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), self.length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), self.length
            ),
            "doc_ids": doc_start_runs.lists(doc_ids),
            "doc_offsets": doc_start_runs.lists(offsets.astype(np.int32)),
        }
        metadata = {
            "sequences": str(num_sequences),
            "batch_sequences": str(BATCH_SEQUENCES),
        }
        return pa.table(columns, metadata=metadata)

    def _write(self, table: pa.Table, file_name: str) -> None:
        file_system, folder = _resolve(self.folder)
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
            with pa.ipc.new_file(sink, table.schema) as writer:
                writer.write_table(table, max_chunksize=BATCH_SEQUENCES)


def _read_file_documents(
    files: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tasks.ColumnBatch]:
    for manifest_entry in (row for batch in files for row in batch.to_pylist()):
        doc_ids, ids, doc_runs = TokenFile(
            f"{folder}/{manifest_entry['file']}"
        ).documents()
        for start, stop in tasks.slice_by_bytes(4 * doc_runs.sizes):
            bounds = doc_runs.bounds[start : stop + 1]
            yield {
                "doc_id": doc_ids[start:stop],
                "start": manifest_entry["first_token"] + bounds[:-1],
                "ids": pack_token_ids(
                    ids[bounds[0] : bounds[-1]], Runs(bounds - bounds[0])
                ),
            }


class TokenFiles:
    """A folder of token files. It must be accessible to Spark and to `pyarrow.fs` on executors."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Location(spark, path)

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        length: int = 2048,
        pad_id: int = 0,
        file_tokens: int = 2**24,
    ) -> None:
        """Encode `docs` into sequences of `length` ids, with up to about `file_tokens` per file.

        Token ids are uint16 if they fit, otherwise uint32. A null or empty text encodes to just the
        end id. Rows are not deduplicated. Null doc ids sort first, and ties are broken by a hash of
        the text. The output is complete once its commit marker exists, and is never overwritten.
        """
        if (self._folder / COMMIT_MARKER).exists():
            raise FileExistsError(f"{self._folder} already holds token files")
        num_partitions = tasks.partition_count(docs)
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        # The source partition id lets range partitioning split duplicate rows across partitions.
        sanitized_df = sanitize_documents(docs).withColumn(
            "origin", F.spark_partition_id()
        )
        partitioned_df = sanitized_df.repartitionByRange(
            num_partitions, *sort_keys, "origin"
        ).drop("origin")
        writer = _PartitionWriter(
            self._folder.uri(), encoder, length, pad_id, file_tokens
        )
        written_df = tasks.map_partitions(
            partitioned_df.sortWithinPartitions(*sort_keys),
            writer,
            WRITTEN_FILES_SCHEMA,
        )
        files_df = tasks.store(written_df, "token-files")
        manifest_df = with_exclusive_prefix_sums(
            files_df,
            F.lit(0),
            (F.col("part") + 0.5) / num_partitions,
            F.col("number"),
            first_token=F.col("tokens"),
            first_sequence=F.col("sequences"),
        )
        manifest_name = f"manifest-{uuid.uuid4().hex}"
        manifest_df.drop("part", "number").write.parquet(
            str(self._folder / manifest_name)
        )
        (self._folder / COMMIT_MARKER).write_note(
            {"manifest": manifest_name, "parts": num_partitions}
        )

    def manifest(self) -> DataFrame:
        """Return `documents`, `tokens`, `sequences`, `first_token`, `first_sequence` per `file`."""
        return self._spark.read.parquet(str(self._folder / self._note()["manifest"]))

    def documents(self) -> DataFrame:
        """Return one row per document: `doc_id`, token `ids`, and global token offset `start`."""
        files_df = self.manifest().repartitionByRange(
            self._note()["parts"], "first_token"
        )
        read_documents = partial(_read_file_documents, folder=self._folder.uri())
        return tasks.map_partitions(
            files_df, read_documents, "doc_id long, start long, ids binary"
        )

    def _note(self) -> dict:
        if not (self._folder / COMMIT_MARKER).exists():
            raise FileNotFoundError(f"{self._folder} holds no finished token files")
        return (self._folder / COMMIT_MARKER).read_note()
