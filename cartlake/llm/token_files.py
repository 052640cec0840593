"""Read and write a corpus as binary files of Simple-8b encoded token ids.

A folder holds ``*.s8b`` files, whose names sort in document order, and a Parquet ``manifest`` with
each file's global token offset. The manifest is written last, and unlisted files are ignored.

A file begins with the magic bytes ``S8BTOKN1`` and the byte size of each section below, as 64-bit
integers. Each section is padded to a multiple of eight bytes, and all integers are little-endian.

==============  ==================================================================================
``doc_ids``     int64. Documents with a null id come first and have no entry.
``lengths``     int64, the token count of each document.
``vocabulary``  uint32, the file's token ids by descending frequency. Tokens are encoded as
                indices into this array.
``index``       int64, each block's value, word and escape offsets, followed by the totals.
``words``       uint64.
``escapes``     uint16, or uint32 if the vocabulary has more than 65,536 entries.
==============  ==================================================================================
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, substring_index, xxhash64

from cartlake.llm import simple8b
from cartlake.llm.execution import (
    BATCH_BYTES,
    Batches,
    map_batches,
    sanitize_text,
    rebatch_by_bytes,
    materialize_and_free_shuffles,
    with_global_offset,
)
from cartlake.llm.ragged import Ragged, chunk_bounds
from cartlake.llm.tokenizer import ID_DTYPE, Encoder
from cartlake.session import broadcast_if_small
from cartlake.sources.folders import Location

IDS_PER_FILE = 1 << 24
_IDS_PER_CHUNK = 1 << 19
_MAGIC = b"S8BTOKN1"
_SECTIONS = 6
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"


def write_token_files(
    documents: DataFrame,
    folder: str,
    vocab_path: str,
    end_id: int,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Write each document's token ids and ``end_id`` to a new folder, in ascending ``doc_id`` order.

    Each file holds whole documents and about ``file_ids`` tokens. Null text is encoded as just
    ``end_id``. Null document ids sort first, and rows with duplicate ids are all written, ordered
    by text hash. Retried tasks write the same files under the same names, so losing an executor
    does not produce duplicates.
    """
    target = Location(documents.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty.")
    target.make_folder()
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(vocab_path))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        documents.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write = partial(_write_partition, encoder, end_id, target.uri, file_ids)
    files = map_batches(sorted_df, write, _MANIFEST_SCHEMA).withColumn(
        "part", spark_partition_id()
    )
    manifest = with_global_offset(materialize_and_free_shuffles(files), "n_tokens")
    manifest.hint("rebalance").write.parquet((target / "manifest").path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's token ``ids`` (little-endian uint32) and global token offset."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (Location(spark, folder) / "manifest").path
    )
    manifest = broadcast_if_small(manifest.select("file", "start"))
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.s8b").load(folder)
    )
    files = files.withColumn("file", substring_index("path", "/", -1)).join(
        manifest, "file"
    )
    if files.count() != manifest.count():
        raise FileNotFoundError(f"{folder} lacks files that its manifest names.")
    return map_batches(
        files.select("start", "content"),
        _read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


@dataclass(frozen=True)
class TokenFile:
    """A token file. When memory-mapped, documents can be accessed without reading the whole file."""

    doc_ids: pa.Array
    offsets: np.ndarray
    vocabulary: np.ndarray
    blocks: simple8b.EncodedBlocks

    @classmethod
    def build(cls, doc_ids: pa.Array, chunks: list[Ragged]) -> "TokenFile":
        """Encode the documents' token ids, given as consecutive chunks."""
        size = max(int(chunk.values.max()) for chunk in chunks) + 1
        counts = sum(np.bincount(chunk.values, minlength=size) for chunk in chunks)
        vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_index = np.zeros(size, _escape_dtype(vocabulary))
        id_to_index[vocabulary] = np.arange(len(vocabulary))
        blocks = simple8b.encode(
            np.concatenate([id_to_index[chunk.values] for chunk in chunks])
        )
        offsets = np.concatenate([[0], *(chunk.lengths for chunk in chunks)]).cumsum()
        return cls(doc_ids, offsets, vocabulary.astype(ID_DTYPE), blocks)

    @classmethod
    def parse(cls, content: bytes | np.ndarray) -> "TokenFile":
        data = np.frombuffer(content, np.uint8)
        sizes = data[8 : 8 + 8 * _SECTIONS].view("<i8")
        starts = np.cumsum([8 + 8 * _SECTIONS, *(sizes + -sizes % 8)])
        if data[:8].tobytes() != _MAGIC or starts[-1] != len(data):
            raise ValueError("This is not a whole token file.")
        doc_ids, lengths, vocabulary, index, words, escapes = (
            data[start : start + size]
            for start, size in zip(starts[:-1], sizes, strict=True)
        )
        doc_ids = pa.array(doc_ids.view("<i8"))
        lengths = lengths.view("<i8")
        vocabulary = vocabulary.view(ID_DTYPE)
        index = index.view("<i8").reshape(-1, 3)
        return cls(
            pa.concat_arrays(
                [pa.nulls(len(lengths) - len(doc_ids), pa.int64()), doc_ids]
            ),
            np.append(0, lengths.cumsum()),
            vocabulary,
            simple8b.EncodedBlocks(
                words.view("<u8"), escapes.view(_escape_dtype(vocabulary)), index
            ),
        )

    def serialized(self) -> bytes:
        arrays = [
            self.doc_ids.drop_null().to_numpy(),
            np.diff(self.offsets),
            self.vocabulary,
        ]
        arrays += [self.blocks.index, self.blocks.words, self.blocks.escapes]
        sizes = np.array([array.nbytes for array in arrays], "<i8")
        padded = (array.tobytes() + bytes(-array.nbytes % 8) for array in arrays)
        return b"".join([_MAGIC, sizes.tobytes(), *padded])

    def documents(self, first: int, last: int) -> Ragged:
        """Decode the token ids of the documents in the range ``[first, last)``."""
        offsets = self.offsets[first : last + 1]
        vocab_indices = self.blocks.decode(offsets[0], offsets[-1])
        return Ragged(
            self.vocabulary[vocab_indices.view(np.int64)], offsets - offsets[0]
        )


def _escape_dtype(vocabulary: np.ndarray) -> str:
    return "<u2" if len(vocabulary) <= 1 << 16 else "<u4"


def _build_token_files(
    encoder: Encoder, end_id: int, file_ids: int, batches: Batches
) -> Iterator[TokenFile]:
    doc_ids, chunks = [], []
    for batch in rebatch_by_bytes(batches, "text", min(BATCH_BYTES, file_ids)):
        # Copy the ids, since a view would keep the batch's texts in memory.
        doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
        chunks.append(encoder.encode(batch["text"], end_id))
        if sum(len(chunk.values) for chunk in chunks) >= file_ids:
            yield TokenFile.build(pa.concat_arrays(doc_ids), chunks)
            doc_ids, chunks = [], []
    if chunks:
        yield TokenFile.build(pa.concat_arrays(doc_ids), chunks)


def _write_partition(
    encoder: Broadcast, end_id: int, uri: str, file_ids: int, batches: Batches
) -> Batches:
    # Hadoop leaves paths unescaped and uses its own S3 schemes, so convert the URI for PyArrow.
    file_system, folder = FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe="/:@"))
    )
    partition = TaskContext.get().partitionId()
    start = 0
    for file_index, file in enumerate(
        _build_token_files(encoder.value, end_id, file_ids, batches)
    ):
        name = f"{partition:08d}-{file_index:06d}.s8b"
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            stream.write(file.serialized())
        file_system.move(temp_path, f"{folder}/{name}")
        n_tokens = len(file.blocks)
        n_documents = len(file.doc_ids)
        yield pa.record_batch(
            {
                "file": [name],
                "start": [start],
                "n_tokens": [n_tokens],
                "n_documents": [n_documents],
            }
        )
        start += n_tokens


def _read_files(batches: Batches) -> Batches:
    for batch in batches:
        contents = Ragged.from_binary(batch["content"])
        for start, content in zip(batch["start"].to_pylist(), contents, strict=True):
            file = TokenFile.parse(content)
            for first, last in chunk_bounds(file.offsets, _IDS_PER_CHUNK):
                token_ids = file.documents(first, last)
                yield pa.record_batch(
                    {
                        "doc_id": file.doc_ids[first:last],
                        "start": start + file.offsets[first:last],
                        "n_tokens": token_ids.lengths,
                        "ids": token_ids.to_binary(),
                    }
                )
