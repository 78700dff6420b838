"""Store a corpus as a single stream of token ids in files of directly addressable codes (DACs).

A directory contains ``tokens-TASK-NUMBER.dac`` files, which form the stream in name order, and a Parquet table
``manifest`` with each file's ``start`` offset. Each file is an uncompressed Arrow record batch, so it can be
memory-mapped. It holds the ``doc_ids`` of its documents, their ``offsets`` and the DAC levels. Files are renamed
into place only when complete, task retries write identical bytes, and the manifest is written last.
"""

import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbline.functions.spans import lengths_to_offsets, iter_batch_slices
from curbline.llm.addressable_codes import (
    CHUNK_WIDTHS,
    Level,
    decode,
    encode,
    decode_at,
)
from curbline.llm.batches import from_byte_buffer, runs, value_sizes
from curbline.llm.id_ranges import TEXT_CHECKSUM, IdRanges
from curbline.llm.tokenizing import TextEncoder
from curbline.operators.frames import with_columns
from curbline.operators.lookups import with_join_hint
from curbline.operators.numbering import with_running_total
from curbline.operators.scratch import materialize
from curbline.operators.sizing import get_shuffle_parallelism
from curbline.sources.filesystem import Folder

_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_SLICE_BYTES = 2**21


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    file_tokens: int = 2**21,
    widths: Sequence[int] = CHUNK_WIDTHS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the ids in ``doc_id`` order to an empty directory.

    Null or empty text produces only the end id. Null doc ids sort first, and rows with duplicate doc ids are all
    written, ordered by the text's CRC-32. Files roll over after about ``file_tokens`` tokens, but a document is never
    split across files. Other columns are ignored, and empty input gives an empty manifest. See :class:`TextEncoder`
    for ``by_word``. The directory must be on shared storage that Arrow can also access.
    """
    spark = docs.sparkSession
    if Folder(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    encoder = TextEncoder(tokenizer_path, by_word)
    texts = docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text")
    n_bytes = texts.selectExpr("sum(octet_length(text))").first()[0] or 0
    ranges = IdRanges.of(texts, n_bytes, at_least=spark.sparkContext.defaultParallelism)
    partitioned = ranges.partition(texts, "part", TEXT_CHECKSUM).sortWithinPartitions(
        "doc_id", F.expr(TEXT_CHECKSUM), "text"
    )
    sanitized = partitioned.selectExpr("doc_id", "make_valid_utf8(text) AS text")
    file_stats = sanitized.mapInArrow(
        partial(_write_files, path, encoder, end_id, file_tokens, widths),
        _MANIFEST_SCHEMA,
    )
    manifest = with_running_total(
        materialize(file_stats, "token-files"), ["file"], "n_tokens", "start"
    )
    with_columns(manifest, start="start - n_tokens").write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and ``ids`` as little-endian 32-bit integers."""
    manifest = _read_manifest(spark, path).repartition(
        get_shuffle_parallelism(spark), "file"
    )
    return manifest.mapInArrow(
        partial(_read_files, path), "doc_id bigint, start bigint, ids binary"
    )


def tokens_at(positions: DataFrame, path: str) -> DataFrame:
    """Look up the ``token`` at each distinct stream ``position``. Null and out-of-range positions are dropped."""
    manifest = _read_manifest(positions.sparkSession, path)
    bin_size = manifest.selectExpr("ceil(avg(n_tokens))").first()[0] or 1
    manifest = with_columns(
        manifest,
        zone=f"explode(sequence(start DIV {bin_size}, (start + n_tokens - 1) DIV {bin_size}))",
    )
    requested = positions.selectExpr("CAST(position AS bigint) AS position").distinct()
    matched = with_columns(requested, zone=f"position DIV {bin_size}").join(
        with_join_hint(manifest), "zone"
    )
    matched = matched.where("position >= start AND position < start + n_tokens").select(
        "file", "start", "position"
    )
    by_file = matched.repartition("start").sortWithinPartitions("start")
    return by_file.mapInArrow(
        partial(_lookup_tokens, path), "position bigint, token bigint"
    )


class TokenFile:
    """A single file of the token stream. Local files are memory-mapped, so only the accessed pages are read."""

    def __init__(self, path: str):
        filesystem, fs_path = _resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        self.doc_ids = batch["doc_ids"].values
        self.offsets = batch["offsets"].values.to_numpy()
        self.levels = [
            Level(
                width.as_py(),
                length.as_py(),
                *(array.values.to_numpy() for array in arrays),
            )
            for width, length, *arrays in zip(
                *(batch[field].values for field in Level._fields)
            )
        ]

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given file-relative positions."""
        return decode_at(self.levels, positions)

    @staticmethod
    def write(
        path: str, doc_ids: pa.Array, offsets: np.ndarray, levels: Sequence[Level]
    ) -> None:
        """Write to a hidden temporary file, then rename it to ``path``."""
        columns = {"doc_ids": doc_ids, "offsets": offsets} | dict(
            zip(Level._fields, zip(*levels))
        )
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(items)], pa.array(items))
                for name, items in columns.items()
            }
        )
        filesystem, fs_path = _resolve_filesystem(path)
        parent_dir = fs_path.rpartition("/")[0]
        filesystem.create_dir(parent_dir)
        temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write(batch)
        filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    uri = path.replace("s3a://", "s3://", 1) if ":/" in path else os.path.abspath(path)
    filesystem, fs_path = fs.FileSystem.from_uri(uri)
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), fs_path


def _read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )


def _write_files(
    path: str,
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
    widths: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file_index, parts in enumerate(
        _encode_file_contents(batches, encoder, end_id, file_tokens)
    ):
        doc_ids, lengths, tokens = zip(*parts)
        doc_ids = pa.concat_arrays(doc_ids)
        offsets = lengths_to_offsets(np.concatenate(lengths))
        file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}.dac"
        TokenFile.write(
            f"{path}/{file_name}",
            doc_ids,
            offsets,
            encode(np.concatenate(tokens), widths),
        )
        # Arrow's memory pool would otherwise retain the peak allocation of every slice.
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_documents": [len(doc_ids)],
                "n_tokens": offsets[-1:],
            }
        )


def _encode_file_contents(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    file_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Yield one list per output file, with a ``(doc_ids, lengths, tokens)`` tuple for each slice of documents."""
    parts, n_tokens = [], 0
    for batch in batches:
        for batch_slice in iter_batch_slices(
            value_sizes(batch["text"]), min(_SLICE_BYTES, 2 * file_tokens)
        ):
            ids = encoder.encode(batch["text"][batch_slice])
            offsets = ids.offsets.to_numpy()
            tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            parts.append((batch["doc_id"][batch_slice], np.diff(offsets) + 1, tokens))
            if (n_tokens := n_tokens + len(tokens)) >= file_tokens:
                yield parts
                parts, n_tokens = [], 0
    if parts:
        yield parts


def _read_files(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            file = TokenFile(f"{path}/{entry['file']}")
            ids = from_byte_buffer(
                decode(file.levels).astype("<u4", copy=False), 4 * file.offsets
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": file.doc_ids,
                    "start": entry["start"] + file.offsets[:-1],
                    "ids": ids,
                }
            )


def _lookup_tokens(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (start,), run in runs(batches, ["start"]):
        file = None
        for batch in run:
            file = file or TokenFile(f"{path}/{batch['file'][0].as_py()}")
            tokens = file.tokens_at(batch["position"].to_numpy() - start)
            yield pa.record_batch(
                {"position": batch["position"], "token": tokens.astype(np.int64)}
            )
