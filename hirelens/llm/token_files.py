"""Binary token files: all ids of a run of documents in one array, with Elias-Fano document boundaries.

A file is, in this order: the ids as little-endian unsigned integers, the
encoded boundaries, the encoded doc_ids, and a JSON trailer with its length in
the last eight bytes.  An Elias-Fano list keeps n ascending numbers below u in
about 2 + log2(u / n) bits each: their low bits in a packed array, their high
bits as gaps in a bit string.  The position of the k-th set bit, found through
counts of set bits by block, gives the k-th number without decoding the rest.

Files are written by tasks, each under a name of its own, and listed in a table
that only successful tasks reach; a retried task leaves a file that nobody reads.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.storage import new_folder, stored
from hirelens.llm.text import passes
from hirelens.llm.tokens import encoder

BLOCK_BYTES = 64


class EliasFano:
    """Ascending non-negative integers, repeats allowed, with random access."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> None:
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        ones = np.bitwise_count(np.pad(high, (0, -len(high) % BLOCK_BYTES)))
        self._before = np.r_[0, np.cumsum(ones.reshape(-1, BLOCK_BYTES).sum(axis=1, dtype=np.int64))]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros((int(values[-1]) >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(low.astype(np.uint8)), np.packbits(high))

    def select(self, k: np.ndarray) -> np.ndarray:
        """The numbers at the places ``k``."""
        k = np.asarray(k, np.int64)
        block = np.searchsorted(self._before, k, side="right") - 1
        padded = np.pad(self.high, (0, -len(self.high) % BLOCK_BYTES)).reshape(-1, BLOCK_BYTES)
        at = np.empty(len(k), np.int64)
        for start in range(0, len(k), 4096):  # bounds the unpacked bits
            part = slice(start, start + 4096)
            ones = np.cumsum(np.unpackbits(padded[block[part]], axis=1), axis=1, dtype=np.int16)
            at[part] = np.argmax(ones > (k[part] - self._before[block[part]])[:, None], axis=1)
        high = at + block * BLOCK_BYTES * 8 - k
        bit = k[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (self.low[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1
        return (high << self.low_bits) | (low.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def parts(self) -> tuple[dict, bytes]:
        return {"n": self.n, "low_bits": self.low_bits, "low": len(self.low), "high": len(self.high)}, self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, about: dict, data: bytes) -> EliasFano:
        both = np.frombuffer(data, np.uint8)
        return cls(about["n"], about["low_bits"], both[: about["low"]], both[about["low"]:])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or a plain path."""
    return fs.FileSystem.from_uri(uri) if ":" in uri.split("/")[0] else (fs.LocalFileSystem(), uri)


def write(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """Write all documents in ascending doc_id order; returns the list of files.

    Columns of the list: file (path), place (order among the files), documents,
    tokens, start (tokens in all files before it).  Each document ends with
    ``end_id``; null and empty texts are that id alone.  doc_id must be an
    integer; rows without one come first, repeated ones in order of their text.
    """
    folder = new_folder(docs.sparkSession, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, id_type = encoder(tokenizer).encode, encoder(tokenizer).id_type
        system, path = open_folder(folder)
        name, stream, place = f"{uuid.uuid4().hex}.tokens", None, 0
        ends, doc_ids, nulls = [np.zeros(1, np.int64)], [], 0
        for batch in batches:
            for b in passes(batch):
                if stream is None:
                    system.create_dir(path, recursive=True)
                    stream, place = system.open_output_stream(f"{path}/{name}"), b.column(2)[0].as_py()
                ids, bounds = encode(b.column(1))
                stream.write(np.insert(ids, bounds[1:], end_id).astype(id_type).tobytes())
                ends.append(ends[-1][-1] + bounds[1:] + np.arange(1, b.num_rows + 1))
                known = b.column(0).drop_null()
                nulls += b.num_rows - len(known)
                doc_ids.append(known.to_numpy().astype(np.int64))
        if stream is None:
            return
        boundaries, doc_ids = np.concatenate(ends), np.concatenate(doc_ids)
        least = int(doc_ids[0]) if len(doc_ids) else 0
        about, sections = {"id_type": id_type.str, "nulls": nulls, "least": least}, b""
        for key, values in (("boundaries", boundaries), ("doc_ids", doc_ids - least)):
            about[key], data = EliasFano.encode(values).parts()
            sections += data
        trailer = json.dumps(about).encode()
        stream.write(sections + trailer + len(trailer).to_bytes(8, "little"))
        stream.close()
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "place": [place],
                                          "documents": [len(boundaries) - 1], "tokens": [int(boundaries[-1])]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("place", F.spark_partition_id()))
    files = stored(ordered.mapInArrow(run, "file string, place long, documents long, tokens long"), "token-file-list")
    rows = files.orderBy("place").collect()  # one a partition
    starts = accumulate((r["tokens"] for r in rows), initial=0)
    return docs.sparkSession.createDataFrame([(*r, s) for r, s in zip(rows, starts)],
                                             "file string, place long, documents long, tokens long, start long")


def read(spark: SparkSession, files: DataFrame) -> DataFrame:
    """doc_id, start (tokens before it in all files), n_tokens and ids (unsigned 32-bit) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                yield from _documents(uri, start)

    spread = files.select("file", "start").repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _documents(uri: str, start: int, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    system, path = open_folder(uri)
    with system.open_input_file(path) as f:
        size = f.size()
        trailer = int.from_bytes(f.read_at(8, size - 8), "little")
        about = json.loads(f.read_at(trailer, size - 8 - trailer))
        parts = [about["boundaries"], about["doc_ids"]]
        lengths = [p["low"] + p["high"] for p in parts]
        at = size - 8 - trailer - sum(lengths)
        boundaries = EliasFano.read(parts[0], f.read_at(lengths[0], at))
        doc_ids = EliasFano.read(parts[1], f.read_at(lengths[1], at + lengths[0]))
        kind, nulls = np.dtype(about["id_type"]), about["nulls"]
        for first in range(0, boundaries.n - 1, at_once):
            last = min(first + at_once, boundaries.n - 1)
            ends = boundaries.select(np.arange(first, last + 1))
            ids = np.frombuffer(f.read_at(int(ends[-1] - ends[0]) * kind.itemsize, int(ends[0]) * kind.itemsize), kind).astype("<u4")
            own = [ids[a:b].tobytes() for a, b in zip(ends - ends[0], ends[1:] - ends[0])]
            missing = max(0, min(last, nulls) - first)
            known = doc_ids.select(np.arange(first + missing, last) - nulls) + about["least"]
            yield pa.RecordBatch.from_arrays(
                [pa.array([None] * missing + known.tolist(), pa.int64()), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), pa.array(own, pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])
