"""Token files in training order: fixed-length sequences at places given by a keyed permutation.

Documents are joined into one stream of token ids, cut into sequences of equal length. A Feistel
network with cycle walking maps each sequence's number to its place in the training order, so no
list of places is stored or sorted. Each file holds a range of places with a fixed stride, and a
reader can go on from any place by one seek.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from millrace.llm.common import read_table, written
from millrace.session import scratch_path

#: Ids per sequence, and sequences per file.
LENGTH, FILE_ROWS = 1024, 8192
#: The pattern that splits a text for the rank files of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: What the pattern takes as white space, and such a character before a space. At any other space a
#: new piece begins.
WHITE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                          0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
RUN = f"[{WHITE}] "
#: Bytes of text encoded at once; a longer text is taken alone.
BLOCK = 8_000_000
ROUNDS = 6


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes whole texts as the vocabulary's pattern and ranks do, each distinct word of a block once."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = array("H", [len(ranks)]).tobytes()
        self.spaced = np.zeros(len(ranks), bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def piece(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes() if text else b""

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each whole text and the end mark, which is the first id after the vocabulary."""
        texts = texts.fill_null("")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
        for low, high in zip(cuts, cuts[1:]):
            yield from self.encode_block(texts[low:high])

    def encode_block(self, texts: pa.Array) -> Iterator[bytes]:
        """``encode`` for texts without nulls.

        A text is its first word, its other words with the space before them, and a rest encoded by
        itself: the white space at its end, or all of it where a space follows other white space.
        """
        bodies = pc.if_else(pc.match_substring_regex(texts, RUN), "", pc.utf8_rtrim(texts, WHITE))
        rests = pc.subtract(pc.binary_length(texts), pc.binary_length(bodies)).to_pylist()
        split = pc.split_pattern(bodies, " ")
        words = split.flatten().dictionary_encode()
        # Only a first word can be empty, and first words are not looked up.
        distinct = pc.if_else(pc.equal(words.dictionary, ""), "-", words.dictionary)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), " ")[0].as_py()
        ids = np.frombuffer(self.piece(" " + joined), np.uint16)
        starts = np.flatnonzero(self.spaced[ids])
        codes, offsets = words.indices.to_numpy(), split.offsets.to_numpy()
        sizes = np.diff(starts, append=len(ids))[codes]
        sizes[offsets[:-1]] = 0
        ends = np.cumsum(sizes)
        found = ids[np.repeat(starts[codes] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
        bounds = (2 * np.append(0, ends)[offsets]).tolist()
        for i, (first, rest) in enumerate(zip(pc.list_element(split, 0).to_pylist(), rests)):
            tail = self.piece(texts[i].as_py().encode()[-rest:].decode()) if rest else b""
            yield self.piece(first) + found[bounds[i]:bounds[i + 1]] + tail + self.end


def kept_encoder(shared: dict) -> Encoder:
    """The encoder of this Python worker, which later tasks find ready."""
    if "encoder" not in shared:
        shared["encoder"] = Encoder(shared["ranks"])
    return shared["encoder"]


def sequences(batches, encoder: Encoder, length: int):
    """The stream of a partition's documents in sequences: lists of document ids, and bytes.

    The last sequence is filled up with end marks.
    """
    stride = 2 * length
    stream, docs = bytearray(), []
    for batch in batches:
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
            docs.append(doc_id)
            stream += ids
            at = 0
            while len(stream) - at >= stride:
                yield docs, bytes(stream[at:at + stride])
                at += stride
                docs = [doc_id] if len(stream) > at else []
            del stream[:at]
    if stream:
        yield docs, bytes(stream + encoder.end * ((stride - len(stream)) // 2))


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of ``numbers`` in a permutation of ``range(size)`` that depends on ``key``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(ROUNDS):
            mixed = (right + np.uint64((key * ROUNDS + turn) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[walking] = (left << half) | right
        walking = out >= size
    return out.astype(np.int64)


def write_in_training_order(docs: DataFrame, folder: str, ranks: dict[bytes, int], key: int = 1,
                            length: int = LENGTH, file_rows: int = FILE_ROWS) -> DataFrame:
    """Write token files of ``docs`` (``doc_id``, ``text``) into ``folder``; describe each sequence.

    The vocabulary has fewer than 65,536 ids. ``slot`` is a sequence's place in the training order,
    ``file`` and ``offset`` say where its little-endian two-byte ids stand, ``sequence`` is its
    number in the order of the table, and ``doc_ids`` are the documents it holds parts of. Null
    and empty texts are an end mark only. A repeated task writes the same files again.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks})

    def count(batches):
        encoder = kept_encoder(shared.value)
        ids = sum(len(text) // 2 for batch in batches for text in encoder.encode(batch.column("text")))
        rows = -(-ids // length)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([rows], pa.int64())], names=["part", "rows"])

    starts, total = {}, 0
    for row in written(docs.mapInArrow(count, "part int, rows long"), "counts").orderBy("part").collect():
        starts[row["part"]] = (total, row["rows"])
        total += row["rows"]

    def place(batches):
        start, rows = starts[TaskContext.get().partitionId()]
        slots = permuted(np.arange(start, start + rows), total, key) if rows else np.empty(0, np.int64)
        ids, data, at = [], [], 0

        def ready():
            numbers = np.arange(at - len(ids), at)
            return pa.RecordBatch.from_arrays(
                [pa.array(slots[numbers]), pa.array(start + numbers), pa.array(ids, pa.list_(pa.int64())),
                 pa.array(data, pa.binary())], names=["slot", "sequence", "doc_ids", "ids"])

        for held, block in sequences(batches, kept_encoder(shared.value), length):
            ids.append(held)
            data.append(block)
            at += 1
            if len(ids) == 1000:
                yield ready()
                ids, data = [], []
        if at != rows:
            raise RuntimeError("the documents changed while they were being written")
        if ids:
            yield ready()

    def write(batches):
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        part, out = f"{root}/_{TaskContext.get().taskAttemptId()}.part", None
        for batch in batches:
            if not len(batch):
                continue
            slots = batch.column("slot").to_numpy()
            if not out:
                store.create_dir(root)
                name, out = file_name(slots[0] // file_rows), store.open_output_stream(part, compression=None)
            for block in batch.column("ids"):
                out.write(block.as_buffer())
            yield pa.RecordBatch.from_arrays(
                [batch.column("slot"), pa.array([name] * len(batch)), pa.array(slots % file_rows * 2 * length),
                 batch.column("sequence"), batch.column("doc_ids")],
                names=["slot", "file", "offset", "sequence", "doc_ids"])
        if out:
            out.close()
            store.move(part, f"{root}/{name}")

    placed = docs.mapInArrow(place, "slot long, sequence long, doc_ids array<long>, ids binary")
    files = max(1, -(-total // file_rows))
    # Each file is the range of places that one partition holds.
    ordered = (placed.repartitionById(files, F.floor(F.col("slot") / file_rows).cast("int"))
               .sortWithinPartitions("slot"))
    return written(ordered.mapInArrow(
        write, "slot long, file string, offset long, sequence long, doc_ids array<long>"), "placed")


def file_name(number: int) -> str:
    return f"tokens-{number:06d}.bin"


def read_in_training_order(folder: str, first: int = 0, length: int = LENGTH,
                           file_rows: int = FILE_ROWS) -> Iterator[np.ndarray]:
    """The sequences in ``folder`` from the place ``first`` on, so that a stopped training run can go on.

    ``length`` and ``file_rows`` are those that the files were written with.
    """
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    number, at = first // file_rows, first % file_rows * 2 * length
    while store.get_file_info(f"{root}/{file_name(number)}").type == pyarrow.fs.FileType.File:
        with store.open_input_file(f"{root}/{file_name(number)}") as file:
            file.seek(min(at, file.size()))
            while block := file.read(2 * length):
                yield np.frombuffer(block, "<u2")
        number, at = number + 1, 0


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in training order and tell where each sequence stands.

    The vocabulary is the file ``byte_bpe_50k.tiktoken`` in the folder named by ``TOKENIZER_DIR``.
    """
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return write_in_training_order(read_table(spark, data_dir, "documents"),
                                   scratch_path(spark, "token-files"), ranks)
