"""Flat binary token files with 64-bit document offsets, for memory-mapped training readers.

A data set is a folder of parts in document order.  Each part has two files
without headers, little-endian:

* ``<part>.ids``      the token ids of its documents, one after the other, as
  unsigned 16-bit integers, or 32-bit ones if the vocabulary needs them;
* ``<part>.offsets``  unsigned 64-bit positions, in ids from the part's start,
  where each document begins, and the part's length.

The index table has one row per document; a part's base, the number of ids in
all earlier parts, comes from a prefix sum over the parts.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F, types as T

from strata.llm.storage import dealt_by_size, materialise, open_folder
from strata.llm.words import coded_words, gather, text_slices
from strata.session import run_root

_CACHED_WORDS = 600_000


class WordEncoder:
    """Encodes texts word by word, each distinct word once per worker process.

    Valid for word-level BPE tokenizers that ignore case, drop white space, and
    split letters from punctuation before merging.  The cache starts anew when
    it is full.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        with open(tokenizer_file, encoding="utf-8") as f:
            self.tokenizer = Tokenizer.from_str(f.read())
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _learn(self, words: list[str]) -> None:
        """Encode new words.  Runs of plain words are encoded as one text and cut behind each word's last token."""
        new = [w for w in words if w not in self.known]
        plain = [w for w in new if w.isalpha()]
        single = [w for w in new if not w.isalpha()]
        for at in range(0, len(plain), 2000):
            part = plain[at:at + 2000]
            ids = np.array(self.tokenizer.encode(" ".join(part), add_special_tokens=False).ids, self.dtype)
            ends = np.nonzero(self.ends_word[ids])[0] + 1
            if len(ends) != len(part):  # lower-casing has split a letter from its mark
                single += part
                continue
            raw, size = ids.tobytes(), self.dtype.itemsize
            cuts = [0, *(ends * size).tolist()]
            self.known.update(zip(part, (raw[a:b] for a, b in zip(cuts, cuts[1:]))))
        for at in range(0, len(single), 2000):
            part = single[at:at + 2000]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, self.dtype).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each text)."""
        distinct, codes, offsets = coded_words(texts)
        # Commas and full stops behind a letter are tokens of their own, so "word," shares the entry of "word".
        stem = pc.ascii_rtrim(distinct, characters=".,")
        # (A capital may end in a mark once lower-cased, which would join the punctuation.)
        split = pc.match_substring_regex(stem, r"^[\pL\pN]*[0-9A-Za-z\p{Ll}]$")
        tail = pc.if_else(split, pc.replace_substring_regex(distinct, r"^.*?([.,]*)$", r"\1", max_replacements=1), "")
        coded = pa.concat_arrays([pc.if_else(split, pc.ascii_lower(stem), distinct), tail]).dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) + len(words) > _CACHED_WORDS:
            self.known = {}
        self._learn(words)
        pieces = [self.known[w] for w in words]
        ids = np.frombuffer(b"".join(pieces), self.dtype)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // self.dtype.itemsize
        starts = np.cumsum(lengths) - lengths
        both = coded.indices.to_numpy().reshape(2, -1).T[codes].ravel()  # stem, tail, stem, tail, ...
        ends = np.concatenate(([0], np.cumsum(lengths[both])[1::2]))
        return ids[gather(starts[both], lengths[both])], np.diff(ends[offsets])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    out = np.empty(len(ids) + len(counts), ids.dtype)
    last = np.cumsum(counts + 1) - 1
    inside = np.ones(len(out), bool)
    inside[last] = False
    out[inside], out[last] = ids, end_id
    return out


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = None, TaskContext.get().partitionId()
        files, base = open_folder(folder)
        # Another attempt of the task writes other files; the index names those of the one that counted.
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        row, total = 0, 0
        with files.open_output_stream(f"{base}/{name}.ids") as ids_out, \
                files.open_output_stream(f"{base}/{name}.offsets") as offsets_out:
            for batch in batches:
                encoder = encoder or _encoder(tokenizer_file)
                for rows in text_slices(batch, 1):
                    ids, counts = encoder.encode(rows.column(1))
                    ids_out.write(_with_end(ids, counts, end_id).tobytes())
                    ends = total + np.cumsum(counts + 1)
                    offsets_out.write((ends - counts - 1).astype("<u8").tobytes())
                    n = rows.num_rows
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0), pa.array(np.full(n, part, np.int32)),
                         pa.array([name] * n, pa.string()), pa.array(np.full(n, encoder.dtype.itemsize, np.int32)),
                         pa.array(np.arange(row, row + n)), pa.array(counts + 1)],
                        names=["key", "part", "file", "width", "row", "n_tokens"])
                    row, total = row + n, int(ends[-1])
            offsets_out.write(np.array([total], "<u8").tobytes())
    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> tuple[DataFrame, str]:
    """Write all documents in ascending key order; return the index table and the folder.

    The index has a row (key, part, file, width, row, n_tokens, base) per
    document.  ``end_id`` closes each document; a NULL or empty text is that id
    alone.  NULL keys come first; rows that share a key are ordered by their
    text's hash.  Other columns are not stored.  ``tokenizer_file`` must be
    readable on every executor.
    """
    folder = run_root(docs.sparkSession, "token-files")
    files, base = open_folder(folder)
    files.create_dir(base)
    ordered = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
               .repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text"))
    schema = T.StructType([
        T.StructField("key", docs.schema[key].dataType), T.StructField("part", T.IntegerType()),
        T.StructField("file", T.StringType()), T.StructField("width", T.IntegerType()),
        T.StructField("row", T.LongType()), T.StructField("n_tokens", T.LongType())])
    index = materialise(ordered.mapInArrow(_writer(folder, tokenizer_file, end_id), schema), "token-index")
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return index.join(bases, "part"), folder


def _mapped(files: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped where the folder is mounted, else fetched once."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with files.open_input_stream(path) as stream:
        return np.frombuffer(stream.read(), dtype)


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        opened, ids, offsets = None, None, None
        for batch in batches:
            starts, counts, sums = [], [], []
            for name, width, row, before in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                if name != opened:
                    ids = _mapped(files, f"{base}/{name}.ids", f"<u{width}")
                    offsets, opened = _mapped(files, f"{base}/{name}.offsets", "<u8"), name
                begin, end = int(offsets[row]), int(offsets[row + 1])
                starts.append(before + begin)
                counts.append(end - begin)
                sums.append(zlib.crc32(ids[begin:end].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (starts, counts, sums))],
                names=["key", "start", "n_tokens", "ids_crc32"])
    return run


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """One row (key, start, n_tokens, ids_crc32) per document, read from the files.

    ``start`` counts the ids of all documents before it; the checksum is that
    of the ids as little-endian unsigned 32-bit integers.
    """
    schema = T.StructType([T.StructField("key", index.schema["key"].dataType), *(
        T.StructField(c, T.LongType()) for c in ("start", "n_tokens", "ids_crc32"))])
    sized = index.withColumn("bytes", F.col("n_tokens") * F.col("width"))
    return (dealt_by_size(sized, "bytes", ["part", "row"], most=16 << 20)
            .select("key", "file", "width", "row", "base").mapInArrow(_reader(folder), schema))
