"""Token-id files of independent Zstandard frames with a trailing seek table.

A file holds documents in ascending ``doc_id`` order:

* one frame per document: its token ids as little-endian unsigned 32-bit integers;
* one frame with the documents' identifiers, as little-endian signed 64-bit integers;
* the seek table of the public Zstandard seekable format, in a skippable frame: for every
  frame its compressed size, its size and the low 32 bits of the XXH64 of its content, then
  the number of frames, a descriptor byte and the magic number.

Any Zstandard program can unpack such a file. :class:`TokenFile` reads the table from the end
and then only the frames of the documents asked for, checking each against its checksum.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKIPPABLE_MAGIC, SEEK_MAGIC, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = "<IBI"
FOOTER_BYTES = 9
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
# White space of the byte-level split pattern. A run of other characters, with the white space
# before it, is always tokenised on its own.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUNS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# A space between white space, where cutting at every space would divide a run.
INNER_SPACE = re.compile(f" (?<=[{WHITE}] )(?:[{WHITE}]|$)")
# Letters and digits are tokenised apart from other characters, unless an apostrophe joins them.
PARTS = re.compile(rf"[{WHITE}]*(?:[^\W_]+|(?:[^\w{WHITE}]|_)+)|[{WHITE}]+")
# The format's character for each byte: printable ones stand for themselves, the others follow
# from 256 on, in order.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = dict(zip(sorted({*range(256)} - {*PRINTABLE}), range(256, 512)))
MAX_KNOWN = 400_000  # pieces whose ids a task remembers
TEXT_BYTES_PER_FILE = 64 << 20


class Pieces(dict):
    """Token ids, as little-endian 32-bit integers, of pieces that are tokenised alone; each is
    worked out when first asked for."""

    def __init__(self, library):
        super().__init__()
        self.library, self.model = library, library.model

    def __missing__(self, piece: str) -> bytes:
        parts = [piece] if "'" in piece else PARTS.findall(piece)
        if len(parts) > 1:
            ids = b"".join([self[part] for part in parts])
        elif piece.removeprefix(" ").isalpha():  # one word, as the split pattern has it
            found = self.model.tokenize(piece.encode().decode("latin-1").translate(BYTE_CHARS))
            ids = array("I", [token.id for token in found]).tobytes()
        else:
            ids = array("I", self.library.encode(piece, add_special_tokens=False).ids).tobytes()
        self[piece] = ids
        return ids


class Words(dict):
    """The same for words that follow a space."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.pieces[" " + word]
        return ids


class Encoder:
    """Token ids of texts as bytes, by the tokenizers library, for a byte-level tokenizer given
    as the content of its JSON file. A piece seen before is not tokenised again."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_buffer(tokenizer)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.pieces = Pieces(self.library)
        self.words = Words(self.pieces)

    def __call__(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if not text:
            return b""
        if len(self.pieces) > MAX_KNOWN:
            self._forget()
        if INNER_SPACE.search(text):
            return b"".join(map(self.pieces.__getitem__, RUNS.findall(text)))
        first, *rest = text.split(" ")
        return b"".join([self.pieces[first] if first else b"", *map(self.words.__getitem__, rest)])


def pack(documents: Iterable[tuple[int, bytes]]) -> Iterator[bytes]:
    """The parts of a file with these (identifier, token ids) documents, in order."""
    compress, entries, names = zstandard.ZstdCompressor(level=3).compress, [], []

    def frame(content: bytes) -> bytes:
        packed = compress(content)
        entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        return packed

    for name, ids in documents:
        names.append(name)
        yield frame(ids)
    yield frame(np.array(names, "<i8").tobytes())
    table = np.array(entries, ENTRY).tobytes()
    yield struct.pack("<II", SKIPPABLE_MAGIC, len(table) + FOOTER_BYTES) + table + struct.pack(FOOTER, len(entries), CHECKSUMS, SEEK_MAGIC)


class TokenFile:
    """Random access to the documents of one file, by position."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        frames, _, magic = struct.unpack(FOOTER, file.read_at(FOOTER_BYTES, end - FOOTER_BYTES))
        if magic != SEEK_MAGIC:
            raise ValueError("no seek table at the end of the file")
        size = frames * ENTRY.itemsize
        self.entries = np.frombuffer(file.read_at(size, end - FOOTER_BYTES - size), ENTRY)
        self.starts = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.doc_ids = np.frombuffer(self._frame(frames - 1), "<i8")
        self.n_tokens = self.entries["size"][:-1].astype(np.int64) // 4

    def _frame(self, i: int) -> bytes:
        packed, size, check = (int(x) for x in self.entries[i])
        content = zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, int(self.starts[i])), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {i} doesn't match its checksum")
        return content

    def tokens(self, i: int) -> np.ndarray:
        """Token ids of the document at position ``i``."""
        return np.frombuffer(self._frame(i), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``), append ``end_id`` to each document and write
    them into ``folder`` in ascending ``doc_id`` order. Returns one row per file: path,
    n_docs, n_tokens and ``start``, the number of ids in all files before it.

    ``folder`` is a path or URI that every executor can write to. Files are written under
    names of their own and then moved, so a task that runs twice leaves one file. A null text is
    written as empty, its end id alone; rows that repeat a ``doc_id`` are all written; a row
    without ``doc_id`` raises an error, since it has no place in the order. An empty table
    writes no file.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(text_bytes // TEXT_BYTES_PER_FILE + 1, docs.sparkSession.sparkContext.defaultParallelism)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, written = Encoder(tokenizer), np.array([end_id], "<u4").tobytes(), []

        def documents() -> Iterator[tuple[int, bytes]]:
            for rows in batches:
                for doc_id, text in zip(rows["doc_id"], rows["text"]):
                    ids = encode(text) + end
                    written.append((doc_id, len(ids) // 4))
                    yield doc_id, ids

        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        draft = f"{root}/_draft-{uuid.uuid4().hex}"
        with store.open_output_stream(draft) as out:
            for part in pack(documents()):
                out.write(part)
        if not written:
            store.delete_file(draft)
            return
        path = f"{root}/tokens-{written[0][0]:020d}-{len(written)}.zst"
        store.move(draft, path)
        yield pd.DataFrame({"file": [path.rpartition("/")[2]], "first_doc": [written[0][0]], "n_docs": [len(written)], "n_tokens": [sum(n for _, n in written)]})

    key = F.when(F.col("doc_id").isNull(), F.raise_error(F.lit("a document has no doc_id"))).otherwise(F.col("doc_id")).cast("long")
    ordered = docs.select(key.alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange(int(files), "doc_id")
    listed = ordered.sortWithinPartitions("doc_id").mapInPandas(write, "file string, first_doc long, n_docs long, n_tokens long").checkpoint()
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return listed.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the ``files`` that :func:`write_token_files` lists, read back: doc_id,
    ``start`` (ids of all documents before it), n_tokens and ids_crc32 (unsigned CRC-32 of the
    ids as stored)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        for rows in batches:
            for name, start in zip(rows["file"], rows["start"]):
                with store.open_input_file(f"{root}/{name}") as opened:
                    file = TokenFile(opened)
                    yield pd.DataFrame(
                        {
                            "doc_id": file.doc_ids,
                            "start": start + np.cumsum(file.n_tokens) - file.n_tokens,
                            "n_tokens": file.n_tokens,
                            "ids_crc32": [zlib.crc32(file.tokens(i)) for i in range(len(file.doc_ids))],
                        }
                    )

    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "file")
    return spread.mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
