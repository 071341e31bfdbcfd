"""Language-model scores from a probabilistic suffix tree over words.

The states are contexts of up to ``depth`` preceding words. What follows a context is smoothed with
what follows its suffix (a Dirichlet prior of weight ``PRIOR``), down to single words, which leave a
part of each count to all unseen words together. A context is retained as a state only if it diverges from its suffix: it has to
foretell the words that follow it in the training text better than the suffix does, each of them
judged by the counts of all others. A text's score is the log-probability of its words, each after
the longest state before it.

The counts grow with the corpus, so no task ever holds them all, nor a row for each. Documents are
packed into chunks, and a chunk asks for the numbers that it needs: it sends its different n-grams as
sorted runs of hashes, cut by hash range, with their counts in the chunk. One task for each range adds
them up and answers every run with the sums in the same order. A frequent n-gram is one entry for each
chunk, so no range is crowded. Contexts are judged by a second exchange of the same kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.words import WordHasher, chain, small_batches
from skein.runtime import ensure_checkpoint_dir, run_folder

DEPTH = 2
PRIOR = 5.0  # weight, in words seen, of the suffix's distribution
DISCOUNT = 0.6  # taken from the count of each word for those not seen
END = np.uint64(0x656E64)  # the token after a document's last word
CHUNK_BYTES = 6 << 20  # text of a chunk
BUCKET_BYTES = 48 << 20  # text that one task reads
RANGE_BYTES = 12 << 20  # text whose n-grams of one length make a hash range
SPARE_BITS = 14  # hash bits beyond those that count the text's bytes
GAIN_UNIT = 256  # gains are summed as whole 256ths, so that their order doesn't matter
ANSWERS = "n int, part int, chunk long, sums binary, different long, total long"


def tokens(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens (the words of each text, then an end), the text each belongs to, and
    the number of tokens before it in that text."""
    words, offsets = hasher(texts)
    found = np.insert(words, offsets[1:], END)
    sizes = np.diff(offsets) + 1
    text = np.repeat(np.arange(len(sizes)), sizes)
    return found, text, np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def pack(numbers: np.ndarray) -> bytes:
    """64-bit integers, small ones in few bytes: signs go to the lowest bit, and each place of all
    numbers is compressed on its own, as far as any number reaches."""
    numbers = numbers.astype(np.int64)
    numbers = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    places = numbers.view(np.uint8).reshape(-1, 8).T[: max(1, -(-int(numbers.max()).bit_length() // 8))]
    return len(numbers).to_bytes(8, "little") + b"".join(zstandard.compress(place.tobytes(), 1) for place in places)


def unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    places = zstandard.ZstdDecompressor().stream_reader(data[8:], read_across_frames=True).readall()
    numbers = np.zeros((size, 8), np.uint8)
    numbers[:, : len(places) // size] = np.frombuffer(places, np.uint8).reshape(-1, size).T
    numbers = numbers.view(np.uint64).ravel()
    return (numbers >> np.uint64(1)).view(np.int64) ^ -(numbers & np.uint64(1)).view(np.int64)


class Chunk:
    """The tokens of some documents. For each length n from 1, ``keys[n - 1]`` are their different
    n-grams in order, and ``places[n - 1]`` says which of them ends at each token."""

    def __init__(self, data: bytes, depth: int, bits: int):
        self.docs = pa.ipc.open_stream(data).read_next_batch()
        found, self.text, self.position = tokens(WordHasher(), self.docs.column("text"))
        self.learn = self.docs.column("learn").to_numpy(zero_copy_only=False)[self.text]
        self.keys, self.places, grams = [], [], found
        for n in range(1, depth + 2):
            if n > 1:  # a hash is made from those of the n-grams without the last and without the first word
                grams = np.concatenate([grams[:1], chain(grams[:-1], grams[1:])])
            at, place = self.after(n - 1), np.zeros(len(found), np.int64)
            keys, place[at] = np.unique(grams[at] >> np.uint64(64 - bits if n > 1 else 0), return_inverse=True)
            self.keys.append(keys)
            self.places.append(place)

    def after(self, words: int) -> np.ndarray:
        """Indexes of the tokens with at least so many words before them in their text."""
        return np.flatnonzero(self.position >= words)

    def likelihoods(self, counts: list[np.ndarray], total: int, different: int, left_out: np.ndarray) -> list[np.ndarray]:
        """Probability of each token after the 0, 1, 2 ... words before it, with ``left_out`` of its
        own occurrences not counted. Where fewer words precede it, they are all that is used."""
        seen = counts[0][self.places[0]] - left_out
        found = [np.where(seen > 0, seen - DISCOUNT, DISCOUNT * different) / total if total else np.ones(len(seen))]
        for n in range(1, len(counts)):
            at, p = self.after(n), found[-1].copy()
            context = counts[n - 1][self.places[n - 1][at - 1]] - left_out[at]
            p[at] = (counts[n][self.places[n][at]] - left_out[at] + PRIOR * p[at]) / (context + PRIOR)
            found.append(p)
        return found


def runs(n: int, keys: np.ndarray, numbers: np.ndarray, bits: int, parts: int) -> Iterator[dict]:
    """Sorted keys of ``bits`` bits with their numbers, cut into hash ranges."""
    borders = np.array([(i << bits) // parts for i in range(1, parts)], np.uint64)
    cuts = [0, *np.searchsorted(keys, borders), len(keys)]
    for part, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        if b > a:
            yield {"n": n, "part": part, "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "numbers": pack(numbers[a:b])}


def exchange(asked: DataFrame, answer: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Answer each run (``n``, ``part``, ``chunk``, ``keys``, ``numbers``) with ``answer`` of the
    sums of its keys over all chunks. One run of each range also carries the range's number of
    ``different`` keys with a sum above 0 and the ``total`` of all sums."""

    def settle(group: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k.as_py()).view(np.uint64), dtype=np.uint64) for k in group["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        numbers = np.concatenate([unpack(v.as_py()) for v in group["numbers"]])
        sums = np.bincount(place, numbers, len(keys)).astype(np.int64)
        answers = [pack(part) for part in np.split(answer(sums)[place], ends[:-1])]
        once = np.arange(len(answers)) == 0
        columns = [group["n"], group["part"], group["chunk"], answers, once * np.count_nonzero(sums > 0), once * sums.sum()]
        return pa.table(dict(zip(["n", "part", "chunk", "sums", "different", "total"], columns)))

    return asked.groupBy("n", "part").applyInArrow(settle, ANSWERS)


def score_documents(docs: DataFrame, learn: Column, depth: int = DEPTH) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``) with a tree learnt from those where
    ``learn`` holds: doc_id, n_tokens, n_known (tokens that occur in the training text), train_tokens,
    base_score (words on their own, one added to every count) and ``score``, all unseen words
    counting as one symbol. Scores are log10 probabilities.

    Words are compared with A-Z as a-z. A null or empty text is an end alone. Rows that repeat a
    ``doc_id`` or have none are scored one by one. Where ``learn`` is null the row is not learnt from;
    without training text every score is 0. Other columns are ignored; an empty table gives an empty
    result. N-grams of two words and more are told apart by hashes with ``SPARE_BITS`` more bits than
    their number needs, so at any size less than one in 16,000 shares its count with another.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    bits, parts = min(64, size.bit_length() + SPARE_BITS), size // RANGE_BYTES + 1
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(most, max(spark.sparkContext.defaultParallelism, size // BUCKET_BYTES + 1))

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, size=CHUNK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_pydict({"chunk": [chunk], "data": [sink.getvalue().to_pybytes()]})
            chunk += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = Chunk(row["data"], depth, bits)
            for n, (keys, place) in enumerate(zip(chunk.keys, chunk.places), 1):
                at = chunk.after(n - 1)
                counts = np.bincount(place[at], chunk.learn[at], len(keys))
                yield from sent(row, runs(n, keys, counts, bits if n > 1 else 64, parts))

    def sent(row: dict, found: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        found = [{"chunk": row["chunk"], **run} for run in found]
        if found:
            yield pa.RecordBatch.from_pylist(found, pa.schema([("n", pa.int32()), ("part", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())]))

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Chunk, list[np.ndarray], list[np.ndarray]]]:
        """Each chunk with the counts of its n-grams and, once known, which of them are states."""
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums = {}
            for answer in sorted(row["answers"], key=lambda a: (a["n"], a["part"])):
                sums.setdefault(answer["n"], []).append(unpack(answer["sums"]))
            chunk, none = Chunk(row["data"], depth, bits), [np.zeros(0, np.int64)]
            counts = [np.concatenate(sums.get(n, none)) for n in range(1, depth + 2)]
            states = [np.zeros(len(c), bool) for c in counts[:-1]]
            for n, state in enumerate(states, 1):
                if -n in sums:
                    state[counts[n - 1] > 1] = np.concatenate(sums[-n])
            yield row, chunk, counts, states

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, chunk, counts, _ in answered(batches):
            levels = np.log(chunk.likelihoods(counts, total, different, chunk.learn.astype(np.int64)))
            for n in range(1, depth + 1):
                at = chunk.after(n)
                at = at[chunk.learn[at]]
                gains = np.rint((levels[n][at] - levels[n - 1][at]) * GAIN_UNIT)
                gains = np.bincount(chunk.places[n - 1][at - 1], gains, len(counts[n - 1]))
                often = counts[n - 1] > 1  # a context seen once foretells nothing without itself
                yield from sent(row, runs(-n, chunk.keys[n - 1][often], gains[often], bits if n > 1 else 64, parts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk, counts, states in answered(batches):
            levels = np.log10(chunk.likelihoods(counts, total, different, np.zeros(len(chunk.text), np.int64)))
            best = levels[0].copy()
            for n in range(1, depth + 1):
                at = chunk.after(n)
                at = at[states[n - 1][chunk.places[n - 1][at - 1]]]
                best[at] = levels[n][at]
            seen = counts[0][chunk.places[0]]
            base = np.log10((seen + 1) / (total + different + 1))
            sums = [np.bincount(chunk.text, of, chunk.docs.num_rows) for of in (np.ones(len(seen)), seen > 0, base, best)]
            columns = [chunk.docs.column("doc_id"), *(pa.array(s.astype(np.int64)) for s in sums[:2]), *map(pa.array, sums[2:])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    made = []

    def in_buckets(frame: DataFrame) -> DataFrame:
        """Written to a table of this run, where what belongs to a chunk is found without a shuffle."""
        folder = run_folder(spark, "chunks")
        made.append(f"chunks_{folder.rsplit('-', 1)[1]}")
        frame.write.bucketBy(buckets, "chunk").option("path", folder).saveAsTable(made[-1])
        return spark.table(made[-1])

    def by_chunk(answers: DataFrame) -> DataFrame:
        first = [F.sum(F.when(F.col("n") == 1, F.col(c))).alias(c) for c in ("different", "total")]
        return in_buckets(answers.groupBy("chunk").agg(F.collect_list(F.struct("n", "part", "sums")).alias("answers"), *first))

    run = "n int, part int, chunk long, keys binary, numbers binary"
    try:
        chunks = in_buckets(rows.mapInArrow(to_chunks, "chunk long, data binary"))
        counts = by_chunk(exchange(chunks.mapInArrow(count, run), lambda sums: sums))
        different, total = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("different", "total")]).first()
        counted = chunks.join(counts.select("chunk", "answers").hint("shuffle_hash"), "chunk")
        states = by_chunk(exchange(counted.mapInArrow(judge, run), lambda sums: sums > 0)).select("chunk", F.col("answers").alias("states"))
        judged = counted.join(states.hint("shuffle_hash"), "chunk", "left")
        judged = judged.select("data", F.concat("answers", F.coalesce("states", F.array())).alias("answers"))
        scored = judged.mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
        return scored.withColumn("train_tokens", F.lit(total).cast("long")).checkpoint()
    finally:
        for name in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
