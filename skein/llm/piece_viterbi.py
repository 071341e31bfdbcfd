"""SentencePiece encoding by a batched Viterbi search, and decoding.

A text splits before each run of spaces, since no piece crosses one, and every different word is
encoded once. Words of equal length advance together: at each character, the hashes of all
substrings that end there are looked up among the sorted piece hashes, and the best score over
them, for all words at once, leaves a backpointer. Long words, as in scripts without spaces, are
first cut between characters that stand side by side in no piece, which no piece can cross. What
stays long advances with words of about its length.

The segmentation is the one with the highest sum of piece scores, which is what SentencePiece's
unigram models mean by encoding. A file of the BPE kind has merge ranks in place of scores; a
piece of rank r then scores -log(r + 2), its log-probability by Zipf's law up to a constant, and
the ids can differ from those of the merges. Characters without a piece become byte pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from skein.llm.token_counts import SPACE, pieces
from skein.llm.words import small_batches

BASE = 0x9E3779B97F4A7C15
UNKNOWN_PENALTY = 10.0  # below the lowest piece score, as the library has it
MAX_KNOWN = 4_000_000  # characters of the words whose ids a task remembers
LONG = 24  # characters from which a word is cut where it can be
CELLS = 1 << 20  # characters that advance together


def piece_scores(stored: np.ndarray) -> np.ndarray:
    """Log-probabilities from the scores of a file's pieces: as stored, or from merge ranks, which
    are the whole numbers 0, -1, -2 and so on."""
    ranks = -stored
    if ((ranks >= 0) & (ranks == np.floor(ranks))).all():
        stored = -np.log(np.minimum(ranks, len(ranks)) + 2)
    return stored.astype(np.float32)


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a model file, given as its bytes."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.bytes = {int(library.id_to_piece(i)[3:-1], 16): i for i in ids if library.is_byte(i)}
        normal = [i for i in ids if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        names = {i: library.id_to_piece(i) for i in normal}
        if any(SPACE in name.lstrip(SPACE) for name in names.values()):
            raise ValueError("a piece holds a space after another character, so texts can't be cut into words")
        self.longest = max(map(len, names.values()))
        hashes = np.array([self._hash(names[i]) for i in normal], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(normal, np.int32)[order]
        self.scores = piece_scores(np.array([library.get_score(i) for i in normal]))[order]
        self.unknown = np.float32(self.scores.min() - UNKNOWN_PENALTY)
        self.content = {i: name.replace(SPACE, " ").encode() for i, name in names.items()} | {i: bytes([b]) for b, i in self.bytes.items()}
        self.content |= {i: b"" for i in ids if i not in self.content}
        self.inner = np.unique(np.concatenate([self._pairs(name) for name in names.values()]))
        self.known: dict[str, bytes] = {}
        self.held = 0

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * BASE + ord(c) + 1) & (1 << 64) - 1
        return value

    @staticmethod
    def _pairs(text: str) -> np.ndarray:
        """Each character of ``text`` but the last with the next one, as one number."""
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        return chars[:-1] << np.uint64(32) | chars[1:]

    def _cut(self, word: str) -> list[str]:
        """The parts of a word between which no piece can lie."""
        if len(word) <= LONG:
            return [word]
        found = self._pairs(word)
        at = np.minimum(np.searchsorted(self.inner, found), len(self.inner) - 1)
        ends = [*(np.flatnonzero(self.inner[at] != found) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip([0, *ends], ends)]

    def _search(self, words: list[str], length: int) -> list[bytes]:
        """Ids of words of up to ``length`` characters, as little-endian 32-bit integers."""
        n = len(words)
        chars = np.frombuffer("".join(w.ljust(length) for w in words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(n, length)
        powers = np.cumprod(np.array([1] + [BASE] * self.longest, np.uint64), dtype=np.uint64)
        prefix = np.zeros((length + 1, n), np.uint64)
        best = np.zeros((length + 1, n), np.float32)
        back = np.zeros((length + 1, n), np.int32)  # length of the last piece
        piece = np.full((length + 1, n), -1, np.int32)  # its id, or -1 for a character without one
        for end in range(1, length + 1):
            prefix[end] = prefix[end - 1] * np.uint64(BASE) + chars[:, end - 1] + np.uint64(1)
            sizes = np.arange(min(end, self.longest), 0, -1)  # the longest piece wins a tie
            found = prefix[end] - prefix[end - sizes] * powers[sizes][:, None]
            at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            hit = self.keys[at] == found
            score = np.where(hit, self.scores[at], np.float32(-np.inf))
            score[-1] = np.where(hit[-1], score[-1], self.unknown)
            total = best[end - sizes] + score
            top = total.argmax(axis=0)
            every = np.arange(n)
            best[end], back[end] = total[top, every], sizes[top]
            piece[end] = np.where(hit[top, every], self.ids[at[top, every]], -1)
        return self._trace(words, back, piece)

    def _trace(self, words: list[str], back: np.ndarray, piece: np.ndarray) -> list[bytes]:
        every, at, steps, active = np.arange(len(words)), np.array([len(w) for w in words]), [], []
        while at.any():
            active.append(at > 0)
            steps.append(np.where(at > 0, piece[at, every], 0))
            at = at - back[at, every] * (at > 0)
        ids, used = np.array(steps[::-1], "<i4").T, np.array(active[::-1]).T
        flat, ends = ids[used].tobytes(), np.cumsum(used.sum(axis=1)) * 4
        found = [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        for i in np.flatnonzero(((ids < 0) & used).any(axis=1)):
            found[i] = self._with_bytes(words[i], np.frombuffer(found[i], "<i4"))
        return found

    def _with_bytes(self, word: str, ids: np.ndarray) -> bytes:
        """Byte pieces in place of the characters that have no piece."""
        out, at = [], 0
        for i in ids.tolist():
            if i < 0:
                out += [self.bytes[b] for b in word[at].encode("utf-8", "surrogatepass")]
                at += 1
            else:
                out.append(i)
                at += len(self.content[i].decode())
        return np.array(out, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        split = [pieces(t) for t in texts]
        if self.held > MAX_KNOWN:
            self.known, self.held = {}, 0
        new = {word: self._cut(SPACE + word.replace(" ", SPACE)) for word in set().union(*split).difference(self.known)}
        by_length = defaultdict(list)
        for part in set().union(*new.values()):
            spread = 1 << max(0, len(part).bit_length() - 4) if len(part) > LONG else 1
            by_length[-(-len(part) // spread) * spread].append(part)
        ids = {}
        for length, parts in by_length.items():
            step = max(1, CELLS // (length + 1) // self.longest)
            for a in range(0, len(parts), step):
                ids.update(zip(parts[a : a + step], self._search(parts[a : a + step], length)))
        self.known.update((word, b"".join(map(ids.__getitem__, parts))) for word, parts in new.items())
        self.held += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, s)) for s in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as :meth:`encode` gives them."""
        return b"".join(map(self.content.__getitem__, np.frombuffer(ids, "<i4").tolist())).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with two more columns: ``piece_ids`` (array of int) and ``decodes``, whether decoding
    them gives the text again.

    A null or empty text has no ids and decodes to the empty text. Decoding restores every text
    but for the character U+2581, which stands for a space in SentencePiece. Columns named
    ``piece_ids`` or ``decodes`` are replaced; all others stay as they are; repeated rows stay
    repeated; an empty table gives an empty result.
    """
    kept = docs.drop("piece_ids", "decodes")
    schema = StructType([*kept.schema, StructField("piece_ids", ArrayType(IntegerType())), StructField("decodes", BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = codec.encode(texts)
            ends = np.cumsum([0, *(len(ids) // 4 for ids in found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
            same = pa.array([codec.decode(ids) == text.replace(SPACE, " ") for ids, text in zip(found, texts)])
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, same], [*batch.schema.names, "piece_ids", "decodes"])

    return kept.mapInArrow(encode, schema)
