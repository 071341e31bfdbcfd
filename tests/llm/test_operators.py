"""Each operator against a brute-force version, the tokenizer's own library or an exact round trip.

All texts are made up for the tests."""

import gzip
import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from skein.llm import exact_duplicates, importance, jaccard_join, mixing, piece_viterbi, token_counts, token_files, warc, winnowing
from skein.llm.jobs import tokenizer_file
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n long"
ODD = [None, "", " ", "  two  spaces ", "a\n\n b\t \tc", "it's 's é²½ 日本語 　x 😀", "<|endoftext|> <s>", "x" * 3000, "▁ a▁ b"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 40, 120]))) for _ in range(120)]
    texts += texts[:10] * 3  # exact copies
    for base in texts[3:9] * 4:  # near copies
        words = base.split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += ODD
    return [(i, t, rng.choice(["a", "a", "a", "b", None]), i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    found = {r[0]: tuple(r)[1:] for r in exact_duplicates.exact_duplicates(docs, fan_bits=1).collect()}
    assert found == expected
    assert exact_duplicates.drop_exact_duplicates(docs.union(docs)).count() == len(groups)
    assert exact_duplicates.exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = lower_words(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and group[a] != group[b] and (both := len(sets[a] & sets[b])) and 100 * both >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_similar_sets_meet_whichever_way_they_are_listed(docs):
    counts, _ = jaccard_join.element_counts(docs)
    listed = [{r.doc_id: set(r.entries) for r in jaccard_join.signatures(docs, counts, limit).collect()} for limit in (0, 30, 10**6)]
    links = jaccard_join.near_duplicates(docs).where("component_id <> doc_id AND n_shingles > 10").collect()
    assert links and all(any(own[r.doc_id] & own[other] for other in own if other != r.doc_id) for own in listed for r in links)


def test_near_copies_too_long_for_a_profile_are_linked(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PROFILE", 1)  # one bucket is full at a 128th of the usual length
    words = [f"w{i}" for i in range(40_000)]
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), " ".join(words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_mix(docs, rows, empty):
    found = mixing.mix_sources(docs, weights=(1, 3), max_repeats=2).collect()
    assert sorted(r.doc_id for r in found) == [r[0] for r in rows]
    assert {r.doc_id: r["size"] for r in found} == {i: len(WORD.findall(t or "")) for i, t, *_ in rows}
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert all(r.source_size == sum(x["size"] for x in own) and 0 <= r.copies <= 2 for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r["size"] for r in found))
    assert mixing.mix_sources(empty).count() == 0


def test_mix_gives_the_excess_of_full_sources_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes, (8, 1, 1, 5), 3).collect()}
    assert targets == {"a": 30.0, "b": 990.0, "c": 990.0, None: 0.0}


def test_token_counts(docs, rows, empty):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.count_tokens(docs, model, limit=100).collect()}
    counts = {i: len(library.encode(t or "")) for i, t, *_ in rows}
    assert found == {i: (len((t or "").encode()), counts[i], counts[i] > 100) for i, t, *_ in rows}
    assert token_counts.count_tokens(empty, model).count() == 0


def test_token_files(docs, rows, empty, scratch):
    from tokenizers import Tokenizer

    content = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_buffer(content)
    files = token_files.write_token_files(docs, f"{scratch}/ids", content)
    found, start = {r.doc_id: r for r in token_files.read_token_files(files, f"{scratch}/ids").collect()}, 0
    for i, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.write_token_files(empty, f"{scratch}/none", content).count() == 0


def test_token_file_notices_a_changed_frame(scratch):
    content = bytearray(b"".join(token_files.pack([(7, b"\1\0\0\0" * 9), (9, b"\2\0\0\0")])))
    path = f"{scratch}/one.zst"
    for change in (False, True):
        content[-FOOTER_AND_TABLE + 8] ^= change  # the first frame's checksum
        with open(path, "wb") as out:
            out.write(content)
        file = token_files.TokenFile(fs.LocalFileSystem().open_input_file(path))
        assert file.doc_ids.tolist() == [7, 9] and file.tokens(1).tolist() == [2]
        if change:
            with pytest.raises(ValueError, match="checksum"):
                file.tokens(0)
        else:
            assert file.tokens(0).tolist() == [1] * 9


FOOTER_AND_TABLE = 9 + 3 * 12


def test_pieces_match_the_library_as_a_unigram_model(docs, rows, empty):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as format

    content = tokenizer_file("piece_bpe_32k.model")
    model = format.ModelProto()
    model.ParseFromString(content)
    model.trainer_spec.model_type = 1
    normal = [p for p in model.pieces if p.type == 1]
    for piece, score in zip(normal, piece_viterbi.piece_scores(np.array([p.score for p in normal]))):
        piece.score = float(score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    words = sorted({w for _, t, *_ in rows for w in (t or "").split(" ")})
    codec = piece_viterbi.PieceCodec(content)
    assert [np.frombuffer(ids, "<i4").tolist() for ids in codec.encode(words)] == library.encode(words)
    assert piece_viterbi.encode_documents(docs, content).where("decodes").count() == len(rows)
    assert piece_viterbi.encode_documents(empty, content).columns == [*empty.columns, "piece_ids", "decodes"]


def test_importance_prefers_text_like_the_target(spark, empty):
    rng = random.Random(3)
    good, bad = [f"good{i}" for i in range(40)], [f"junk{i}" for i in range(40)]
    made = [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=200)), "a", 0) for i in range(400)]
    docs = spark.createDataFrame([*made, (400, None, None, None)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    kept = {r.doc_id for r in importance.select_by_importance(docs, labels).collect()}
    assert len([i for i in kept if i % 4]) >= 0.98 * 300 and len([i for i in kept if i % 4 == 0]) <= 6
    assert importance.select_by_importance(empty, labels).count() == 0


def test_importance_keeps_all_good_text_whatever_share_of_the_labels_is_good(spark):
    rng = random.Random(4)
    made = [(i, " ".join(f"{'junk' if i % 10 == 0 else 'good'}{rng.randrange(40)}" for _ in range(200))) for i in range(400)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i + j, j) for i in range(0, 300, 10) for j in (0, 1)], "doc_id long, quality int")  # half and half
    kept = {r.doc_id for r in importance.select_by_importance(docs, labels).collect()}
    assert len([i for i in kept if i % 10]) >= 0.98 * 360 and len([i for i in kept if i % 10 == 0]) <= 4


def test_kth_largest(spark):
    values = [random.Random(i).gauss(0, 10 ** (i % 5)) for i in range(3000)] + [5.0] * 500
    table = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 700, 1500, 3500):
        assert importance.kth_largest(table, "v", k) == sorted(values, reverse=True)[k - 1]


def test_winnowing(spark, docs, rows):
    k, window = 3, 4
    for r in docs.select("text", winnowing.fingerprint(F.col("text"), k, window).alias("found")).collect():
        words = WORD.findall(r.text or "")
        assert len(r.found) == 0 if not words else len(r.found) >= 1
        if len(words) >= k:
            positions = [e.position for e in r.found]
            last = max(1, len(words) - k + 1 - window + 1)
            assert positions == sorted(set(positions)) and all(any(a <= p < a + window for p in positions) for a in range(last))
    ties = spark.createDataFrame([("a " * 12,)], "text string").select(winnowing.fingerprint(F.col("text"), k, window).alias("found")).first()
    assert [e.position for e in ties.found] == list(range(3, 10))


def test_archive_derivatives(spark):
    page = "<html><head><title>A &amp; B</title></head><body><script>no</script><p>One</p><p>T&eacute;xt <a href='/x'>two</a></p></body></html>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n{page}".encode()
    head = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://e.example/\r\nContent-Length: {len(http)}\r\n\r\n"
    other = b"WARC/1.1\r\nWARC-Type: request\r\n\r\nGET /"
    responses = spark.createDataFrame([(bytearray(head.encode() + http + b"\r\n\r\n"),), (None,), (bytearray(b""),), (bytearray(other),)], "record binary")
    metadata, conversion = sorted(warc.derivatives(responses).collect(), key=lambda r: r.warc_type, reverse=True)
    assert conversion.content == "One\nTéxt two" and conversion.refers_to == metadata.refers_to == "<urn:uuid:1>"
    assert "title: A & B\r\n" in metadata.content and "outlink: /x\r\n" in metadata.content
    assert conversion.source_payload_digest == warc.digest(page.encode()) and conversion.block_digest == warc.digest(conversion.content.encode())
    assert warc.parse_headers(bytes(conversion.record).partition(b"\r\n\r\n")[0]) == conversion.headers


def test_archive_derivatives_undo_http_codings():
    page = "<title>A</title><p>One</p><a href='/x'>two</a>".encode()
    chunked = lambda body: b"".join(b"%x\r\n%s\r\n" % (len(body[a : a + 20]), body[a : a + 20]) for a in range(0, len(body), 20)) + b"0\r\n\r\n"
    cases = [
        ("Transfer-Encoding: chunked", chunked(page)),
        ("content-encoding: gzip\r\nTransfer-Encoding: chunked", chunked(gzip.compress(page))),
        ("Content-Encoding: gzip", gzip.compress(page[:9]) + gzip.compress(page[9:])),
        ("Content-Encoding: deflate", zlib.compress(page)),
        ("Content-Encoding: deflate", zlib.compress(page, wbits=-15)),
        ("Content-Encoding: br", pa.compress(page, "brotli", asbytes=True)),
        ("Content-Encoding: zstd", pa.compress(page, "zstd", asbytes=True)),
        ("Content-Encoding: gzip\r\nTransfer-Encoding: chunked", page),  # stored decoded, header fields kept
    ]
    for fields, body in cases:
        record = f"WARC/1.1\r\nWARC-Type: response\r\n\r\nHTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + body
        metadata, conversion = warc.derive(record)
        assert conversion[8] == "A\nOne\ntwo", fields
        assert "title: A\r\n" in metadata[8] and "outlink: /x\r\n" in metadata[8]
        assert conversion[6] == warc.digest(body)


def test_documents_just_short_of_being_alike_are_not_paired(spark, monkeypatch):
    """2,000 texts that share 70 to 79 % of their shingles with 300 near copies of one text."""
    rng = random.Random(8)
    base = [f"w{i}" for i in range(400)]

    def edited(i, changes):
        words = list(base)
        for place in rng.sample(range(4, 396, 5), changes):  # each changes five shingles of its own
            words[place] = f"own{i}-{place}"
        return " ".join(words)

    texts = [edited(i, rng.randint(1, 4)) for i in range(300)] + [edited(i, rng.randint(15, 17)) for i in range(300, 2300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs, made = jaccard_join.unconnected_pairs, []
    monkeypatch.setattr(jaccard_join, "unconnected_pairs", lambda *a: made.append(pairs(*a).checkpoint()) or made[-1])
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert made[0].count() < 2300
    assert all(found[i] == 0 for i in range(300))
    own = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(t.split() for t in texts)}
    for i in rng.sample(range(300, 2300), 40):
        linked = any(100 * len(own[i] & own[j]) >= 80 * len(own[i] | own[j]) for j in own if j != i)
        assert linked == (found[i] != i)


def test_near_copies_meet_few_others_when_the_first_is_far_off(spark, monkeypatch):
    """800 made-up edits of one text, which stands among them: many pairs are alike, as many just not."""
    rng = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(800):
        words = list(base)
        for place in rng.sample(range(4, 146, 5), {0: 4, 500: 0}.get(i, rng.choice([1, 2, 3, 4, 6]))):
            words[place] = f"own{i}-{place}"
        texts.append(" ".join(words))
    pairs, made = jaccard_join.unconnected_pairs, []
    monkeypatch.setattr(jaccard_join, "unconnected_pairs", lambda *a: made.append(pairs(*a).checkpoint()) or made[-1])
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert made[0].count() < 800
    own = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in (t.split() for t in texts)]
    expected = list(range(800))
    for i in range(800):
        for j in range(i):
            if expected[i] != expected[j] and 100 * len(own[i] & own[j]) >= 80 * len(own[i] | own[j]):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if c == high else c for c in expected]
    assert [found[i] for i in range(800)] == expected
