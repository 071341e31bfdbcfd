"""Broken pages and texts without spaces take time in proportion to their length. All of them are made up."""

import random
import time

import pytest

from skein.llm import piece_viterbi, warc
from skein.llm.jobs import tokenizer_file


@pytest.mark.parametrize("part", ["<!--", "<head ", "<a ", "<p ", "<title ", "<title>", "</script", "<a href='", "&#9", "&#"])
def test_a_megabyte_of_broken_html_is_read_at_once(part):
    page = "<p>text</p>" + part * (1_000_000 // len(part)) + "9" * 5000
    start = time.process_time()
    assert warc.page_text(page).startswith("text")
    warc.page_title(page), warc.page_links(page)
    assert time.process_time() - start < 5


def test_hidden_parts_titles_and_links():
    page = "<!-- <p>no --><title>A &lt; B</title ><SCRIPT>no</script\n>yes<style>kept <a x href = '/a'>1<a href=>2<a data-x href=/c href=/d>3<a href='/a'>"
    assert warc.page_text(page) == "A < B yeskept 123"
    assert warc.page_title(page) == "A < B" and warc.page_title("<title>open") is None
    assert warc.page_links(page) == ["/a", "/c"] and warc.page_links("<a href='/a>b'>") == ["/a>b"]


def test_long_words_have_the_ids_of_the_whole_search():
    """Cut words against the same search over whole ones."""
    codec, whole = (piece_viterbi.PieceCodec(tokenizer_file("piece_bpe_32k.model")) for _ in range(2))
    whole._cut = lambda word: [word]
    rng = random.Random(3)
    alphabets = ["".join(map(chr, range(0x4E00, 0x5200))), "etaoinshr", "ab=/+09", "的一是不了人我在有他", "é▁ x"]
    texts = ["".join(rng.choices(a, k=rng.randrange(1, 200))) for a in alphabets for _ in range(20)]
    found = codec.encode(texts)
    assert found == whole.encode(texts)
    assert [codec.decode(ids) for ids in found] == [t.replace("▁", " ") for t in texts]


def test_text_without_spaces_is_encoded_as_fast_as_words():
    codec = piece_viterbi.PieceCodec(tokenizer_file("piece_bpe_32k.model"))
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(rng.randrange(2000))) for _ in range(100)]
    start = time.process_time()
    codec.encode(texts)
    assert time.process_time() - start < 2
