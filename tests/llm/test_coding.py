"""BPE coding, packing and page extraction, on rows made up for the tests."""

from __future__ import annotations

import gzip
import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from reqscope.llm import arc, bpe, html_text, packing

ODD = ["", " ", "a", "it's we'll they've 'tis x'", "  two\n\n three\t", "é ñ ß 漢字", "<|endoftext|> a<|endoftext|>", "\0 \0", "a" * 3000, "=+" * 200, " " * 99 + "x"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_ids_equal_the_library(library):
    rng = random.Random(3)
    letters = ["a", "th", "e", "ing", " ", " ", "'", "s", "re", "\n", "é", "7", "%", "　", " "]
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(0, 40))) for _ in range(5000)]
    coder = bpe.Vocabulary(bpe.vocabulary_text())
    ours = [ids.tolist() for ids in coder.encode(texts)]
    assert ours == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [coder.decode(ids) for ids in ours] == texts


def test_a_full_word_table_is_emptied(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_WORDS", 50)
    coder = bpe.Vocabulary(bpe.vocabulary_text())
    texts = [" ".join(f"w{i}x{j}" for j in range(8)) for i in range(20)]
    assert [coder.decode(i.tolist()) for t in texts for i in coder.encode([t])] == texts


def test_one_text_may_have_more_words_than_the_table(monkeypatch):
    monkeypatch.setattr(bpe, "MAX_WORDS", 50)
    coder = bpe.Vocabulary(bpe.vocabulary_text())
    text = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600))
    assert [coder.decode(i.tolist()) for i in coder.encode([text, "a b", text])] == [text, "a b", text]


def test_documents_are_encoded_and_decoded(spark):
    docs = spark.createDataFrame([(1, "one two", "x"), (1, "one two", "x"), (None, None, None), (3, "", "")], "doc_id long, text string, ids string")
    encoded = bpe.encode_documents(docs)
    assert sorted((r.doc_id or 0, r.text) for r in bpe.decode_documents(encoded).collect()) == [(0, ""), (1, "one two"), (1, "one two"), (3, "")]
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_best_fit_takes_the_fullest_sequence_with_room():
    assert packing.best_fit([7, 6, 3, 3, 1], 10) == ([0, 1, 0, 1, 1], [0, 0, 7, 6, 9])


def test_best_fit_equals_a_search_through_all_sequences():
    rng = random.Random(5)
    lengths = sorted((rng.randint(1, 64) for _ in range(2000)), reverse=True)
    rooms: list[int] = []
    for n in lengths:
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= n]
        if fitting:
            rooms[min(fitting)[1]] -= n
        else:
            rooms.append(64 - n)
    assert max(packing.best_fit(lengths, 64)[0]) + 1 == len(rooms)


def test_pieces_fill_sequences_without_gaps(spark, library):
    texts = {1: "word " * 3000, 2: None, 3: "short", 4: "a b c " * 700, 5: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = packing.pack_documents(docs).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 1024
    for doc_id, text in texts.items():
        own = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == doc_id)
        total = len(library.encode(text or "", add_special_tokens=False).ids) + 1
        assert sum(n for *_, n in own) == total and all(n == 1024 for *_, n in own[1:])
        assert [s for _, s, _ in own] == [0, *np.cumsum([n for *_, n in own])[:-1]]
    assert packing.pack_documents(docs.limit(0)).count() == 0


# The pages below are made up.
ARTICLE = "This is the first paragraph of the story, and it says that all of us were there when it began."


def test_article_is_told_from_its_surroundings():
    page = f"""<head><title>T</title></head><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on all of our pages.</div>
    <h1>A &amp; B</h1><p>{ARTICLE}<br>More<b>over</b></p><script>var t = "</p>";</script><p>Yes.</p>
    <div><a href="/1">Read this other story</a> <a href="/2">and that one</a></div><section id="comments"><p>{ARTICLE}</p></section><footer>&copy; 2025</footer>"""
    assert html_text.main_text(page) == f"A & B\n{ARTICLE} Moreover\nYes."


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("plain  text", "plain text"), ("<p>a<p>b", "a\nb"), ("<!-- x", ""), ("<p title='>'>a</p>", "a"), ("<p>1 < 2", "1 < 2")])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><p>a</p></div>", "a"),
    ("<div class='wide sidebar'><div>x</div>y</div><p>a", "a"),
    ("<p class='ad'>x <b>y</b><p>a<p>b", "a\nb"),
    ("<div><p class='ad'>x</div>a", "a"),
    ("<ul><li class='ad'>x<ul><li>y<li>z</ul>x<li>a</ul>b", "a\nb"),
    ("<table><tr><td class='ad'><p>x<td>a<tr><td>b</table>", "a\nb"),
])
def test_only_the_named_part_is_left_out(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<a", "x <b ", "<b '>'", "<!-", "<p>", "<script", "&lt;<"])
def test_damaged_pages_take_little_time(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    html_text.main_text(piece * (1_000_000 // len(piece)) + ">")
    assert time.process_time() - start < 4


@pytest.mark.parametrize("page, text", [
    ("a <!-- b > c", "a"), ("<p>a</p> b <!-- c", "a\nb"), ("<p>a<script>b > c", "a"), ("<p>a</p><script>x</script> b", "a\nb"),
    ("a <b title='>b</b> c", "a b c"), ("a <b", "a <b"), ("<!-- a --> b", "b"), ("<!--> a", ""),
])
def test_unclosed_parts(page, text):
    assert html_text.main_text(page) == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>", 0), (1, "u", "<p>a</p>", 0), (None, None, None, None)], "page_id long, url string, html string, text int")
    assert sorted((r.text, r.n_chars) for r in html_text.extract_pages(pages).collect()) == [("", 0), ("a", 1), ("a", 1)]


def arc_file(version: int, pages: list[tuple[int, str, bytes]]) -> bytes:
    """A small ARC file; ids stand in a response header."""
    names = "URL IP-address Archive-date Content-type" + (" Result-code Checksum Location Offset Filename" if version == 2 else "") + " Archive-length"
    more = " 200 - - 0 f" if version == 2 else ""
    about = f"{version} 0 Test\n{names}\n".encode()
    out = f"filedesc://f 0.0.0.0 20250102030405 text/plain{more} {len(about)}\n".encode() + about + b"\n"
    for number, url, body in pages:
        content = f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\nContent-Length: {len(body)}\r\n\r\n".encode() + body
        out += f"{url} 192.0.2.1 20250102030405 text/html{more} {len(content)}\n".encode() + content + b"\n"
    return out


def test_archives_survive_conversion(spark):
    tricky = b"a\r\n\r\nWARC/1.1\r\n\n\n"
    files = [arc_file(1, [(5, "http://a/ b", tricky), (7, "http://c", b"")]), arc_file(2, [(2, "http://d", tricky), (9, "http://e", b""), (1, "http://f", b"\xff\x00x")])]
    archives = spark.createDataFrame([(f,) for f in files], "content binary")
    rows = arc.originals_named(arc.read_warc(spark, arc.convert(archives, "X-Number"), "X-Number")).collect()
    found = {r.number: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows}
    assert found == {
        1: ("response", None, 3, arc.sha1(b"\xff\x00x")), 2: ("response", None, len(tricky), arc.sha1(tricky)), 5: ("revisit", 2, len(tricky), arc.sha1(tricky)),
        7: ("response", None, 0, arc.sha1(b"")), 9: ("revisit", 7, 0, arc.sha1(b""))}


def test_archives_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(arc, "ARCHIVE_BYTES", 10_000)
    pages = [(i, f"http://a/{i}", bytes([65 + i % 26]) * (20_000 if i == 7 else 900 + i)) for i in range(60)]
    archives = spark.createDataFrame([(arc_file(1, pages),), (arc_file(2, pages[:1]),)], "content binary")
    folder = arc.convert(archives, "X-Number")
    sizes = [len(gzip.decompress(r.content)) for r in spark.read.format("binaryFile").load(folder).collect()]
    assert len(sizes) > 5 and sorted(sizes)[-2] < 12_000
    rows = arc.originals_named(arc.read_warc(spark, folder, "X-Number")).collect()
    assert sorted((r.number, r.payload_bytes) for r in rows) == sorted((i, len(b)) for i, _, b in [*pages, pages[0]])
    assert {r.payload_digest for r in rows} == {arc.sha1(b) for _, _, b in pages}


def test_no_archives_give_no_records(spark):
    none = spark.createDataFrame([], "content binary")
    assert arc.read_warc(spark, arc.convert(none, "X-Number"), "X-Number").count() == 0


def test_wrong_arc_lengths_are_errors():
    with pytest.raises(ValueError):
        list(arc.arc_records(arc_file(1, [(1, "u", b"abc")])[:-3]))
