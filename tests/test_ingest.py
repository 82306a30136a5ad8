"""Parsing of raw line tables: headers, copies, positions and quarantine."""

from __future__ import annotations

import datetime as dt

from otzyv.sources import ingest
from otzyv.sources.tables import FREQ_LINES, LABEL_LINES, REVIEW_LINES

T0 = dt.datetime(2016, 3, 1, 12, 0)


def test_review_lines_drop_headers_collapse_copies_and_number_documents(spark):
    rows = [
        (1, "f1", 0, 7, None, T0, "content"),
        (2, "f1", 1, 7, T0, T0, "Быстрая доставка"),
        (3, "f1", 2, 7, None, T0, "   "),
        (4, "f1", 3, 7, None, T0, "content"),
        (5, "f1", 4, 7, T0, T0, "Content"),
        (6, "f1", 5, 7, None, T0, None),
        (2, "f1", 1, 7, T0, T0, "Быстрая доставка"),
        (7, "f2", 0, 8, None, T0, "content"),
        (8, "f2", 3, 8, T0, T0, "ок"),
    ]
    docs = ingest.ingest_review_lines(spark.createDataFrame(rows, REVIEW_LINES))
    got = {r["line_id"]: (r["batch"], r["doc_no"], r["text"]) for r in docs.collect()}
    assert got == {
        2: ("f1", 0, "Быстрая доставка"),
        3: ("f1", 1, "   "),
        5: ("f1", 2, "Content"),
        6: ("f1", 3, ""),
        8: ("f2", 0, "ок"),
    }


def test_label_lines_keep_positions_of_invalid_lines(spark):
    values = ["1;0;0;0;1;0", "0;1;0;0;0;1;", "", "1;o;0;0;0;0", "0;0", "1.0;0", "да", "?", "1;0\r"]
    rows = [(100 + i, "f1", i, v, T0) for i, v in enumerate(values)]
    labels, quarantine = ingest.ingest_label_matrix(spark.createDataFrame(rows, LABEL_LINES))
    got = {r["doc_no"]: list(r["labels"]) for r in labels.collect()}
    assert got == {0: [1, 0, 0, 0, 1, 0], 1: [0, 1, 0, 0, 0, 1], 4: [0, 0]}
    assert sorted(r["line_no"] for r in quarantine.collect()) == [2, 3, 5, 6, 7, 8]


def test_frequency_lines_parse_strictly(spark):
    header = "Lemma\tPoS\tFreq(ipm)\tR\tD\tDoc"
    values = [
        header,
        "Печь\ts\t30.0\t80\t90\t500",
        "кот\ts\t12.5\t70\t80\t300\t",
        header,
        "мочь\tv\t5,0\t10\t20\t30",
        "мочь\tv\t5.0\t10\t20",
        "мочь\tv\t5.0\t10\t20\t30\r",
        "дом\ts\t1e2\t1\t-2\t3",
    ]
    rows = [(i, "a.tsv", i, v) for i, v in enumerate(values)]
    parsed, quarantine = ingest.ingest_frequency_table(spark.createDataFrame(rows, FREQ_LINES))
    got = sorted((r["lemma"], r["pos"], r["freq_ipm"], r["r"], r["d"], r["doc"]) for r in parsed.collect())
    assert got == [
        ("дом", "s", 100.0, 1, -2, 3),
        ("кот", "s", 12.5, 70, 80, 300),
        ("печь", "s", 30.0, 80, 90, 500),
    ]
    assert sorted(r["line_no"] for r in quarantine.collect()) == [4, 5, 6]


def test_spelling_dictionary_last_valid_line_wins(spark):
    rows = [
        (1, "main.tsv", 0, "Lemma\tFreq"),
        (2, "main.tsv", 1, "код\t20"),
        (3, "main.tsv", 2, "кот\t10"),
        (4, "main.tsv", 3, "дом"),
        (5, "main.tsv", 4, "кит\t"),
        (6, "main.tsv", 5, ""),
        (7, "zextra.tsv", 0, "код\t0"),
        (8, "zextra.tsv", 1, "Кот\t3.5"),
    ]
    dictionary, quarantine = ingest.ingest_spelling_dictionary(spark.createDataFrame(rows, FREQ_LINES))
    assert {r["word"]: r["freq"] for r in dictionary.collect()} == {"код": 0.0, "кот": 10.0, "Кот": 3.5}
    assert sorted(r["line_no"] for r in quarantine.collect()) == [3, 4, 5]


def test_dictionary_pages_keep_exact_html_extension_and_decode_one_char_per_byte(spark):
    from otzyv.sources.tables import DICT_PAGES

    body = "<p>Кот—</p>".encode("cp1251") + b"\x98"
    rows = [
        (1, "a.html", T0, bytearray(body)),
        (2, "b.HTML", T0, bytearray(body)),
        (3, "c.htm", T0, bytearray(body)),
        (4, "d.html.bak", T0, bytearray(body)),
    ]
    pages = ingest.ingest_dictionary_pages(spark.createDataFrame(rows, DICT_PAGES)).collect()
    assert [r["page_id"] for r in pages] == [1]
    assert pages[0]["html"] == "<p>Кот—</p>�"
    assert len(pages[0]["html"]) == len(body)
