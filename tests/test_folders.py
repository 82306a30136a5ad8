"""Raw text files and page folders read into line and page tables."""

from __future__ import annotations

import os
from otzyv.plans import model_jobs


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(content)


def test_programs_run_from_text_files(spark, scratch_dir):
    root = f"{scratch_dir}/files"
    header = "\t".join(["Lemma", "PoS", "Freq(ipm)", "R", "D", "Doc"])
    words = ["быстро", "доставка", "медленно", "магазин"]
    _write(f"{root}/freq_lines/f.tsv", "\n".join([header, *(f"{w}\ts\t{i + 1}.5\t1\t1\t1" for i, w in enumerate(words))]).encode())
    # made-up reviews: speed is positive where the text says so; one word is misspelt
    good, bad = "Быстро доставка", "медленно мгазин"
    _write(f"{root}/review_lines/a.csv", "\n".join(["content", *([good, bad] * 20), "", "content", good]).encode())
    _write(f"{root}/label_lines/a.csv", "\n".join(["1;0", "0;1"] * 20 + ["x"]).encode())
    _write(f"{root}/review_lines/b.csv", f"{bad}\n".encode())
    lexicon = spark.createDataFrame([("быстро", "быстрый", 0)], "form string, lemma string, rank int")
    out = model_jobs.run_from_text_files(spark, root, lexicon, f"{scratch_dir}/out")
    rows = {(r.file, r.doc_no): (r.text, r.labels, r.predicted) for r in out.collect()}
    fixed = "быстро доставка", "медленно магазин"
    assert {k: v[:2] for k, v in rows.items()} == {
        **{("a.csv", i): (fixed[i % 2], [1 - i % 2, i % 2]) for i in range(40)},
        ("a.csv", 40): ("", None),
        ("a.csv", 41): (fixed[0], None),
        ("b.csv", 0): (fixed[1], None),
    }
    assert (rows["a.csv", 41][2], rows["b.csv", 0][2], rows["a.csv", 40][2]) == (["speed"], ["quality"], [])
    written = spark.read.text(f"{scratch_dir}/out/dictionary/dictionary").count()
    assert written == 1 + len(words)
