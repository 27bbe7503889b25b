"""Reading a folder tree of text files: line ends, hidden files, empty files, names."""

from __future__ import annotations

import os

from lexilink.sources.corpus import directory_summary, read_corpus_directory


def _tree(root):
    # A made-up corpus folder with mixed line ends, an empty file and hidden files.
    os.makedirs(os.path.join(root, "sub dir"))
    os.makedirs(os.path.join(root, "_hidden"))
    with open(os.path.join(root, "A b#1=2.txt"), "w", newline="") as f:
        f.write("one\r\ntwo\rthree\nfour")
    open(os.path.join(root, "empty.txt"), "w").close()
    with open(os.path.join(root, "_SUCCESS"), "w") as f:
        f.write("x")
    with open(os.path.join(root, ".part.crc"), "w") as f:
        f.write("x")
    with open(os.path.join(root, "_hidden", "in.txt"), "w") as f:
        f.write("x")
    with open(os.path.join(root, "sub dir", "A b#1=2.txt"), "w") as f:
        f.write("five\n")
    os.makedirs(os.path.join(root, "_hidden", "x", ".deep [1]"))
    with open(os.path.join(root, "_hidden", "x", ".deep [1]", "low.txt"), "w") as f:
        f.write("six\nseven")
    open(os.path.join(root, "_hidden", "none.txt"), "w").close()


def test_folder_summary(spark, scratch):
    root = os.path.join(scratch, "corpus")
    _tree(root)
    got = {r.doc_name: (r.n_files, r.n_lines) for r in directory_summary(spark, root).collect()}
    assert got == {"A b#1=2.txt": (2, 5), "empty.txt": (1, 0), "in.txt": (1, 1), "low.txt": (1, 2), "none.txt": (1, 0)}
    lines = sorted(r.line for r in read_corpus_directory(spark, root).collect())
    assert lines == ["five", "four", "one", "seven", "six", "three", "two", "x"]
    folded = {r.doc_name for r in directory_summary(spark, root, lower_names=True).collect()}
    assert folded == {"a b#1=2.txt", "empty.txt", "in.txt", "low.txt", "none.txt"}
