"""Reading folders of text files: line numbers, name decoding, routing by name."""

from __future__ import annotations

import os

from lodestar.sources.caret import read_dump_directory
from lodestar.sources.count_lines import read_key_count_files
from lodestar.sources.text_files import read_text_lines


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
        handle.write(text)


def test_line_numbers_and_names(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "a b+c.txt", "one\ntwo\n\nfour\n")
    _write(folder, "été.txt", "x\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_text_lines(spark, folder).collect())
    assert got == [("a b+c.txt", 1, "one"), ("a b+c.txt", 2, "two"), ("a b+c.txt", 3, ""),
                   ("a b+c.txt", 4, "four"), ("été.txt", 1, "x")]


def test_line_numbers_survive_split_files(spark, tmp_path):
    folder = str(tmp_path)
    lines = [f"line {i} " + "w" * (i % 50) for i in range(20000)]
    _write(folder, "big.txt", "\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        df = read_text_lines(spark, folder)
        assert df.rdd.getNumPartitions() > 4
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_dump_directory_routes_by_prefix(spark, tmp_path):
    folder = str(tmp_path)
    # Made-up dump files, one of them with a malformed line.
    _write(folder, "business_0000.txt", "b1^1 Elm St^List(Cafes)\nb8^^List(None)\n")
    _write(folder, "review_0000.txt", "r1^u1^b1^5.0\nr2^u1^b1^good\n")
    _write(folder, "users_0001.txt", "u1^Ada K.^x\n")
    _write(folder, "Business_0001.txt", "x^y^z\n")
    _write(folder, "tip_0000.txt", "a^b\n")
    tables = read_dump_directory(spark, folder)
    assert [tuple(r)[2:] for r in tables["business"].records.collect()] == [
        ("b1", "1 Elm St", "List(Cafes)")]
    assert [(r.line_no, r.reason) for r in tables["business"].rejects.collect()] == [(2, "arity")]
    assert [(r.review_id, r.stars) for r in tables["review"].records.collect()] == [("r1", 5.0)]
    assert [(r.user_id, r.name) for r in tables["users"].records.collect()] == [("u1", "Ada K.")]


def test_count_files(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "part-r-00000", "#a 2\n#b\t4\nbad  1\n")
    _write(folder, "part-r-00001", "#a 3\n")
    got = sorted((r.key, r.n) for r in read_key_count_files(spark, folder).collect())
    assert got == [("#a", 2), ("#a", 3), ("#b", 4)]
