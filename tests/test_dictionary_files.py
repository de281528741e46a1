"""Dictionaries read from delivered text files: later lines win across file splits."""

import os

from adlens.sources.dictionaries import app_dictionary, read_stop_word_file, read_text_lines


def test_later_lines_win_across_splits(spark, scratch):
    path = os.path.join(scratch, "apps.txt")
    # Made-up dictionary lines: app i is listed with name "old<i>", then again later as "new<i>".
    lines = [f"{i}\told{i}\tcat\tcom.x{i}\tAP{i:05d}\tv1\t4.0" for i in range(4000)]
    lines += ["short\tline", ""]
    lines += [f"{i}\tnew{i}\tcat\tcom.x{i}\tAP{i:05d}\tv2\t4.1" for i in range(0, 4000, 3)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        text = read_text_lines(spark, path)
        assert text.rdd.getNumPartitions() > 4
        names = dict(map(tuple, app_dictionary(text).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(names) == 4000
    assert all(names[f"AP{i:05d}"] == (f"new{i}" if i % 3 == 0 else f"old{i}") for i in range(4000))


def test_stop_word_file_is_exact(spark, scratch):
    path = os.path.join(scratch, "stop.txt")
    with open(path, "w", encoding="utf-8") as f:
        f.write("the\nthe\nThe\n the\n\nand\t\n")
    got = sorted(r.word for r in read_stop_word_file(spark, path).collect())
    assert got == ["", " the", "The", "and\t", "the"]
