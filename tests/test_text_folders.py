"""Jobs started from the command line with text files in and text files out."""

from __future__ import annotations

from pathlib import Path

import pytest

from linework.__main__ import main


def run(spark, tmp_path, job: str, files: dict[str, str], *options: str) -> list[str]:
    source = tmp_path / job / "in"
    source.mkdir(parents=True)
    for name, content in files.items():
        (source / name).write_bytes(content.encode())
    assert main([job, str(source), str(tmp_path / job / "out"), "--text", *options]) == 0
    return sorted(line for part in Path(tmp_path / job / "out").glob("part-*") for line in part.read_text().splitlines())


def test_each_job_reads_and_writes_text(spark, tmp_path):
    # Lines end with a line feed, a carriage return or both.
    assert run(spark, tmp_path, "word_count_clean_job", {"a": "to be,\ror not\r\nto be", "b": "!\n"}) == ["\t1", "be\t2", "not\t1", "or\t1", "to\t2"]
    assert run(spark, tmp_path, "word_count_space_job", {"a": "to be,\rto  be\r\n"}) == ["(,1)", "(be,,1)", "(be,1)", "(to,2)"]
    assert run(spark, tmp_path, "loan_difference_job", {"R": "x\t1\rx\t1\ny\t2", "S": "y\t2\r\n", "R.bak": "z\t3"}) == ["x\t1"]
    assert run(spark, tmp_path, "grandparent_pairs_job", {"t": "child parent\na b\rb c\r\na b\nb d"}) == ["a\tc", "a\td"]
    sales = {"t": "a,b\rb,a,a\r\na\nc"}
    assert run(spark, tmp_path, "frequent_itemsets_job", sales, "--n", "2", "--min-support", "0.5") == ["a,b"]
    assert run(spark, tmp_path, "frequent_itemsets_raw_job", sales, "--n", "2", "--min-support", "0.75", "--total", "4") == ["a,b"]
