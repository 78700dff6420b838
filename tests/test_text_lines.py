"""Compare byte-range reads of text files with whole-file line splitting. The malformed bytes are synthetic."""

import gzip
import json
import random
from codecs import BOM_UTF8
from collections import Counter

import pytest
from curbline.sources.folders import read_folder
from curbline.sources.text_lines import read_lines

_BYTE_FRAGMENTS = [b"\n", b"\r\n", b"\r", b"a", b"word " * 9, "ñ€".encode(), b"\xff"]


@pytest.mark.parametrize("range_bytes", [1, 7, None])
def test_each_line_is_read_exactly_once_for_any_split_size(
    spark, tmp_path, range_bytes
):
    rng = random.Random(5)
    contents = {
        f"{number}.txt": b"".join(rng.choices(_BYTE_FRAGMENTS, k=25))
        for number in range(3)
    }
    contents |= {
        "empty.txt": b"",
        "break.txt": b"\n",
        "marked.txt": BOM_UTF8 + b"one\ntwo",
        "mark.txt": BOM_UTF8,
    }
    contents["packed.txt.GZ"] = contents["0.txt"]
    for name, content in contents.items():
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".GZ") else content
        )
    assert Counter(
        map(tuple, read_lines(read_folder(spark, tmp_path), range_bytes).collect())
    ) == Counter(
        (name, line.decode(errors="replace"))
        for name, content in contents.items()
        for line in content.removeprefix(BOM_UTF8).splitlines()
    )


def test_large_file_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number:040d}\n" for number in range(200_000))
    )
    lines_df = read_lines(read_folder(spark, tmp_path), 1_200_000).selectExpr(
        "value", "spark_partition_id() AS task"
    )
    n_lines, total, n_tasks = lines_df.selectExpr(
        "count(*)", "sum(bigint(value))", "count(DISTINCT task)"
    ).first()
    assert (n_lines, total) == (200_000, sum(range(200_000))) and n_tasks > 1


def test_empty_folder_returns_no_lines(spark, tmp_path):
    assert read_lines(read_folder(spark, tmp_path)).isEmpty()
