"""The command-line entry points."""

import os

from tallyline.cli import main
from tests.conftest import read_parts, write_files


def test_report_and_wordcount(spark, workdir, capsys):
    folder = write_files(os.path.join(workdir, "in"), {"a.txt": "2\t1\t70\r\n10\t10\t80", "b.txt": "2\t2\t75\r\n2\t3\t90"})
    assert main(["report", folder, os.path.join(workdir, "report")]) == 0
    assert read_parts(os.path.join(workdir, "report"))[0] == "10\t10.0\n2\t2.0\ntotal\t6.0\n"
    assert main(["report", folder, os.path.join(workdir, "report")]) == 1
    assert "failed" in capsys.readouterr().err
    assert main(["wordcount", folder, os.path.join(workdir, "words")]) == 0
    want = "1\t1\n10\t2\n2\t4\n3\t1\n70\t1\n75\t1\n80\t1\n90\t1\n"
    assert read_parts(os.path.join(workdir, "words"))[0] == want


def test_total_of_one_file(spark, workdir, capsys):
    # Running float32 total truncated per line: 5 then 4.5 -> 4; the floored sum is 5 - 1 = 4 too,
    # while -0.5 first keeps the running total at 0 and then 5.
    files = write_files(os.path.join(workdir, "in"), {"x.tsv": "a\t-0.5\r\nb\t5\r\n", "y.tsv": "a\t0.9\na\t0.9\na\t0.9\n"})
    assert main(["total", os.path.join(files, "x.tsv")]) == 0
    assert capsys.readouterr().out.strip() == "5"
    assert main(["total", "--floored", os.path.join(files, "x.tsv")]) == 0
    assert capsys.readouterr().out.strip() == "4"
    assert main(["total", os.path.join(files, "y.tsv")]) == 0
    assert capsys.readouterr().out.strip() == "0"
    assert main(["total", os.path.join(files, "missing.tsv")]) == 1
