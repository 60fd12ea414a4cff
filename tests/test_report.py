"""The lateness report from text folders: means, the total row, order on disk, failures."""

import math
import os

import pytest
from tallyline.plans.lateness import lateness_report_job, lateness_report_text_job
from tests.conftest import read_parts, write_files


def run_report(spark, workdir, files):
    folder = write_files(os.path.join(workdir, "in"), files)
    out = os.path.join(workdir, "out")
    rows = lateness_report_job(spark, folder, out).collect()
    detail = {r.key: r.mean for r in rows if not r.is_total}
    totals = [r.mean for r in rows if r.is_total]
    assert len(totals) == 1
    return detail, totals[0], out


def test_unequal_groups_mean_of_means_and_text_order(spark, workdir):
    # Id 2 has three lines, id 10 one; the total is the mean of the means.
    detail, total, out = run_report(spark, workdir, {"a.txt": "2\t1\t70\r\n10\t10\t80", "b.txt": "2\t2\t75\r\n2\t3\t90"})
    assert detail == {"10": 10.0, "2": 2.0}
    assert total == 6.0
    text, _ = read_parts(out)
    assert text == "10\t10.0\n2\t2.0\ntotal\t6.0\n"


def test_real_total_key_stays_separate(spark, workdir):
    detail, total, out = run_report(spark, workdir, {"a.txt": "total\t1\nzed\t3\n"})
    assert detail == {"total": 1.0, "zed": 3.0}
    assert total == 2.0
    assert read_parts(out)[0] == "total\t1.0\nzed\t3.0\ntotal\t2.0\n"


def test_duplicate_lines_across_files_count(spark, workdir):
    detail, total, _ = run_report(spark, workdir, {"a.txt": "a\t1\na\t4\n", "b.txt": "a\t1\n"})
    assert detail == {"a": 2.0} and total == 2.0


def test_empty_input_gives_nan_total(spark, workdir):
    detail, total, out = run_report(spark, workdir, {"a.txt": ""})
    assert detail == {} and math.isnan(total)
    assert read_parts(out)[0] == "total\tNaN\n"


def test_negative_and_verbatim_keys(spark, workdir):
    detail, total, _ = run_report(spark, workdir, {"a.txt": "a\t-0.5\na\t5\n"})
    assert detail == {"a": 2.25} and total == 2.25
    detail, total, out = run_report(spark, os.path.join(workdir, "verbatim"), {"a.txt": "1\t1\n01\t2\n 1\t3\n\t4\n"})
    assert detail == {"1": 1.0, "01": 2.0, " 1": 3.0, "": 4.0}
    assert total == 2.5
    assert read_parts(out)[0] == "\t4.0\n 1\t3.0\n01\t2.0\n1\t1.0\ntotal\t2.5\n"


# Deliberately malformed files, made up for the test.
@pytest.mark.parametrize("bad", ["a\n", "a\t\n", "id\tlate\n", "a\t1\n\nb\t2\n", "a\t1\n\n"])
def test_malformed_line_fails_and_writes_nothing(spark, workdir, bad):
    # The job fails before its output folder exists.
    folder = write_files(os.path.join(workdir, "in"), {"a.txt": "ok\t1\n", "b.txt": bad})
    out = os.path.join(workdir, "out")
    with pytest.raises(Exception, match="malformed lateness line"):
        lateness_report_job(spark, folder, out)
    assert not os.path.exists(out)


def test_existing_output_folder_is_refused(spark, workdir):
    folder = write_files(os.path.join(workdir, "in"), {"a.txt": "a\t1\n"})
    out = os.path.join(workdir, "out")
    os.makedirs(out)
    with open(os.path.join(out, "keep.txt"), "w") as handle:
        handle.write("x")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        lateness_report_job(spark, folder, out)
    assert os.listdir(out) == ["keep.txt"]


def test_missing_input_is_an_error(spark, workdir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        lateness_report_job(spark, os.path.join(workdir, "missing"), os.path.join(workdir, "out"))


def test_hidden_files_skipped_and_subfolders_read(spark, workdir):
    # Names starting with '_' or '.' are not input.
    detail, total, _ = run_report(
        spark, workdir, {"_x": "a\t100\n", ".y": "a\t100\n", "c1/d.tsv": "a\t1\n", "c2/d.tsv": "a\t3\n"}
    )
    assert detail == {"a": 2.0} and total == 2.0


def test_many_keys_are_globally_ordered_across_part_files(spark, workdir):
    keys = [str(i) for i in range(1, 400)] + ["total", " 7", "ａ1"]
    body = "".join(f"{k}\t{i % 17}.25\n" for i, k in enumerate(keys))
    # Keep all shuffle partitions so that the output spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _, _, out = run_report(spark, workdir, {"a.txt": body, "b.txt": body})
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    text, names = read_parts(out)
    assert len(names) > 1
    written = [line.split("\t")[0] for line in text.splitlines()]
    assert written[:-1] == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert written[-1] == "total"


def test_report_text_positions(spark, workdir):
    folder = write_files(os.path.join(workdir, "in"), {"a.txt": "2\t1\t70\r\n10\t10\t80", "b.txt": "2\t2\t75\r\n2\t3\t90"})
    rows = lateness_report_text_job(spark, folder, os.path.join(workdir, "out")).orderBy("pos").collect()
    assert [(r.pos, r.line) for r in rows] == [(1, "10\t10.0"), (2, "2\t2.0"), (3, "total\t6.0")]


def test_grouped_and_total_jobs_fail_on_malformed_lines(spark, workdir):
    from datetime import datetime

    from tallyline.plans.lateness import float32_total_per_file, floored_total_per_file, report_by_day, report_by_file

    # Made-up lateness files; one holds a header line on purpose.
    when = datetime(2026, 3, 2, 18)
    good = [("c1/20260302.tsv", 1, "a\t1", when), ("c1/20260302.tsv", 2, "b\tNaN", when)]
    bad = good[:1] + [("c2/20260302.tsv", 1, "id\tlate", when)]
    schema = "file string, line_no bigint, line string, ingested_at timestamp_ntz"
    good_dir, bad_dir = os.path.join(workdir, "good"), os.path.join(workdir, "bad")
    spark.createDataFrame(good, schema).write.parquet(os.path.join(good_dir, "late_lines.parquet"))
    spark.createDataFrame(bad, schema).write.parquet(os.path.join(bad_dir, "late_lines.parquet"))
    for job in (report_by_file, report_by_day, float32_total_per_file, floored_total_per_file):
        with pytest.raises(Exception, match="malformed lateness line"):
            job(spark, bad_dir).collect()
    # A NaN measure is a number for the report but not for the floored total.
    rows = {(r.key, r.is_total): r.mean for r in report_by_file(spark, good_dir).collect()}
    assert rows[("a", False)] == 1.0 and math.isnan(rows[("b", False)]) and math.isnan(rows[("total", True)])
    with pytest.raises(Exception, match="non-finite"):
        floored_total_per_file(spark, good_dir).collect()
    assert {r.file: r.total for r in float32_total_per_file(spark, good_dir).collect()} == {"c1/20260302.tsv": 0}


def test_compressed_input_files(spark, workdir):
    import gzip

    folder = os.path.join(workdir, "in")
    os.makedirs(os.path.join(folder, "c1"))
    with gzip.open(os.path.join(folder, "c1", "20260302.tsv.gz"), "wb") as handle:
        handle.write(b"2\t1\t70\r\n10\t10\t80\r\n")
    write_files(folder, {"c2/20260302.tsv": "2\t2\t75\r\n2\t3\t90"})
    rows = lateness_report_job(spark, folder, os.path.join(workdir, "out")).collect()
    assert {(r.key, r.is_total): r.mean for r in rows} == {("10", False): 10.0, ("2", False): 2.0, ("total", True): 6.0}
