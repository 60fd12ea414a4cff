"""Physical plans: column pruning, map-side combining, exchange reuse, no Python in the hot path."""
from tallyline.plans import lateness, records, words
from tests.plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_report_plan_is_jvm_only_with_one_scan_and_reused_exchange(spark, tables_dir):
    df = lateness.lateness_report_table(spark, tables_dir)
    df.collect()
    plan = plan_text(df, "simple")
    assert not any(node in plan for node in PYTHON_NODES)
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "partial_avg" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_record_aggregates_read_only_their_columns(spark, tables_dir):
    plan = plan_text(records.score_total_per_student(spark, tables_dir), "simple")
    assert "ReadSchema: struct<student_id:string,score:int>" in plan
    assert "PushedFilters: [IsNotNull(student_id)]" in plan
    assert "partial_sum" in plan
    plan = plan_text(records.floored_late_total(spark, tables_dir), "simple")
    assert "ReadSchema: struct<late:double>" in plan


def test_word_count_combines_before_the_shuffle(spark, tables_dir):
    plan = plan_text(words.word_counts_table(spark, tables_dir), "simple")
    assert "partial_count" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<line:string>" in plan


def test_grouped_reports_shuffle_aggregates_not_lines(spark, tables_dir):
    plan = plan_text(lateness.report_by_file(spark, tables_dir), "simple")
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    assert "partial_avg" in plan
    assert "ReadSchema: struct<file:string,line:string>" in plan


def test_latest_deliveries_are_dealt_out_before_copies_are_dropped(spark, tables_dir):
    plan = plan_text(lateness.latest_deliveries(spark.read.parquet(f"{tables_dir}/late_lines.parquet")), "simple")
    above, below = plan.split("REPARTITION_BY_COL")
    assert above.count("HashAggregate(keys=[file") == 2 and "Exchange hashpartitioning(file" in above.splitlines()[-1]
    assert "line#" not in "".join(row for row in below.splitlines() if "HashAggregate" in row)


def test_keywords_sort_only_the_first_ranks_again(spark, tables_dir):
    plan = plan_text(words.file_keywords(spark, tables_dir), "simple")
    assert "(rank#" in plan and "<= 10)" in plan.split("(rank#")[-1]
