"""Plan checks: Python only where counting needs it, pruned scans, bounded windows."""

import re
import tempfile

import pytest

from longdoc.functions.tokens import stand_in_counters
from longdoc.operators import feed as fo
from longdoc.operators import fetching
from longdoc.operators import ordering as oo
from longdoc.plans import counting, curation, headings, ordering, reports
from longdoc.schema import PAPER_COLUMNS
from longdoc.sources import feed as fs
from longdoc.sources.tables import read_papers, read_table


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_counters_share_one_evaluation(spark, data_dir):
    df = counting.counted_papers(spark, f"{data_dir}/sf0.01")
    plan = physical(df)
    nodes = [line for line in plan.split("\n") if re.search(r"ArrowEvalPython \[", line)]
    assert len(nodes) == 1 and len(re.findall(r"count_batches\(", nodes[0])) == 1


def test_heading_and_selection_plans_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (
        headings.heading_keyword_hits(spark, root),
        headings.last_keyword_class(spark, root),
        ordering.token_budget_filter(spark, root),
        reports.selection_funnel(spark, root),
        oo.assign_splits(read_papers(spark, root)),
    ):
        plan = physical(df)
        assert "EvalPython" not in plan


def test_budget_filter_is_pushed_to_the_scan(spark, data_dir):
    df = ordering.token_budget_filter(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(LEDtextT), IsNotNull(PXtextT), LessThanOrEqual(LEDtextT,16384)" in plan
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "article_text" not in scan.split("ReadSchema")[1]


def test_no_unpartitioned_window_over_papers(spark, data_dir):
    df = oo.assign_splits(read_papers(spark, f"{data_dir}/sf0.01"))
    for line in physical(df).split("\n"):
        if "Window [" in line and line.rstrip().endswith("[]"):
            assert "article_text" not in line


def test_current_deliveries_are_broadcast_after_counting(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lines = read_table(spark, root, "paper_feed")
    plan = physical(fo.current_lines(lines))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan


def test_hot_ids_are_salted_in_the_position_join(spark):
    df = spark.createDataFrame([("hot",)] * 40 + [("a",), ("b",)], "article_id string")
    plan = physical(oo.seeded_shuffle(df, hot_rows=10, salt_ways=4))
    assert "_salt" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_feed_lines_are_checked_once_and_only_if_current(spark, data_dir):
    lines = fs.classify(fo.current_lines(read_table(spark, f"{data_dir}/sf0.1", "paper_feed")))
    plan = physical(lines.where("status = 'ok'").select("article_id"))
    assert len(re.findall(r"ArrowEvalPython \[", plan)) == 1
    assert plan.index("ArrowEvalPython") < plan.index("BroadcastHashJoin")


@pytest.fixture(scope="module")
def papers_in_files(spark, data_dir):
    """Papers in as many files as there are cores, so that counting need not spread them."""
    folder = tempfile.mkdtemp(prefix="longdoc-plans-")
    read_papers(spark, f"{data_dir}/sf0.1").repartition(8).write.parquet(f"{folder}/papers.parquet")
    return read_papers(spark, folder).select(*PAPER_COLUMNS)


@pytest.fixture()
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffles(df) -> list[str]:
    return [line for line in physical(df).split("\n") if re.search(r"\bExchange ", line)]


def test_counting_and_labelling_leave_texts_in_place(papers_in_files, no_broadcasts):
    papers = fetching.located(papers_in_files)
    assert shuffles(counting.with_token_counts(papers, "article_text", stand_in_counters())) == []
    split = oo.split_of(oo.id_counts(papers_in_files))
    assert shuffles(papers_in_files.withColumn("split", split)) == []
    counted = curation.known_counts(papers, stand_in_counters())
    assert shuffles(counted) == []
    assert counted.columns == [*fetching.LOCATOR, "article_id", "LEDtextT", "PXtextT"]


def test_only_chosen_papers_are_fetched_from_their_own_files(papers_in_files, no_broadcasts, monkeypatch):
    chosen = fetching.located(papers_in_files).select(*fetching.LOCATOR, "article_id").orderBy("article_id", "_row", "_file").limit(3)
    chosen = chosen.checkpoint()
    want = sorted(r.article_id for r in chosen.collect())
    fetched = fetching.fetch(papers_in_files, chosen)
    assert fetched.columns == PAPER_COLUMNS
    assert shuffles(fetched) == []
    assert sorted(r.article_id for r in fetched.collect()) == want
    monkeypatch.setattr(fetching, "BROADCAST_ROWS", 2)
    assert sorted(r.article_id for r in fetching.fetch(papers_in_files, chosen).collect()) == want


def test_papers_whose_id_is_not_taken_stay_in_place(papers_in_files, no_broadcasts, monkeypatch):
    taken = papers_in_files.select("article_id").orderBy("article_id").limit(40).checkpoint()
    want = sorted(r.article_id for r in papers_in_files.join(taken, "article_id", "left_anti").collect())
    few = oo.exclude_ids(papers_in_files, taken)
    assert not any("article_text" in line for line in shuffles(few))
    monkeypatch.setattr(fetching, "BROADCAST_ROWS", 2)
    many = oo.exclude_ids(papers_in_files, taken)
    assert sorted(r.article_id for r in few.collect()) == sorted(r.article_id for r in many.collect()) == want
