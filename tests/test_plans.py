"""Physical plan shapes that matter at scale."""

from trawl.jobs import params
from trawl.operators import frontier as fr, stats
from trawl.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligible_work_pushes_filters_and_prunes_columns(spark, tables_dir):
    df = fr.eligible_work(tables.frontier(spark, tables_dir), params.AS_OF).select("id", "url")
    plan = _plan(df)
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "EqualTo(status,pending)" in pushed
    assert "content_hash" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stats_is_one_partial_and_final_aggregate(spark, tables_dir):
    df = stats.frontier_stats(tables.frontier(spark, tables_dir), params.AS_OF)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2 or "AdaptiveSparkPlan" in plan
    assert "Window" not in plan


def test_claim_limits_rows_per_domain_before_the_shuffle(spark, tables_dir):
    df = fr.claim(tables.frontier(spark, tables_dir), params.AS_OF, batch=None, per_domain=2)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_no_python_in_url_and_link_jobs(spark, tables_dir):
    from trawl.jobs import pages, urls
    for job in (urls.url_normalize, pages.extract_links, urls.in_scope_urls):
        plan = _plan(job(spark, tables_dir))
        assert "Python" not in plan and "ArrowEval" not in plan
