"""Every job that has a plain-SQL statement gives the same rows as that statement."""

import pytest

from conftest import duck, normalize
from reelscope.plans import availability, dashboard, extract, history, ingest, items, loads, reports

STATEMENTS = {
    dashboard: ["category_counts_long", "quality_shares_long", "quality_counts_long", "recency_shares_long",
                "decades_long", "cost_by_quality_long", "cost_by_category_long", "runtime_bands_long",
                "share_within_provider", "overview_scores", "min_max_scale", "price_vs_quality", "size_ranking",
                "ordered_reports", "headline_leaders", "size_diversity_page", "quality_page", "recency_page",
                "cost_page", "technical_page", "dashboard_report_set", "overview_page"],
    items: ["format_runtimes", "blank_to_null", "strip_text", "parse_years", "split_ratings", "expand_votes",
            "parse_runtimes"],
    extract: ["listing_seeds", "explode_listings", "listing_sizes", "rejected_details", "attach_details",
              "flatten_details", "listing_frontier", "crawl_changes"],
    ingest: ["crawl_catalog_size", "post_ingest_exclusivity"],
    loads: ["pending_crawls", "title_dedup_view", "top_titles"],
    history: ["trace_catalog_rows", "load_history", "crawl_losses"],
    reports: ["age_rating_profile", "subscription_pairs", "service_bundles"],
    availability: ["title_availability", "title_stay", "crawl_anomalies", "where_to_watch"],
}
CASES = [(module, name) for module, names in STATEMENTS.items() for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_job_matches_statement(spark, request, module, name, where):
    tables = request.getfixturevalue(where)
    got = getattr(module, name)(spark, tables).collect()
    want = duck(tables).execute(getattr(module, name.upper() + "_SQL")).fetchall()
    assert normalize(got) == normalize(want)


@pytest.mark.parametrize("selected", [["novavista", "cocoa-kids", "no-such-slug"], []])
def test_selected_jobs_match_statements(spark, sf001, selected):
    where = "(" + ", ".join(f"'{p}'" for p in selected) + ")" if selected else "(NULL)"

    def chosen(sql):
        return f"SELECT * FROM ({sql}) x WHERE provider IN {where}"

    con = duck(sf001)
    pairs = [(dashboard.comparison_table(spark, sf001, selected), chosen(dashboard.COMPARISON_TABLE_ALL_SQL)),
             (dashboard.comparison_scores(spark, sf001, selected), chosen(dashboard.COMPARISON_SCORES_ALL_SQL)),
             (dashboard.value_index(spark, sf001, selected), chosen(dashboard.VALUE_INDEX_ALL_SQL)),
             (dashboard.best_in_column(spark, sf001, selected),
              dashboard.best_in_column_sql(chosen(dashboard.COMPARISON_TABLE_ALL_SQL))),
             (dashboard.comparison_page(spark, sf001, selected), dashboard.comparison_page_sql(where))]
    for df, sql in pairs:
        assert normalize(df.collect()) == normalize(con.execute(sql).fetchall())
