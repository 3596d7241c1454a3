"""Every job returns what its DuckDB reference SQL returns, on the smallest
scale and on the tables with nulls, repeated rows and repeated keys."""

import pytest

from rankflow.plans.jobs import batch, insight, quality, rankings, reference_sql, steps, streams
from tests.oracle import assert_same, data_dir

JOBS = {
    "placement_rank": rankings.placement_rank,
    "sales_rank": rankings.sales_rank,
    "preference_rank": rankings.preference_rank,
    "rank_collection": rankings.rank_collection,
    "rank_alignment": rankings.rank_alignment,
    "footrule_distance": rankings.footrule_distance,
    "agg_weighted_position": rankings.weighted_position,
    "agg_units_sold": rankings.units_sold,
    "agg_position_histogram": rankings.position_histogram,
    "agg_impression_total": rankings.impression_total,
    "agg_null_count": rankings.null_count,
    "agg_distinct_rows": rankings.distinct_spu_map,
    "agg_distinct_days": rankings.title_days,
    "agg_rank_displacement": rankings.rank_displacement,
    "join_title_snapshot": rankings.title_snapshot_lookup,
    "join_goods_title": rankings.goods_title_lookup,
    "join_spu_map": rankings.spu_map_lookup,
    "join_spu_map_distinct": rankings.distinct_spu_map_lookup,
    "join_position_share": rankings.position_share,
    "join_full_outer": rankings.placement_sales_merge,
    "join_full_outer_anchored": rankings.collection_with_type,
    "join_group_stats": rankings.group_stats,
    "filter_any_rank": rankings.shown_or_sold_rows,
    "filter_coalesced_key": rankings.collection_day_as_written,
    "scalar_impute_rank": rankings.imputed_ranks,
    "scalar_footrule_normalizer": rankings.footrule_normalizers,
    "scan_full_table": rankings.whole_spu_map,
    "window_rerank_imputed": rankings.placement_reranked,
    "window_rerank_conditional": rankings.preference_reranked,
    "sort_by_group_rank": rankings.placement_report,
    "sort_by_ordinal": rankings.collection_report,
    "consensus_order": insight.consensus,
    "footrule_by_pair_month": insight.month_distances,
    "impressions_deduplicate": insight.unique_events,
    "preference_model_drift": insight.trial_drift,
    "spu_funnel": insight.family_funnel,
    "spu_rank_history": insight.family_history,
    "scan_day_partition": steps.order_lines_of_day,
    "scan_day_hours": steps.impressions_of_day,
    "scan_closing_snapshot": steps.closing_snapshots,
    "filter_impression_events": steps.card_impression_rows,
    "filter_paid_same_day": steps.paid_same_day_lines,
    "filter_in_list": steps.ranked_preference_rows,
    "filter_not_null": steps.titled_listings,
    "scalar_json_path": steps.content_ids,
    "scalar_hour_to_day": steps.log_rows_per_day,
    "scalar_one_based_position": steps.slot_positions,
    "scalar_if_null": steps.listing_families,
    "scalar_parse_timestamp": steps.pay_times,
    "scalar_format_day": steps.pay_days,
    "scan_date_range": batch.collection_range_of_title,
    "impressions_validate": quality.quarantine_impressions,
    "order_lines_validate": quality.quarantine_order_lines,
    "late_arrivals": quality.late_arrivals,
    "unmapped_listing_titles": quality.unmapped_listing_titles,
    "spu_map_conflicts": quality.spu_map_conflicts,
    "closing_snapshot_gaps": quality.closing_snapshot_gaps,
    "untitled_content_traffic": quality.untitled_content_traffic,
}

# Jobs that write a month of tables; checked on the smallest scale only.
STORED_JOBS = {
    "publish_day": batch.publish_sample_day,
    "backfill_days": batch.backfill_month,
    "title_footrule_report": batch.headline_title_report,
    "query_table_view": batch.headline_title_view,
    "sink_overwrite_day": batch.overwrite_one_day,
    "late_day_refresh": batch.refresh_late_days,
    "placement_rank_stream": streams.streamed_placement,
    "sales_rank_stream": streams.streamed_sales,
    "footrule_distance_stream": streams.streamed_footrule,
    "catalog_follow_stream": streams.streamed_catalog,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, scale, name):
    folder = data_dir(scale)
    assert_same(JOBS[name](spark, folder), folder, reference_sql(name))
