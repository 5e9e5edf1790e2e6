"""Registry of all jobs, keyed by name."""

from talkmart.plans import (
    classification,
    clustering,
    constraints,
    dashboard,
    databases,
    diagnostics,
    exchange,
    exploration,
    landing,
    lifecycle,
    loading,
    maintenance,
    publishing,
    reports,
    snapshots,
    updates,
)
from talkmart.streaming import captions, comments, listings, responses

_ALL_JOBS = (
    loading.init_warehouse,
    loading.ingest_run,
    loading.load_from_landed_files,
    loading.ingest_catch_up,
    loading.warehouse_refresh,
    publishing.dashboard_refresh,
    updates.update_videos_in_place,
    landing.scan_id_manifest,
    landing.flatten_video_metadata,
    landing.assemble_transcripts,
    landing.caption_coverage,
    landing.ingest_rejects,
    landing.upsert_videos,
    landing.upsert_videos_keep_rating,
    maintenance.fill_previous_week,
    maintenance.backfill_previous_week,
    maintenance.expire_snapshots,
    maintenance.warehouse_audit,
    constraints.enforce_constraints,
    lifecycle.retrain_and_rescore,
    lifecycle.purge_warehouse_storage,
    lifecycle.mark_for_purge,
    lifecycle.superseded_storage,
    lifecycle.storage_inventory,
    snapshots.latest_snapshot,
    snapshots.lagged_counters,
    snapshots.weekly_growth,
    snapshots.snapshot_star_export,
    snapshots.deploy_summary,
    snapshots.describe_counters_approx,
    reports.top_liked,
    reports.top_viewed,
    reports.top_videos_per_category,
    reports.average_views,
    reports.average_duration,
    reports.uploads_per_week,
    reports.publication_calendar,
    reports.analytics_report,
    reports.run_sql,
    dashboard.popularity_trend,
    dashboard.sentiment_trend,
    dashboard.speaker_trend,
    dashboard.event_trend,
    dashboard.traction_by_talk_type,
    dashboard.dashboard_cube,
    dashboard.topic_frequency,
    dashboard.topic_resonance,
    dashboard.topics_per_category,
    dashboard.topic_trend,
    dashboard.transcript_word_cloud,
    dashboard.category_word_cloud,
    dashboard.distinct_topics_approx,
    exchange.import_csv,
    exchange.import_csv_inferred,
    exchange.import_large_csv,
    exchange.read_metadata_csv,
    exchange.export_videos_csv,
    databases.publish_to_database,
    databases.publish_changes_to_database,
    databases.extract_from_database,
    databases.migrate_from_database,
    exploration.preview_rows,
    exploration.profile_columns,
    exploration.describe_numeric,
    exploration.off_topic_videos,
    exploration.cleaning_funnel,
    exploration.deduplicate_metadata,
    exploration.impute_missing,
    exploration.encode_labels,
    exploration.parse_time_fields,
    exploration.clean_and_featurize,
    clustering.train_popularity,
    clustering.cluster_all_features,
    clustering.exploratory_cluster_charts,
    clustering.score_popularity,
    clustering.recluster_popularity,
    clustering.refine_centres,
    clustering.standardize_features,
    clustering.cluster_count_sweep,
    diagnostics.cluster_profile,
    diagnostics.cluster_histograms,
    diagnostics.cluster_box_stats,
    diagnostics.cluster_pair_density,
    diagnostics.cluster_silhouette,
    diagnostics.exact_silhouette,
    diagnostics.sampled_silhouette,
    diagnostics.feature_drift,
    classification.train_sentiment,
    classification.sentiment_cross_validation,
    classification.sentiment_model_weights,
    classification.sentiment_vocabulary,
    classification.bag_of_words,
    classification.transcript_vectors,
    classification.vocabulary_threshold_sweep,
    classification.score_sentiment,
    classification.sentiment_probabilities,
    classification.sentiment_with_neutral,
    classification.sentiment_confusion,
    classification.description_sentiment,
    classification.comment_sentiment,
    listings.stream_new_videos,
    listings.stream_unanswered_listings,
    responses.stream_video_upsert,
    responses.stream_daily_snapshots,
    responses.stream_fetch_health,
    responses.stream_view_gains,
    responses.stream_popularity_labels,
    captions.stream_transcripts,
    captions.stream_sentiment_ratings,
    comments.stream_audience_mood,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
