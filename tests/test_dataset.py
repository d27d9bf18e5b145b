from spikelens.plans import dataset, observations, panel
from tests.oracle import assert_same


def test_build_dataset_matches_sql(spark, sf001):
    assert_same(dataset.build_dataset(spark, sf001), sf001, dataset.BUILD_DATASET_SQL, rel=1e-7)


def test_build_panel_matches_sql(spark, sf001):
    assert_same(panel.build_panel(spark, sf001), sf001, panel.BUILD_PANEL_SQL)


def test_align_and_fill_match_sql(spark, sf001):
    assert_same(panel.align_series(spark, sf001), sf001, panel.ALIGN_SERIES_SQL)
    assert_same(panel.forward_fill(spark, sf001), sf001, panel.FORWARD_FILL_SQL)
    assert_same(panel.select_series(spark, sf001), sf001, panel.SELECT_SERIES_SQL)


def test_panels_by_target_match_sql(spark, sf001):
    assert_same(panel.build_panels_by_target(spark, sf001), sf001, panel.BUILD_PANELS_BY_TARGET_SQL)


def test_calendar_gaps_match_sql(spark, sf001):
    assert_same(panel.panel_calendar_gaps(spark, sf001), sf001, panel.PANEL_CALENDAR_GAPS_SQL)


def test_observation_jobs_match_sql(spark, sf001):
    for job, sql in [
        (observations.scan_observations, observations.SCAN_OBSERVATIONS_SQL),
        (observations.clean_observations, observations.CLEAN_OBSERVATIONS_SQL),
        (observations.validate_fetches, observations.VALIDATE_FETCHES_SQL),
        (observations.merge_observations, observations.MERGE_OBSERVATIONS_SQL),
        (observations.observation_revisions, observations.OBSERVATION_REVISIONS_SQL),
        (observations.observation_quality, observations.OBSERVATION_QUALITY_SQL),
        (observations.series_coverage, observations.SERIES_COVERAGE_SQL),
        (observations.pct_change_by_series, observations.PCT_CHANGE_BY_SERIES_SQL),
    ]:
        assert_same(job(spark, sf001), sf001, sql)


def test_event_jobs_match_sql(spark, sf001):
    from spikelens.plans import events

    for job, sql in [
        (events.parse_event_lines, events.PARSE_EVENT_LINES_SQL),
        (events.filter_keyword, events.FILTER_KEYWORD_SQL),
        (events.daily_volume, events.DAILY_VOLUME_SQL),
        (events.distinct_event_volume, events.DISTINCT_EVENT_VOLUME_SQL),
        (events.daily_event_scores, events.DAILY_EVENT_SCORES_SQL),
        (events.daily_volume_by_keyword, events.DAILY_VOLUME_BY_KEYWORD_SQL),
        (events.daily_event_scores_by_keyword, events.DAILY_EVENT_SCORES_BY_KEYWORD_SQL),
        (events.event_line_quality, events.EVENT_LINE_QUALITY_SQL),
        (events.late_event_lines, events.LATE_EVENT_LINES_SQL),
        (events.duplicate_event_lines, events.DUPLICATE_EVENT_LINES_SQL),
        (events.weekend_event_loss, events.WEEKEND_EVENT_LOSS_SQL),
        (events.keyword_volume_by_country, events.KEYWORD_VOLUME_BY_COUNTRY_SQL),
    ]:
        assert_same(job(spark, sf001), sf001, sql, rel=1e-7)


def test_spike_analysis_and_log_jobs_match_sql(spark, sf001):
    from spikelens.plans import analysis, predictions, spikes

    for job, sql in [
        (spikes.top_spikes, spikes.TOP_SPIKES_SQL),
        (spikes.plan_event_days, spikes.PLAN_EVENT_DAYS_SQL),
        (spikes.top_spikes_by_series, spikes.TOP_SPIKES_BY_SERIES_SQL),
        (spikes.plan_event_days_by_target, spikes.PLAN_EVENT_DAYS_BY_TARGET_SQL),
        (spikes.spike_event_study, spikes.SPIKE_EVENT_STUDY_SQL),
        (analysis.label_balance, analysis.LABEL_BALANCE_SQL),
        (analysis.target_lags, analysis.TARGET_LAGS_SQL),
        (analysis.next_day_target, analysis.NEXT_DAY_TARGET_SQL),
        (analysis.feature_means_by_label, analysis.FEATURE_MEANS_BY_LABEL_SQL),
        (analysis.oil_lag_correlation, analysis.OIL_LAG_CORRELATION_SQL),
        (analysis.baseline_confusion_matrix, analysis.BASELINE_CONFUSION_MATRIX_SQL),
        (analysis.baseline_metrics, analysis.BASELINE_METRICS_SQL),
        (predictions.parse_prediction_log, predictions.PARSE_PREDICTION_LOG_SQL),
        (predictions.latest_prediction_per_date, predictions.LATEST_PREDICTION_PER_DATE_SQL),
        (predictions.prediction_revisions, predictions.PREDICTION_REVISIONS_SQL),
        (predictions.live_prediction_confusion, predictions.LIVE_PREDICTION_CONFUSION_SQL),
        (predictions.live_prediction_metrics, predictions.LIVE_PREDICTION_METRICS_SQL),
    ]:
        assert_same(job(spark, sf001), sf001, sql, rel=1e-7)
