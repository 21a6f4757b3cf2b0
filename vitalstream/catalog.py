"""Registry, by name, of the jobs that run once over a table directory and return a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from vitalstream.batch.backfill import detect_backfill_by_day
from vitalstream.batch.daily_summary import device_daily_summary_merge
from vitalstream.batch.export import export_and_reload_readings
from vitalstream.batch.follow_up import alerts_to_resend, dead_tokens
from vitalstream.batch.keyed_relay import relay_keyed_by_device
from vitalstream.batch.log_maintenance import compact_and_expire_log
from vitalstream.batch.quarantine import (
    quarantine_rejected_records,
    replay_repaired_labels,
)
from vitalstream.batch.requests import (
    decode_alert_labels,
    notify_push_messages,
    validate_alert_requests,
)
from vitalstream.batch.scoring import score_readings, score_with_supplied_model
from vitalstream.delivery.alerts import post_alerts_with_receipts
from vitalstream.evaluation.drift import (
    feature_drift_daily,
    readings_outside_training_range,
)
from vitalstream.evaluation.models import (
    evaluate_stored_models,
    feature_importance,
    threshold_curve,
)
from vitalstream.evaluation.vocabulary import vocabulary_swap_impact
from vitalstream.plans.detector import detected_alerts
from vitalstream.plans.stages import (
    alert_bodies,
    complete_readings,
    decoded_values,
    encoded_readings,
    model_inputs,
    normalized_readings,
    parsed_readings,
    push_data_entries,
    subscribed_messages,
)
from vitalstream.quality.devices import (
    heavy_senders_approx,
    shared_token_conflicts,
    stuck_device_runs,
)
from vitalstream.quality.fields import field_quality_profile, payload_key_drift
from vitalstream.quality.funnel import (
    detection_funnel,
    misrouted_readings,
    missed_alerts_without_token,
)
from vitalstream.quality.labels import strict_mode_stop_points, unknown_label_report
from vitalstream.quality.log import (
    bridge_loss_reconciliation,
    late_record_profile,
    log_partition_audit,
)
from vitalstream.quality.requests import (
    contradicted_alert_requests,
    repeated_alert_requests,
)
from vitalstream.reports.baselines import personal_baseline_deviations
from vitalstream.reports.clinical import alerts_before_diagnosis, review_sample
from vitalstream.reports.delivery import outage_impact, push_latency_quantiles_approx
from vitalstream.reports.episodes import alert_episodes, alert_lead_up
from vitalstream.reports.factors import alert_top_factors
from vitalstream.reports.fleet import (
    active_devices_approx,
    alert_rates_by_cohort,
    top_alerting_devices,
    vitals_quantiles_approx,
)
from vitalstream.reports.wear_time import daily_wear_time
from vitalstream.streaming.archive import archive_log
from vitalstream.streaming.bridge import bridge_relay_stream
from vitalstream.streaming.chain import (
    deliver_and_trace_messages_stream,
    device_to_push_end_to_end,
)
from vitalstream.streaming.cooldown import alert_cooldown_stream
from vitalstream.streaming.delivery_match import alert_delivery_match_stream
from vitalstream.streaming.detection import detect_alerts_stream
from vitalstream.streaming.escalations import sustained_alerts_stream
from vitalstream.streaming.gap_filling import fill_missing_vitals_stream
from vitalstream.streaming.lag import detection_lag_monitor
from vitalstream.streaming.latest import (
    latest_alert_upsert_stream,
    latest_reading_upsert_stream,
)
from vitalstream.streaming.monitor import monitor_readings_stream
from vitalstream.streaming.phones import phone_notifications_stream
from vitalstream.streaming.push_delivery import send_push_delivery_log
from vitalstream.streaming.recovery import detect_resume_after_stop
from vitalstream.streaming.redeliveries import drop_redeliveries_stream
from vitalstream.streaming.rollout import model_rollout_stream
from vitalstream.streaming.sessions import device_sessions_stream
from vitalstream.streaming.shadow import shadow_model_stream
from vitalstream.streaming.silences import silence_after_alert_stream
from vitalstream.streaming.surges import fleet_alert_surges_stream
from vitalstream.streaming.windows import vitals_sliding_windows_stream
from vitalstream.tokens.erasure import erase_withdrawn_phones
from vitalstream.tokens.families import token_families
from vitalstream.tokens.history import token_history_merge
from vitalstream.tokens.reroute import reroute_alerts_to_current_token
from vitalstream.training.anomalies import vitals_anomaly_distances
from vitalstream.training.calibration import alerts_with_risk, calibrate_scores
from vitalstream.training.classifier import (
    retrain_and_rescore_log,
    train_and_publish_classifier,
)
from vitalstream.training.clusters import device_vitals_clusters
from vitalstream.training.early_warning import early_warning_forecast
from vitalstream.training.logistic import cross_validate_penalty, fit_logistic_weights
from vitalstream.training.online import online_model_refresh_stream
from vitalstream.training.vocabulary import fit_vocabulary

_ALL_JOBS = (
    active_devices_approx,
    alert_bodies,
    alert_cooldown_stream,
    alert_delivery_match_stream,
    alert_episodes,
    alert_lead_up,
    alert_rates_by_cohort,
    alert_top_factors,
    alerts_before_diagnosis,
    alerts_to_resend,
    alerts_with_risk,
    archive_log,
    bridge_loss_reconciliation,
    bridge_relay_stream,
    calibrate_scores,
    compact_and_expire_log,
    complete_readings,
    contradicted_alert_requests,
    cross_validate_penalty,
    daily_wear_time,
    dead_tokens,
    decode_alert_labels,
    decoded_values,
    deliver_and_trace_messages_stream,
    detect_alerts_stream,
    detect_backfill_by_day,
    detect_resume_after_stop,
    detected_alerts,
    detection_funnel,
    detection_lag_monitor,
    device_daily_summary_merge,
    device_sessions_stream,
    device_to_push_end_to_end,
    device_vitals_clusters,
    drop_redeliveries_stream,
    early_warning_forecast,
    encoded_readings,
    erase_withdrawn_phones,
    evaluate_stored_models,
    export_and_reload_readings,
    feature_drift_daily,
    feature_importance,
    field_quality_profile,
    fill_missing_vitals_stream,
    fit_logistic_weights,
    fit_vocabulary,
    fleet_alert_surges_stream,
    heavy_senders_approx,
    late_record_profile,
    latest_alert_upsert_stream,
    latest_reading_upsert_stream,
    log_partition_audit,
    misrouted_readings,
    missed_alerts_without_token,
    model_inputs,
    model_rollout_stream,
    monitor_readings_stream,
    normalized_readings,
    notify_push_messages,
    online_model_refresh_stream,
    outage_impact,
    parsed_readings,
    payload_key_drift,
    personal_baseline_deviations,
    phone_notifications_stream,
    post_alerts_with_receipts,
    push_data_entries,
    push_latency_quantiles_approx,
    quarantine_rejected_records,
    readings_outside_training_range,
    relay_keyed_by_device,
    repeated_alert_requests,
    replay_repaired_labels,
    reroute_alerts_to_current_token,
    retrain_and_rescore_log,
    review_sample,
    score_readings,
    score_with_supplied_model,
    send_push_delivery_log,
    shadow_model_stream,
    shared_token_conflicts,
    silence_after_alert_stream,
    strict_mode_stop_points,
    stuck_device_runs,
    subscribed_messages,
    sustained_alerts_stream,
    threshold_curve,
    token_families,
    token_history_merge,
    top_alerting_devices,
    train_and_publish_classifier,
    unknown_label_report,
    validate_alert_requests,
    vitals_anomaly_distances,
    vitals_quantiles_approx,
    vitals_sliding_windows_stream,
    vocabulary_swap_impact,
)

JOBS: dict[str, Callable[..., DataFrame]] = {job.__name__: job for job in _ALL_JOBS}
