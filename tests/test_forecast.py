"""The shortage forecast, judged by accuracy on held-out days."""

from defecta.jobs import batch
from defecta.plans import forecast
from oracle import data_dir


def test_forecast_beats_naive_rules_on_held_out_days(spark):
    m = batch.span_mart(spark, data_dir("sf0.01"))
    quality = forecast.evaluate(forecast.daily_features(m), holdout_days=7)
    assert quality.held_out_rows > 500
    assert quality.accuracy > quality.majority_accuracy + 0.1
    assert quality.accuracy > quality.persistence_accuracy


def test_forecast_scores_every_product_of_the_last_day(spark):
    folder = data_dir("sf0.01")
    m = batch.span_mart(spark, folder)
    last = m.agg({"ddate": "max"}).first()[0]
    keys = m.where(m.ddate == last).select("group_code", "management", "item_code").distinct().count()
    rows = batch.shortage_forecast(spark, folder).collect()
    assert len(rows) == keys
    assert all(0.0 <= r.probability <= 1.0 and r.predicted_short in (0, 1) for r in rows)
