from vitalis import jobs
from vitalis.plans import lapse
from vitalis.sources.tables import read_table


def test_held_out_auc(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("customers", "health_metrics", "device_sessions", "purchases")]
    _, auc = lapse.train_lapse_model(*tables, holdout_share=0.2)
    assert auc > 0.65


def test_scores_every_customer(spark, sf001):
    out = jobs.lapse_risk_model(spark, sf001)
    n_customers = read_table(spark, sf001, "customers").select("user_id").distinct().count()
    rows = out.collect()
    assert len(rows) == n_customers
    assert all(0.0 <= r.lapse_probability <= 1.0 for r in rows)
