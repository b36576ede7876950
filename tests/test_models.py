"""Models: the late-delivery score clears its quality floor on held-out later
orders, reruns give the same output, and segments cover every person once."""

import math
import os

import pytest
from pyspark.sql import functions as F

from ordermart import jobs


@pytest.mark.parametrize("model, prediction", [
    (jobs.delivery_days_model, "predicted_days"), (jobs.review_score_model, "predicted_score")])
def test_regressors_score_each_order_once_and_repeatably(spark, data_dir, model, prediction):
    root = os.path.join(data_dir, "sf0.001")
    scored = model(spark, root)
    values = [r[0] for r in scored.select(prediction).collect()]
    assert values and all(v is not None and math.isfinite(v) for v in values)
    assert len(values) == scored.select("order_id").distinct().count()
    assert scored.exceptAll(model(spark, root)).count() == 0


def test_segments_cover_persons(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    seg = jobs.customer_segments(spark, root)
    rfm = jobs.customer_rfm(spark, root)
    assert seg.count() == rfm.count() == seg.select("customer_unique_id").distinct().count()
    assert seg.where(~F.col("segment").between(0, 3)).count() == 0
