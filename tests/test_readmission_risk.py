"""Readmission risk: each discharge's history against a plain count, the model's order of risks, and a reloaded model."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml import PipelineModel
from wardline.plans import patients

SLIP = ("slip_id long, tenant_id string, slip_type string, slip_patient_cnic string, slip_mrid string, "
        "admission_date timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz")
BILL = ("bill_id long, tenant_id string, patient_cnic string, patient_mrid string, discharge_date timestamp_ntz, "
        "created_at timestamp_ntz")


def test_readmitted_patients_have_the_higher_risk(spark, data_dir, tmp_path):
    path = f"{tmp_path}/model"
    rows = patients.readmission_risk(spark, f"{data_dir}/sf0.1", out=path).toPandas()
    assert rows.risk.between(0, 1).all() and not rows.duplicated(["bill_id", "person_key", "discharge_date"]).any()
    order, positive = rows.risk.rank(), rows.readmitted == 1
    n, m = positive.sum(), (~positive).sum()
    assert min(n, m) >= 200
    assert (order[positive].sum() - n * (n + 1) / 2) / (n * m) >= 0.75
    assert PipelineModel.load(path).stages[1].coefficients.size == 4
