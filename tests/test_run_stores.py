"""Tests that a model run stored by one job is usable by other jobs, regardless of vocabulary."""

from datetime import date

import numpy as np
import pytest
from casecast.ml.network import Network, Scaler
from casecast.ml.regressor import Regressor
from casecast.ml.stored import LABEL_INPUTS, StoredModel
from casecast.operators.features import Labels
from casecast.plans import stored_runs
from casecast.sources.tables import create_literal_df


def test_late_arriving_date_is_not_appended_to_vocabulary(spark):
    regressor = Regressor(
        Scaler.identity(LABEL_INPUTS), Network.initial(LABEL_INPUTS, (), 0)
    )
    new_reports = [("a", date(2020, 2, 17)), ("b", date(2020, 2, 19))]
    labels = Labels.fit(
        create_literal_df(spark, new_reports, "country_name string, report_day date")
    )
    model = StoredModel(regressor, ("b",), ("20200218",)).knowing(labels)
    assert (model.countries, model.date_keys) == (("b", "a"), ("20200218", "20200219"))
