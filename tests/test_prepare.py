"""Feature preparation: persistence round trip and fitted-state checks."""

import os

import pytest

from cargolens.plans.prepare import (ShipmentPreparationModel, prepare_features,
                                     preparation_save_reload)
from cargolens.sources.tables import deliveries, requests


def test_save_reload_equals_scoring_rows(spark, tables_dir, scratch):
    got = preparation_save_reload(spark, tables_dir, os.path.join(scratch, "model"))
    prepared, _ = prepare_features(deliveries(spark, tables_dir), requests(spark, tables_dir))
    want = prepared.where("is_train = 0").drop("is_train")
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert got.count() == requests(spark, tables_dir).count()


def test_unfitted_preparation_is_an_error(spark, tables_dir):
    with pytest.raises(ValueError):
        ShipmentPreparationModel().transform(requests(spark, tables_dir))
