import json
import time

import numpy as np
import pytest
from quadrant.operators.cleaning import filter_valid_rows, with_label
from quadrant.operators.splitting import hash_split, train_rows
from quadrant.schemas import SKY
from quadrant.session import get_cache_capacity_bytes
from quadrant.sources.tables import read_table
from tests.compare import reference_roc_auc


@pytest.fixture(scope="module")
def objects(spark, sample_tables):
    return read_table(spark, sample_tables, "sky_objects")


@pytest.fixture(scope="module")
def train(objects):
    return train_rows(hash_split(with_label(filter_valid_rows(objects)), SKY.key))


def test_cache_capacity_is_fraction_of_heap(spark):
    assert 1 << 30 < get_cache_capacity_bytes(spark) < 4 << 30
