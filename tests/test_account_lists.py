"""Tests that the default and hot-key plans produce the same account features.

For non-hub accounts, the full feature table needs one shuffle and one aggregation of their legs.
A model needs one scan.
"""

import pytest
from ledgersift.operators.currency import get_distinct_currencies
from ledgersift.plans.feature_tables import build_full_features
from ledgersift.queries.inputs import QueryInputs
from ledgersift.scaling.hot_keys import HotKeyLayout
from tests.comparing import assert_rows_equal, collect_rows


@pytest.mark.parametrize("days_back", [0, 60])
def test_default_and_hot_key_layouts_produce_same_features(spark, odd_dir, days_back):
    inputs = QueryInputs(spark, odd_dir)
    currencies = () if days_back else get_distinct_currencies(inputs.transfers)
    args = (inputs.valued_legs(), inputs.bounds().earlier(days_back), currencies)
    default_df = build_full_features(*args)
    hot_key_df = build_full_features(*args, HotKeyLayout.SPREAD)
    assert default_df.dtypes == hot_key_df.dtypes
    assert_rows_equal(default_df, collect_rows(hot_key_df))
