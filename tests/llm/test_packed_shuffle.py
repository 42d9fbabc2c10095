import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillworks.llm.packed_shuffle import (
    Route,
    pack_keys,
    iter_unpacked_blocks,
    unpack_keys,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 300, 2**21 - 1])] * 3), min_size=1)
)
def test_packed_keys_round_trip(fields):
    keys = np.array(
        sorted(first << 42 | second << 21 | third for first, second, third in fields)
    )
    assert np.array_equal(unpack_keys(pack_keys(keys)), keys)


@pytest.mark.parametrize(("fan_out", "shuffles"), [(100, 1), (10, 2), (5, 3)])
def test_routes_every_pair_to_its_target_with_bounded_block_count(
    spark, fan_out, shuffles
):
    route = Route(lambda keys: keys // 1000, targets=100, fan_out=fan_out)
    mapper_inputs = np.random.default_rng(1).integers(0, 100_000, (20, 2, 500))
    batches = [route.send(keys, values) for keys, values in mapper_inputs]
    assert len(route.group_sizes) == shuffles and max(map(len, batches)) <= fan_out

    shuffled_blocks = route.relay(
        spark.createDataFrame(pa.Table.from_batches(batches))
    ).toArrow()
    actual = [
        (target, key, value)
        for target, keys, values in iter_unpacked_blocks(shuffled_blocks.to_batches())
        for key, value in zip(keys, values)
    ]
    expected = ((key // 1000, key, value) for key, value in np.hstack(mapper_inputs).T)
    assert sorted(actual) == sorted(expected)
    assert shuffles == 1 or len(shuffled_blocks) == 100
