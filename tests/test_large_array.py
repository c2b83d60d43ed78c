"""One large array, cut into ranges and pieces at awkward places, against the standard json module."""

import random
import tracemalloc

import pytest

from adlens.sources import large_array

# Made-up elements: brackets, commas, quotes and backslashes inside strings must never end one.
ELEMENTS = [
    '{"id":"a,b]}","app_id":1}', '{"id":"\\\\","country_code":"\\"],[{"}', '{ "id" : 1.50 ,\r\n "app_id":\t7 }', '{"id":"é,漢🙂","id":"\\\\\\",x"}',
    '{"id":[1,[2,{"a":",]"}]]}', '"text, [ \\" ] {"', "[[],[1,2]]", "null", "1e2", "-0", '{"id":"x","other":1}', "{}", '{"advertiser_id":"007","country_code":"na"}',
]


@pytest.fixture
def small_ranges(spark):
    """Makes Spark divide files of a few kilobytes."""
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_memory_does_not_grow_with_the_piece(monkeypatch):
    # made-up text whose strings hold escaped quotes and brackets
    data = b'{"id":"a\\\\\\"]","app_id":[1,2]},' * 100_000
    tracemalloc.start()
    change = large_array._change(data, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert change == {"deeper": 0, "lowest": 0, "commas": 100_000} and peak < 20 << 20
    for size in (1, 2, 3, 7):
        monkeypatch.setattr(large_array, "SLICE_BYTES", size)
        assert large_array._change(data[: 31 * 100], False) == {"deeper": 0, "lowest": 0, "commas": 100}
